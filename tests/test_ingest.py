"""Tests for topic ingestion: partitioning, file formats, start positions, restarts and failures."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at_minute,
    data_files,
    events,
    make_df,
    make_message,
    collect_rows,
    undo_commit,
)
from tiffin import catalog
from tiffin.maintenance.replay import backfill_orders
from tiffin.sinks.events import append_events
from tiffin.sources.messages import StartPosition
from tiffin.sources.tables import (
    LOG_TABLE,
    read_events,
    read_landed,
    read_log,
    read_time_range,
)
from tiffin.streaming.ingest import start_archive, start_ingest, start_preview
from tiffin.streaming.runtime import running, supervise_queries
from tiffin.streaming.validation import read_accepted, read_quarantine, start_validation

ORDER_PLACED = catalog.PLACED


def make_order(order_id, timestamp=BASE_TIME):
    return {"orderId": order_id, "timestamp": timestamp}


def run_ingest(spark, setup, **options):
    supervise_queries(start_ingest(spark, setup, [ORDER_PLACED], **options))


def read_ingested_ids(spark, setup):
    return sorted(
        row.orderId
        for row in read_events(spark, setup.output_root, ORDER_PLACED).collect()
    )


def list_partition_dirs(setup):
    table_path = setup.output(ORDER_PLACED)
    return {str(file.parent.relative_to(table_path)) for file in data_files(table_path)}


def test_late_and_null_timestamp_rows_are_written_to_separate_partitions(
    spark, archive, setup
):
    archive.deliver(ORDER_PLACED, make_order("a", at_minute(600)))
    run_ingest(spark, setup)
    archive.deliver(ORDER_PLACED, make_order("b", at_minute(610)))
    run_ingest(spark, setup)
    archive.deliver(
        ORDER_PLACED,
        make_order("late", at_minute(600) - timedelta(days=366)),
        make_order("untimed", None),
    )
    run_ingest(spark, setup)

    assert read_ingested_ids(spark, setup) == ["a", "b", "late", "untimed"]
    null_partition = "__HIVE_DEFAULT_PARTITION__"
    assert list_partition_dirs(setup) == {
        "year=2025/month=1/day=1/hour=10",
        "year=2024/month=1/day=1/hour=10",
        f"year={null_partition}/month={null_partition}/day={null_partition}/hour={null_partition}",
    }


def test_year_partition_column_is_optional(spark, archive, setup):
    archive.deliver(
        ORDER_PLACED, make_order("a"), make_order("b", BASE_TIME.replace(year=2024))
    )
    run_ingest(spark, setup, partition_by=("month", "day", "hour"))
    assert list_partition_dirs(setup) == {"month=1/day=1/hour=0"}
    landed_df = read_landed(spark, setup.output(ORDER_PLACED), ORDER_PLACED)
    assert_same_rows(landed_df.select("orderId", "year"), [("a", 2025), ("b", 2024)])


def test_restart_reads_only_new_messages(spark, archive, setup):
    archive.deliver(
        ORDER_PLACED, make_order("a", at_minute(30)), make_order("a", at_minute(30))
    )
    run_ingest(spark, setup)
    files_before = data_files(setup.output_root)
    run_ingest(spark, setup)
    assert data_files(setup.output_root) == files_before

    archive.deliver(ORDER_PLACED, make_order("b"))
    with running(start_ingest(spark, setup, [ORDER_PLACED])) as (query,):
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 1
        assert query.lastProgress.eventTime["watermark"] == "2025-01-01T00:20:00.000Z"
    assert read_ingested_ids(spark, setup) == ["a", "a", "b"]


@pytest.mark.parametrize("files_were_committed", [True, False])
def test_batch_interrupted_before_commit_is_written_exactly_once(
    spark, archive, setup, files_were_committed
):
    for order_id in "ab":
        archive.deliver(ORDER_PLACED, make_order(order_id))
        run_ingest(spark, setup)
    undo_commit(Path(setup.checkpoint(ORDER_PLACED)) / "commits")
    if not files_were_committed:
        undo_commit(Path(setup.output(ORDER_PLACED)) / "_spark_metadata")
        assert read_ingested_ids(spark, setup) == ["a"]
    run_ingest(spark, setup)
    assert read_ingested_ids(spark, setup) == ["a", "b"]


def test_latest_start_position_skips_backlog_only_on_first_run(spark, archive, setup):
    setup = replace(setup, source=replace(setup.source, start=StartPosition.LATEST))
    archive.add([make_message(ORDER_PLACED, 10, make_order("backlog"))])
    run_ingest(spark, setup)
    assert read_ingested_ids(spark, setup) == []
    archive.add(
        [
            make_message(ORDER_PLACED, 99, make_order("a")),
            make_message(ORDER_PLACED, 0, make_order("b"), partition=1),
        ]
    )
    run_ingest(spark, setup)
    assert read_ingested_ids(spark, setup) == ["a", "b"]


def test_checkpoint_takes_precedence_over_changed_start_position(spark, archive, setup):
    archive.deliver(ORDER_PLACED, make_order("a"))
    run_ingest(spark, setup)
    archive.deliver(ORDER_PLACED, make_order("b"))
    run_ingest(
        spark, replace(setup, source=replace(setup.source, start=StartPosition.LATEST))
    )
    assert read_ingested_ids(spark, setup) == ["a", "b"]


def test_long_running_query_ingests_messages_as_they_arrive(spark, archive, setup):
    setup = replace(setup, trigger="100 milliseconds")
    with running(start_ingest(spark, setup, [ORDER_PLACED])) as (query,):
        for count, order_id in enumerate("ab", start=1):
            archive.deliver(ORDER_PLACED, make_order(order_id))
            query.processAllAvailable()
            assert len(read_ingested_ids(spark, setup)) == count
    assert not spark.streams.active


def test_query_failure_stops_all_queries_and_raises(spark, archive, setup):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    def start_queries(setup):
        yield from start_ingest(spark, setup, [ORDER_PLACED, catalog.REVIEWS])
        writer = setup.messages(spark, "doomed").writeStream.foreachBatch(fail_batch)
        yield setup.start(spark, "doomed", writer)

    archive.deliver(ORDER_PLACED, make_order("a"))
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        supervise_queries(start_queries(replace(setup, trigger="1 minute")))
    assert not spark.streams.active


def test_startup_failure_stops_already_started_queries(spark, setup):
    with pytest.raises(ValueError, match="unknown topic"):
        supervise_queries(
            start_ingest(
                spark, replace(setup, trigger="1 minute"), [ORDER_PLACED, "heartbeat"]
            )
        )
    assert not spark.streams.active


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_arbitrary_text_round_trips(spark, archive, setup, file_format):
    # Build synthetic comments from characters and tokens that CSV parsers treat specially.
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "\ufeff",
        "\\N",
        "null",
        "🙂",
    ]
    rng = random.Random(1)
    comments = [None, "", "long " * 20_000]
    comments += ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(5000)]
    reviews = [
        {"deliveryTime": n, "eventType": text, "comment": text}
        for n, text in enumerate(comments)
    ]
    archive.deliver(catalog.REVIEWS, *reviews, None)
    supervise_queries(start_ingest(spark, setup, [catalog.REVIEWS], file_format))

    landed_df = read_landed(
        spark, setup.output(catalog.REVIEWS), catalog.REVIEWS, file_format
    )
    expected = [(n, text, text) for n, text in enumerate(comments)] + [
        (None, None, None)
    ]
    assert_same_rows(landed_df.select("deliveryTime", "eventType", "comment"), expected)
    assert landed_df.count() == len(expected)
    assert all(
        file.name.endswith(file_format) for file in data_files(setup.output_root)
    )


def test_archive_supports_batch_read_and_replay(spark, archive, setup):
    archive.deliver(ORDER_PLACED, make_order("a"))
    archive.deliver("heartbeat", None)
    supervise_queries(start_archive(spark, setup))
    archived_df = read_log(spark, setup.output_root)
    assert_same_rows(archived_df, collect_rows(spark.read.parquet(str(archive.path))))

    run_ingest(
        spark,
        replace(setup, source=replace(setup.source, path=setup.output(LOG_TABLE))),
    )
    assert read_ingested_ids(spark, setup) == ["a"]


def test_appended_and_backfilled_rows_are_read_with_streamed_rows(
    spark, archive, setup
):
    archive.deliver(ORDER_PLACED, make_order("a"))
    run_ingest(spark, setup)
    append_events(
        events(spark, ORDER_PLACED, [make_order("b", at_minute(-90))]),
        setup.output(ORDER_PLACED),
    )
    assert read_ingested_ids(spark, setup) == ["a", "b"]
    archive.deliver(ORDER_PLACED, make_order("c"))
    run_ingest(spark, setup)
    log_df = make_df(
        spark,
        catalog.MESSAGE_SCHEMA,
        [make_message(ORDER_PLACED, 0, make_order(order_id)) for order_id in "abcd"],
    )
    backfill_orders(log_df, setup.output(ORDER_PLACED))
    assert read_ingested_ids(spark, setup) == ["a", "b", "c", "d"]
    assert (
        read_time_range(spark, setup.output_root, ORDER_PLACED, end=at_minute(0))
        .first()
        .orderId
        == "b"
    )


def test_new_topics_share_one_log_read_and_keep_their_sources_on_restart(
    spark, archive, setup
):
    topics = [ORDER_PLACED, catalog.REVIEWS, catalog.PICKUPS, catalog.DELIVERIES]
    for topic in topics:
        archive.deliver(topic, make_order("a"))
    run_ingest(spark, setup)
    with running(start_ingest(spark, setup, topics)) as queries:
        supervise_queries(queries)
        sources = [query.lastProgress.sources[0].description for query in queries]
    assert [str(archive.path) in source for source in sources] == [
        True,
        True,
        False,
        False,
        False,
    ]

    archive.deliver(catalog.REVIEWS, make_order("b"))
    supervise_queries(start_ingest(spark, setup, [catalog.REVIEWS]))
    assert [read_events(spark, setup.output_root, name).count() for name in topics] == [
        1,
        2,
        1,
        1,
    ]


def test_custom_schema_can_evolve_and_reuse_envelope_column_names(
    spark, archive, setup
):
    for columns in ("value int", "value double, topic string"):
        archive.deliver("meter", {"timestamp": BASE_TIME, "value": 2, "topic": "gas"})
        schema = StructType.fromDDL(f"timestamp timestamp, {columns}")
        supervise_queries(
            start_ingest(spark, setup, ["meter"], schemas={"meter": schema})
        )
    landed_df = read_landed(spark, setup.output("meter"), schema)
    assert_same_rows(landed_df.select("value", "topic"), [(2.0, None), (2.0, "gas")])


def test_preview_respects_row_limit(spark, archive, setup, capsys):
    archive.deliver(ORDER_PLACED, make_order("first"), make_order("second"))
    supervise_queries(start_preview(spark, setup, [ORDER_PLACED], rows=1))
    stdout = capsys.readouterr().out
    assert f"{ORDER_PLACED}, batch 0" in stdout
    assert "first" in stdout and "second" not in stdout


def test_each_message_is_accepted_or_quarantined_exactly_once(spark, archive, setup):
    # The invalid payloads are synthetic test data.
    archive.deliver(
        ORDER_PLACED,
        make_order(""),
        make_order(None),
        make_order("a", None),
        b"\xfe",
        None,
    )
    archive.deliver("heartbeat", {})
    supervise_queries(start_validation(spark, setup))
    archive.deliver(catalog.REVIEWS, make_order(None), {})
    supervise_queries(start_validation(spark, setup))

    quarantine_df = read_quarantine(spark, setup.output_root)
    assert dict(quarantine_df.select("offset_no", "reason").collect()) == {
        1: "missing_id",
        2: "missing_time",
        3: "malformed",
        4: "null_payload",
        5: "unknown_topic",
        7: "missing_time",
    }
    assert quarantine_df.filter("reason = 'malformed'").first().value == b"\xfe"
    accepted_df = read_accepted(spark, setup.output_root).select("topic", "offset_no")
    assert_same_rows(accepted_df, [(ORDER_PLACED, 0), (catalog.REVIEWS, 6)])
    assert read_accepted(spark, setup.output_root, ORDER_PLACED).count() == 1
