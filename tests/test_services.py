"""Tests for environment settings, Kafka reader options and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    BASE_TIME,
    at_minute,
    data_files,
    events,
    make_df,
    collect_rows,
)
from tiffin import catalog, cli
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.maintenance.daily_revenue import DailyRevenue
from tiffin.operators.decoding import with_calendar
from tiffin.plans.registry import JOBS
from tiffin.settings import load_stream_setup
from tiffin.sinks.events import append_batch
from tiffin.sources.messages import kafka_records_to_messages
from tiffin.storage import materialize, new_work_dir, get_checkpoint_dir
from tiffin.streaming.orders import read_unique_orders
from tiffin.streaming.validation import read_accepted


def test_defaults_use_local_broker_latest_offsets_and_one_minute_trigger():
    setup = load_stream_setup({"S3_BUCKET": "lake"})
    assert setup.output("t") == "s3a://lake/events/t"
    assert setup.checkpoint("t") == "s3a://lake/checkpoints/t"
    assert setup.trigger == "1 minute"
    expected = {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert setup.source.reader_options(["a", "b"]).items() >= expected.items()


def test_sasl_is_configured_without_exposing_password():
    # The hosts and credentials are dummy values.
    setup = load_stream_setup(
        {
            "S3_BUCKET": "lake",
            "KAFKA_ADDRESS": "one.example, two.example",
            "KAFKA_PORT": "9093",
            "KAFKA_USERNAME": "reader",
            "KAFKA_PASSWORD": 'made"up',
            "STARTING_OFFSETS": "earliest",
            "MAX_OFFSETS_PER_TRIGGER": "1000",
        }
    )
    options = setup.source.reader_options(())
    assert options["kafka.bootstrap.servers"] == "one.example:9093,two.example:9093"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="made\\"up";'
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "1000",
    )
    assert "subscribePattern" in options and "subscribe" not in options
    assert "made" not in repr(setup)


@pytest.mark.parametrize(
    ("environment", "complaint"),
    [
        ({"OUTPUT_PATH": "/out"}, "CHECKPOINT_PATH"),
        ({"S3_BUCKET": "lake", "STARTING_OFFSETS": "middle"}, "middle"),
        ({"S3_BUCKET": "lake", "KAFKA_USERNAME": "reader"}, "KAFKA_PASSWORD"),
    ],
)
def test_invalid_settings_are_rejected(environment, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_stream_setup(environment)


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = kafka_records_to_messages(
        make_df(spark, kafka_schema, [(b"k", b"{}", "t", 2, 7, BASE_TIME)])
    )
    assert messages.schema == catalog.MESSAGE_SCHEMA
    assert collect_rows(messages) == [("t", 2, 7, BASE_TIME, "k", b"{}")]


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_dir(spark, "x")
    second = new_work_dir(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_writes_to_checkpoint_dir_without_caching(spark):
    files_before = data_files(get_checkpoint_dir(spark))
    df = materialize(spark.range(10))
    assert data_files(get_checkpoint_dir(spark)) - files_before
    assert not df.is_cached and df.count() == 10


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def tiffin(spark, archive, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    environment = {
        "MESSAGE_LOG_PATH": archive.path,
        "OUTPUT_PATH": tmp_path / "out",
        "CHECKPOINT_PATH": tmp_path / "checkpoints",
        "STARTING_OFFSETS": "earliest",
        "TRIGGER_INTERVAL": "available-now",
    }
    for name, value in environment.items():
        monkeypatch.setenv(name, str(value))

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_end_to_end_from_ingestion_to_report(spark, tiffin, archive, tmp_path):
    topic = catalog.PLACED
    output_dir = tmp_path / "out"
    for restaurant, minute in (("early_bird", 0), ("night_owl", 30)):
        archive.deliver(
            topic,
            dict(orderId="o", restaurantId=restaurant, timestamp=at_minute(minute)),
        )
        assert restaurant in tiffin("ingest", "--topics", topic, "--preview")

    report = tiffin("report", "orders", output_dir, "--since", "2025-01-01T00:10")
    assert "night_owl" in report and "early_bird" not in report

    assert "2 rows" in tiffin(
        "compact", topic, output_dir / topic, tmp_path / "tidy" / topic
    )
    assert len(data_files(tmp_path / "tidy")) == 1
    tiffin("run", "orders_by_hour", tmp_path / "tidy", "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(0, 2)]

    tiffin("append", topic, tmp_path / "tidy" / topic, output_dir / topic)
    tiffin("explore", output_dir / topic, "hour", "--output", tmp_path / "explored")
    assert (
        spark.read.parquet(str(tmp_path / "explored/summary")).first().value_count == 4
    )

    tiffin("live", "unique_orders")
    assert read_unique_orders(spark, str(output_dir)).count() == 2


def test_cli_backfills_and_refreshes_tables(spark, tiffin, archive, tmp_path):
    topic = catalog.PLACED
    tables_dir = tmp_path / "stored"
    existing_order, missing_order = (
        dict(orderId=order_id, timestamp=at_minute(0), totalAmount=2.5)
        for order_id in "ab"
    )
    append_batch(events(spark, topic, [existing_order]), str(tables_dir / topic))
    archive.deliver(topic, existing_order, missing_order)
    tiffin("live", "archive")

    tiffin("refresh", "revenue", tables_dir, tmp_path / "derived")
    tiffin("backfill", tmp_path / "out", tables_dir / topic)
    tiffin(
        "refresh", "revenue", tables_dir, tmp_path / "derived", "--since", "2025-01-01"
    )

    revenue = DailyRevenue(spark, str(tmp_path / "derived")).read()
    assert revenue.select("order_count", "revenue").collect() == [(2, 5.0)]


def test_cli_lists_every_job_with_description(tiffin):
    lines = [line.split(maxsplit=1) for line in tiffin("list").splitlines()]
    assert [name for name, description in lines] == list(JOBS)


def test_cli_erase_and_retire_list_files_without_deleting_them(
    spark, tiffin, awkward_tables, tmp_path
):
    files_to_delete = tiffin(
        "erase", awkward_tables, tmp_path / "erased", "2024-12-10"
    ).split()
    assert len(files_to_delete) == 5 and all(
        Path(urlparse(file).path).exists() for file in files_to_delete
    )

    pings = with_calendar(
        events(spark, catalog.LOCATIONS, [{"timestamp": at_minute(0)}])
    )
    append_batch(pings, str(tmp_path / "pings"), CALENDAR_COLUMNS)
    (file,) = tiffin(
        "retire", tmp_path / "pings", tmp_path / "days", "--as-of", "2025-02-01"
    ).split()
    assert data_files(tmp_path / "pings") == {Path(urlparse(file).path)}


def test_cli_replays_quarantined_messages(spark, tiffin, archive, tmp_path):
    archive.deliver(catalog.REVIEWS, {"timestamp": "1735689600"})
    tiffin("live", "validation")
    tiffin("recover", tmp_path / "out", "quoted_epochs")
    assert read_accepted(spark, str(tmp_path / "out"), catalog.REVIEWS).count() == 1
