from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.support import assert_matches_sql, assert_same_rows, undo_commit, write_table
from tiffin.llm.exact_dedup import ExactDeduplicator
from tiffin.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicates
from tiffin.session import default_settings
from tiffin.streaming.runtime import AVAILABLE_NOW, running


@pytest.fixture
def inbox(tmp_path):
    (input_dir := tmp_path / "new documents").mkdir()
    return input_dir


def deliver(input_dir, name, *rows):
    schema = (
        StructType().add("doc_id", "long").add("text", "string").add("digest", "string")
    )
    write_table(
        input_dir / f"{name}.parquet",
        schema,
        [dict(zip(schema.names, row)) for row in rows],
    )


def make_deduplicator(spark, input_dir, **options):
    return ExactDeduplicator(
        spark, str(input_dir), str(input_dir.parent / "store"), **options
    )


def test_sample_documents_match_reference_sql(spark, sample_tables):
    assert_matches_sql(
        exact_duplicates(spark, sample_tables), sample_tables, EXACT_DUPLICATES_SQL
    )


def test_edge_case_rows_after_empty_input(spark, inbox):
    deliver(inbox, "empty")
    assert make_deduplicator(spark, inbox).catch_up().count() == 0
    long_text = "word " * 300_000
    deliver(
        inbox,
        "odd",
        (2, None, "extra"),
        (1, ""),
        (3, " "),
        (4, "\t\n"),
        (None, "a b"),
        (5, "a\r\nb"),
        (6, "A b"),
        (7, long_text + "x"),
        (7, long_text + "x"),
        (8, long_text + "y"),
        (None, "alone"),
    )
    assert_same_rows(
        make_deduplicator(spark, inbox).catch_up().drop("digest"),
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (None, 5, 2, False),
            (5, 5, 2, True),
            (6, 6, 1, True),
            (7, 7, 2, True),
            (7, 7, 2, True),
            (8, 8, 1, True),
            (None, None, 1, True),
        ],
    )


def test_state_handles_restarts_replays_and_hash_collisions(spark, inbox):
    deliver(inbox, "first", *((1000 + n, f"text {n}") for n in range(600)))
    make_deduplicator(spark, inbox, digest_bytes=1).catch_up()
    undo_commit(inbox.parent / "store/checkpoint/commits")
    deliver(inbox, "second", *((n, f"text\t{n}") for n in range(300)))
    expected = [(n, n, 2, True) for n in range(300)] + [
        (1000 + n, n, 2, False) for n in range(300)
    ]
    expected += [(n, n, 1, True) for n in range(1300, 1600)]
    make_deduplicator(spark, inbox, digest_bytes=1).catch_up()
    assert_same_rows(
        make_deduplicator(spark, inbox, digest_bytes=1).catch_up().drop("digest"),
        expected,
    )

    state = (
        spark.read.format("statestore")
        .load(str(inbox.parent / "store/checkpoint"))
        .collect()
    )
    assert 200 < len(state) <= 256
    assert all(row.value[0].location.file.endswith("first.parquet") for row in state)


def test_digest_match_raises_if_referenced_row_is_missing(spark, inbox):
    deliver(inbox, "first", (1, "text"))
    make_deduplicator(spark, inbox).catch_up()
    deliver(inbox, "first")
    deliver(inbox, "second", (2, "text"))
    with pytest.raises(StreamingQueryException, match="has changed"):
        make_deduplicator(spark, inbox).catch_up()


def test_small_state_store_uses_little_local_disk(spark, inbox):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    deliver(inbox, "first", (1, "text"))
    with running([make_deduplicator(spark, inbox).start("1 second")]) as (query,):
        query.processAllAvailable()
        manifests = set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        allocated_bytes = [path.stat().st_blocks * 512 for path in manifests]
    assert allocated_bytes and max(allocated_bytes) < 2**20


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_comparisons_are_split_across_tasks(spark, inbox):
    for start in range(0, 8000, 2000):
        deliver(
            inbox, f"from {start}", *((n, "same") for n in range(start, start + 2000))
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, small_partition_conf):
        decisions = make_deduplicator(spark, inbox).catch_up()
    assert_same_rows(
        decisions.drop("digest"), [(n, 0, 8000, n == 0) for n in range(8000)]
    )
    # Each task writes its results to a separate file.
    ledger = spark.read.parquet(str(inbox.parent / "store/ledger/*"))
    assert (
        ledger.groupBy("_metadata.file_path").count().filter("count > 4000").isEmpty()
    )


def test_stream_reads_each_document_once(spark, inbox):
    deliver(inbox, "first", (1, "a"), (2, "a"), (2, "a"), (3, None), (None, ""))
    with running([make_deduplicator(spark, inbox).start(AVAILABLE_NOW)]) as (query,):
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 5
    assert_same_rows(
        make_deduplicator(spark, inbox).decisions().drop("digest"),
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (2, 1, 3, False),
            (3, 3, 2, True),
            (None, 3, 2, False),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_decisions_are_split_across_tasks(spark, inbox):
    assert make_deduplicator(spark, inbox).decisions().isEmpty()
    deliver(
        inbox,
        "flood",
        *[(2, "same")] * 19_999,
        (1, "same"),
        (None, "other"),
        (None, "other"),
    )
    decisions = make_deduplicator(spark, inbox).catch_up().drop("digest")
    expected = [(2, 1, 20_000, False)] * 19_999 + [(1, 1, 20_000, True)]
    assert_same_rows(decisions, expected + [(None, None, 2, True)] * 2)
    assert (
        decisions.groupBy(spark_partition_id())
        .count()
        .filter("count > 15000")
        .isEmpty()
    )
