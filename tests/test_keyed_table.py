"""Tests for KeyedTable upserts on Parquet."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_same_rows, data_files, make_df
from tiffin.sinks.keyed import KeyedTable, TableSpec, list_superseded_folders

SPEC = TableSpec("stock", "item string, units int", ("item",), snapshot_every=3)


def make_stock_df(spark, *rows):
    return make_df(spark, SPEC.columns, rows)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    assert not table.exists()
    assert table.read().dtypes == [("item", "string"), ("units", "int")]
    assert table.read().isEmpty()


@pytest.mark.parametrize("spec", [SPEC, replace(SPEC, section="pmod(hash(item), 3)")])
def test_upserts_and_deletes_match_dict_semantics_across_snapshots(
    spark, tmp_path, spec
):
    table, expected, rng = KeyedTable(spark, str(tmp_path), spec), {}, random.Random(3)
    items = [None, "", *"abcdef"]
    for units in range(8):
        upserted_keys, deleted_keys = rng.sample(items, 3), rng.sample(items, 2)
        table.upsert(
            make_stock_df(spark, *((item, units) for item in upserted_keys)),
            deleted=make_stock_df(spark, *((item, None) for item in deleted_keys)),
        )
        expected = {item: n for item, n in expected.items() if item not in deleted_keys}
        expected |= dict.fromkeys(upserted_keys, units)
        assert_same_rows(table.read(), expected.items())
    assert table.upsert_count() == 8


@pytest.mark.parametrize("keys", [("day",), ("day", "item")])
def test_repeated_upserts_to_one_partition_do_not_rewrite_others(spark, tmp_path, keys):
    spec = TableSpec("sales", "day date, item string, units int", keys, section="day")
    table = KeyedTable(spark, str(tmp_path), spec)
    unchanged_day = date(2025, 1, 1)
    updated_day = date(2025, 1, 2)

    def list_partition_files(day):
        return {
            file for file in data_files(tmp_path) if file.parent.name == f"day={day}"
        }

    table.upsert(
        make_df(spark, spec.columns, [(unchanged_day, "a", 1), (updated_day, "a", 1)])
    )
    files_before = list_partition_files(unchanged_day)
    for units in range(40):
        table.upsert(make_df(spark, spec.columns, [(updated_day, "a", units)]))
    assert list_partition_files(unchanged_day) == files_before != set()
    assert len(table.read().inputFiles()) < 12
    assert_same_rows(table.read(), [(unchanged_day, "a", 1), (updated_day, "a", 39)])


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    table.upsert(make_stock_df(spark, ("a", 1), ("a", 2), ("b", 1)))
    table.upsert(make_stock_df(spark, ("a", 3), ("b", 4), ("b", 5)))
    assert_same_rows(table.read(), [("a", 3), ("b", 4), ("b", 5)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    table.upsert(make_stock_df(spark, ("a", 1)))
    failing_units = when(col("id") == 7, raise_error("the executor is gone")).otherwise(
        2
    )
    with pytest.raises(Exception, match="the executor is gone"):
        table.upsert(
            spark.range(8).select(lit("a").alias("item"), failing_units.alias("units"))
        )
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_stock_df(spark, ("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_writer_deletes_only_its_own_superseded_commits(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SPEC).upsert(make_stock_df(spark, ("a", 0)))
    table = KeyedTable(spark, str(tmp_path), SPEC)
    for units in range(1, 7):
        table.upsert(make_stock_df(spark, ("b", units)))
    retained_commits = sorted(
        int(commit_dir.name[7:17]) for commit_dir in Path(table.path).iterdir()
    )
    assert retained_commits == [0, 3, 4, 5, 6, 6]
    (superseded_dir,) = list_superseded_folders(spark, table.path)
    assert "commit=0000000000-snapshot" in superseded_dir
    assert_same_rows(table.read(), [("a", 0), ("b", 6)])
