import zlib
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.support import documents, read_table_rows
from tests.support import get_final_plan, collect_rows
from tiffin.llm.frames import read_table
from tiffin.llm.jobs import shard_manifest
from tiffin.llm.sharding import assign_shards, write_shards

SOURCE_SIZES = {"hot": 700, "middling": 203, None: 80, "rare": 17}
ROWS = [
    (n, "text", "en", name) for n, name in enumerate(Counter(SOURCE_SIZES).elements())
]


def test_shards_preserve_source_mix_and_have_contiguous_slots(spark, as_if_large):
    assignments = collect_rows(
        assign_shards(documents(spark, ROWS), 7).select("source", "shard", "slot")
    )
    for shard in range(7):
        slots = sorted(slot for _, shard_id, slot in assignments if shard_id == shard)
        assert slots in (list(range(142)), list(range(143)))
        source_counts = Counter(
            source for source, shard_id, _ in assignments if shard_id == shard
        )
        assert all(
            abs(source_counts[name] - size / 7) < 3
            for name, size in SOURCE_SIZES.items()
        )


def test_assignment_depends_on_seed_not_input_order(spark):
    def get_assignments(rows, seed):
        result = assign_shards(documents(spark, rows), 4, seed)
        return set(collect_rows(result.select("doc_id", "shard", "slot")))

    assert (
        get_assignments(ROWS, 1)
        == get_assignments(ROWS[::-1], 1)
        != get_assignments(ROWS, 2)
    )


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    rows = (
        [(None, None, None, None)] * 2
        + [(1, "", "en", "a")] * 2
        + [(2, "x" * 10**6, "en", "a")]
    )
    docs = documents(spark, rows)
    result = assign_shards(docs, 8)
    assert sorted(result.columns) == sorted(docs.columns)
    assignments = result.collect()
    assert Counter(tuple(row)[:4] for row in assignments) == Counter(rows)
    assert len({row.shard for row in assignments}) == 5
    assert {(row.slot, row.group) for row in assignments} == {(0, "extra")}
    assert assign_shards(documents(spark, []), 8).count() == 0


def test_text_column_is_scanned_and_shuffled_once(
    spark, sample_tables, as_if_large, capsys
):
    assign_shards(read_table(spark, sample_tables, "documents"), 8).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Scan parquet" in node and "text#" in node for node in nodes) == 1
    assert (
        sum(
            ") Exchange" in node and ("row#" in node or "text#" in node)
            for node in nodes
        )
        == 1
    )


def test_written_blocks_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS), 2), str(tmp_path / "out"), 200)
    blocks = [
        pq.read_table(tmp_path / f"out/shard=1/block={block_id}")
        for block_id in range(3)
    ]
    assert [slot for block in blocks for slot in block["slot"].to_pylist()] == list(
        range(500)
    )


def test_manifest_covers_all_documents_without_udfs_or_single_partition(
    spark, sample_tables
):
    manifest = shard_manifest(spark, sample_tables)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_tables, "documents")
    }
    expected = {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert (
        set(collect_rows(manifest.select("doc_id", "size", "text_crc32"))) == expected
    )
    plan = get_final_plan(manifest)
    assert not any(name in plan for name in ("Python", "Arrow", "SinglePartition"))
