"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The corpus's suffix tree is too large for one machine, so it is partitioned near the root, as in
Mansour et al., "ERA" (2011). A prefix shared by too many suffixes is "heavy", and is extended word
by word until it is "light". Light prefixes are hash-partitioned into groups that fit in a task's
memory, and each task builds a group's subtree. Its full-depth internal nodes are repeats, and their
leaves are merged into maximal passages.

A passage so common that it is still heavy at full depth is already a full-depth node. Its
occurrences bypass the subtrees and are resolved by an aggregation, so skew cannot overload a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.frames import deduplicate_by_doc_id
from tiffin.llm.suffix_trees import (
    LEAF_DTYPES,
    Leaves,
    Subtree,
    Suffixes,
    find_maximal_repeats,
)
from tiffin.llm.words import (
    Words,
    iter_text_chunks,
    iter_document_chunks,
    to_list_array,
    run_bounds,
    splitmix64,
    word_count,
)
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_by_name
from tiffin.session import shuffle_partitions
from tiffin.storage import materialize_as_table

Batches = Iterator[pa.RecordBatch]

_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_PREFIX = 16
_MAX_HEAVY_PREFIXES = 4_000_000
_PACKED_CHUNK_TEXT_BYTES = 3 * 2**20

_PACKED_LEAVES_SCHEMA = "group int, " + ", ".join(
    f"{name} binary" for name in Leaves._fields
)
_REPEATS_SCHEMA = "doc_id long, position int"
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    group_suffixes: int = 1_000_000,
    waves: int = 2,
) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs in a document with a smaller id.

    Returns each document's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed`` and
    the ``removed`` ranges of word positions. Words are split on ASCII whitespace and compared
    without normalisation. Spans are matched against the original input, and a span that only
    repeats within one document is kept. Each task holds about ``group_suffixes`` suffixes. The
    groups are built in ``waves`` passes over the corpus; more passes need less scratch disk.

    Null texts stay null, and texts shorter than ``min_words`` are unchanged. Rows with a null id
    are excluded from matching, so they neither lose text nor cause removals. Rows that share an id
    are deduplicated, keeping the text that sorts last. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = deduplicate_by_doc_id(docs.select(col("doc_id").cast("long"), "text"))
    texts_with_id = texts.where(col("doc_id").isNotNull())
    plan = _Plan.of(texts_with_id, min_words, group_suffixes, waves)
    repeat_dfs = [
        materialize_as_table(
            _find_repeats_in_subtrees(texts_with_id, plan, wave), "repeats"
        )
        for wave in range(waves)
    ]
    if plan.has_common_passages:
        repeat_dfs.append(_find_common_passage_repeats(texts_with_id, plan))
    positions = collect_list("position").alias("positions")
    with_positions = lookup_join(
        texts, union_by_name(repeat_dfs).groupBy("doc_id").agg(positions), "doc_id"
    )
    cleaned = with_positions.mapInArrow(
        partial(_remove_passages, min_words), from_arrow_schema(_CLEANED_SCHEMA)
    )
    return cleaned.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _Plan:
    """The suffix tree's partitioning plan. It affects only load balancing, never the result."""

    depth: int
    groups: int
    waves: int
    heavy: pd.Index
    has_common_passages: bool

    @classmethod
    def of(
        cls, texts: DataFrame, depth: int, group_suffixes: int, waves: int
    ) -> "_Plan":
        """Build a plan, finding heavy prefixes of all lengths from one sample of the suffixes."""
        num_suffixes = texts.agg(F.sum(word_count("text"))).first()[0] or 1
        num_groups = max(
            math.ceil(num_suffixes / group_suffixes),
            shuffle_partitions(texts.sparkSession),
        )
        one_in = max(
            num_suffixes // (num_groups * _PREFIXES_PER_GROUP * _SAMPLES_PER_PREFIX), 1
        )
        sample = texts.mapInArrow(
            partial(_sample_suffixes, depth, one_in), "prefix long, length int"
        )
        threshold = _SAMPLES_PER_PREFIX
        counts = (
            sample.groupBy("prefix", "length").count().where(col("count") > threshold)
        )
        heavy_hitters = counts = materialize_as_table(counts, "prefixes")
        while heavy_hitters.count() > _MAX_HEAVY_PREFIXES:
            threshold *= 2
            heavy_hitters = counts.where(col("count") > threshold)
        table = heavy_hitters.select("prefix", "length").toArrow()
        prefixes = pd.Index(table["prefix"].to_numpy().view(np.uint64)).unique()
        return cls(
            depth, num_groups, waves, prefixes, depth in table["length"].to_numpy()
        )


def _iter_suffixes(
    batches: Batches, depth: int, chunk_bytes: int = 2**20
) -> Iterator[Suffixes]:
    for doc_ids, texts in iter_document_chunks(batches, chunk_bytes):
        yield Suffixes.of(doc_ids.to_numpy(), texts, depth)


def _sample_suffixes(depth: int, one_in: int, batches: Batches) -> Batches:
    for suffixes in _iter_suffixes(batches, depth):
        hashes = splitmix64(
            (suffixes.doc_id * 1_000_003 + suffixes.position).view(np.uint64)
        )
        indices = np.flatnonzero(hashes <= (2**64 - 1) // one_in)
        yield pa.record_batch(
            {
                "prefix": np.concatenate(list(suffixes.prefixes(indices))).view(
                    np.int64
                ),
                "length": np.repeat(
                    np.arange(1, depth + 1, dtype=np.int32), len(indices)
                ),
            }
        )


def _find_repeats_in_subtrees(texts: DataFrame, plan: _Plan, wave: int) -> DataFrame:
    """Find one wave's repeats, shuffling suffixes as one packed row per group and text chunk."""

    def pack_leaves(batches: Batches) -> Batches:
        for suffixes in _iter_suffixes(batches, plan.depth, _PACKED_CHUNK_TEXT_BYTES):
            prefixes, heavy_indices = suffixes.light_prefixes(plan.heavy)
            groups = (prefixes % plan.groups).astype(
                np.min_scalar_type(plan.groups + plan.waves)
            )
            in_wave = groups % plan.waves == wave
            in_wave[heavy_indices] = False
            indices = np.flatnonzero(in_wave)
            indices = indices[np.argsort(groups[indices], kind="stable")]
            bounds = run_bounds(groups[indices])
            fields = [
                _pack_binary_array(bounds, values)
                for values in suffixes.leaves(indices)
            ]
            group_ids = groups[indices[bounds[:-1]]].astype(np.int32)
            yield pa.record_batch([group_ids, *fields], ["group", *Leaves._fields])

    def find_group_repeats(packed_leaves: pa.Table) -> pa.Table:
        fields = (b"".join(packed_leaves[name].to_pylist()) for name in Leaves._fields)
        leaves = Leaves(*map(np.frombuffer, fields, LEAF_DTYPES))
        return pa.table(
            list(Subtree(leaves, plan.depth).repeats()), ["doc_id", "position"]
        )

    return (
        texts.mapInArrow(pack_leaves, _PACKED_LEAVES_SCHEMA)
        .groupBy("group")
        .applyInArrow(find_group_repeats, _REPEATS_SCHEMA)
    )


def _pack_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _find_common_passage_repeats(texts: DataFrame, plan: _Plan) -> DataFrame:
    def find_occurrences(batches: Batches) -> Batches:
        for suffixes in _iter_suffixes(batches, plan.depth):
            prefixes, heavy_indices = suffixes.light_prefixes(plan.heavy)
            bounds = run_bounds(suffixes.doc_id[heavy_indices])
            yield pa.record_batch(
                {
                    "doc_id": suffixes.doc_id[heavy_indices[bounds[:-1]]],
                    "nodes": to_list_array(
                        bounds, prefixes[heavy_indices].view(np.int64)
                    ),
                    "positions": to_list_array(
                        bounds, suffixes.position[heavy_indices]
                    ),
                }
            )

    schema = "doc_id long, nodes array<long>, positions array<int>"
    leaves = materialize_as_table(texts.mapInArrow(find_occurrences, schema), "common")
    # Safe to collect: these nodes are among the plan's heavy prefixes, whose count is bounded.
    by_node = leaves.select("doc_id", explode("nodes").alias("node")).groupBy("node")
    min_doc_id_by_node = by_node.agg(F.min("doc_id").alias("doc_id")).toArrow()
    min_doc_id_by_node = pd.Series(
        min_doc_id_by_node["doc_id"].to_numpy(), min_doc_id_by_node["node"].to_numpy()
    )

    def select_repeats(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"].take(batch["nodes"].value_parent_indices())
            min_doc_ids = min_doc_id_by_node.loc[
                batch["nodes"].flatten().to_numpy()
            ].to_numpy()
            occurrences = pa.record_batch(
                {"doc_id": doc_ids, "position": batch["positions"].flatten()}
            )
            yield occurrences.filter(pa.array(doc_ids.to_numpy() > min_doc_ids))

    return leaves.mapInArrow(select_repeats, _REPEATS_SCHEMA)


def _remove_passages(depth: int, batches: Batches) -> Batches:
    """Remove each repeated passage and its trailing whitespace, leaving other text unchanged."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = Words.of(texts)
            offset = 1
            cleaned_rows = []
            columns = (batch[name][rows] for name in ("doc_id", "text", "positions"))
            for text, doc_start, doc_end, doc_id, original, positions in zip(
                texts, words.bounds.tolist(), words.bounds[1:].tolist(), *columns
            ):
                cleaned_text, passages = text if original.is_valid else None, []
                if positions.is_valid and len(positions):
                    starts, ends = find_maximal_repeats(
                        positions.values.to_numpy(), depth
                    )
                    byte_offsets = np.append(
                        words.starts[doc_start:doc_end] - offset, len(text)
                    )
                    retained_spans = zip(
                        [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
                    )
                    cleaned_text = b"".join(
                        text[start:stop] for start, stop in retained_spans
                    )
                    passages = list(zip(starts.tolist(), ends.tolist()))
                num_removed = sum(stop - start for start, stop in passages)
                cleaned_rows.append(
                    (
                        doc_id.as_py(),
                        cleaned_text,
                        doc_end - doc_start,
                        num_removed,
                        passages,
                    )
                )
                offset += len(text) + 1
            yield pa.RecordBatch.from_struct_array(
                pa.array(cleaned_rows, pa.struct(_CLEANED_SCHEMA))
            )
