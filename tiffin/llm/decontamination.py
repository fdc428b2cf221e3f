"""Detect benchmark items in a corpus by greedy string tiling, even if their parts are reordered.

Word n-grams serve as seeds. Each task matches its documents' seeds against an index of one block of
items, so the corpus is never shuffled. If the shared seeds could cover enough of an item, the item
and document are tiled with their longest common word sequences. The fraction of the item covered
by tiles determines whether it has leaked.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.tiling import Tile, find_greedy_tiles
from tiffin.llm.words import (
    Words,
    iter_document_chunks,
    rolling_hashes,
    run_bounds,
    concat_ranges,
)
from tiffin.operators.joins import filter_by_keys
from tiffin.operators.rows import union_by_name
from tiffin.storage import materialize_as_table

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Settings for benchmark leak detection.

    An item has leaked if tiles of ``min_tile`` or more words cover at least ``min_coverage`` of it.

    ``block_bytes`` is the approximate amount of benchmark text held by each task. Larger benchmarks
    are split into blocks, each requiring a separate scan of the corpus.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 * 2**20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored. Text that is null,
    empty or shorter than a tile never matches. Null ids are preserved. Duplicate documents are
    reported once per row, while duplicate items are deduplicated. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    items = benchmark.select("item_id", col("text").cast("binary")).dropna(
        subset="text"
    )
    n_blocks = (
        items.agg(F.sum(length("text"))).first()[0] or 0
    ) // rule.block_bytes + 1
    texts = docs.select(col("doc_id").cast("long"), "text")
    block_results = []
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).distinct()
        index = _SeedIndex(block_items.collect(), rule)
        leaks = texts.mapInArrow(
            partial(_find_leaks_in_batches, index), from_arrow_schema(_LEAK_SCHEMA)
        )
        block_results.append(materialize_as_table(leaks, "leaks"))
    return union_by_name(block_results)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is evaluated on its own text."""
    row_key = xxhash64(docs["doc_id"], docs["text"])
    leaks = find_leaks(docs.select(row_key.alias("doc_id"), "text"), benchmark, rule)
    return filter_by_keys(docs, row_key, leaks.select("doc_id"), "left_anti")


class _SeedIndex:
    """Inverted index from each seed to its starting word positions in a block of items."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]], rule: LeakRule):
        words = Words.bare([text for _, text in items])
        self.rule = rule
        self.item_ids = [item_id for item_id, _ in items]
        self.hashes = words.hashes()
        self.bounds = words.bounds
        positions = words.run_starts(rule.min_tile)
        seeds = rolling_hashes(self.hashes, rule.min_tile)[positions]
        order = np.argsort(seeds)
        self.places = positions[order]
        self.place_bounds = run_bounds(seeds[order])
        self.seeds = pd.Index(seeds[order][self.place_bounds[:-1]])

    def shared_seeds(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, seed indices) for each text that shares seeds with the block."""
        starts = words.run_starts(self.rule.min_tile)
        seed_indices = self.seeds.get_indexer(
            rolling_hashes(hashes, self.rule.min_tile)[starts]
        )
        text_indices = (
            np.searchsorted(words.bounds, starts[seed_indices >= 0], "right") - 1
        )
        seed_indices = seed_indices[seed_indices >= 0]
        bounds = run_bounds(text_indices)
        for start, end in zip(bounds, bounds[1:]):
            yield text_indices[start], pd.unique(seed_indices[start:end])

    def candidates(self, seed_indices: np.ndarray) -> np.ndarray:
        """Return indices of items with enough seed coverage, an upper bound on tile coverage."""
        starts = self.place_bounds[seed_indices]
        positions = np.sort(
            self.places[
                concat_ranges(starts, self.place_bounds[seed_indices + 1] - starts)
            ]
        )
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self.rule.min_tile), self.rule.min_tile
        )
        item_indices = np.searchsorted(self.bounds, positions, "right") - 1
        starts = run_bounds(item_indices)[:-1]
        items = item_indices[starts]
        n_covered = np.add.reduceat(newly_covered, starts)
        sizes = self.bounds[items + 1] - self.bounds[items]
        return items[n_covered / sizes >= self.rule.min_coverage]


def _find_leaks_in_batches(
    index: _SeedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_document_chunks(batches):
        words, leaks = Words.bare(texts), []
        hashes = words.hashes()
        for doc_index, seed_indices in index.shared_seeds(words, hashes):
            doc_hashes = hashes[words.bounds[doc_index] : words.bounds[doc_index + 1]]
            for item_index in index.candidates(seed_indices):
                item_hashes = index.hashes[
                    index.bounds[item_index] : index.bounds[item_index + 1]
                ]
                tiles = find_greedy_tiles(item_hashes, doc_hashes, index.rule.min_tile)
                coverage = sum(tile.length for tile in tiles) / len(item_hashes)
                if coverage >= index.rule.min_coverage:
                    leaks.append(
                        (
                            doc_ids[doc_index].as_py(),
                            index.item_ids[item_index],
                            coverage,
                            tiles,
                        )
                    )
        if leaks:
            yield pa.RecordBatch.from_struct_array(
                pa.array(leaks, pa.struct(_LEAK_SCHEMA))
            )
