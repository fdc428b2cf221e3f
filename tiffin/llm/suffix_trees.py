"""Word-level suffixes, their variable-length prefixes, and per-group suffix subtrees.

Suffixes are shuffled without their text. A suffix's path encodes its leading words as symbols of a
few bits each, followed by 44 or more bits of their Karp-Rabin hash. As in a blind trie, the symbols
determine the tree structure and the hash verifies a match. Two different passages in one group
collide with probability at most 2**-44, or 2**-96 if they are unrelated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tiffin.llm.words import Words, rolling_hashes, run_bounds, splitmix64

_PATH_BITS = 52


class Leaves(NamedTuple):
    """Suffix tree leaves in columnar form, with one array per field."""

    path: np.ndarray
    check: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


LEAF_DTYPES = Leaves(np.uint64, np.uint32, np.int64, np.int32)


@dataclass(frozen=True)
class Suffixes:
    """All suffixes of at least ``depth`` words in a batch of texts."""

    depth: int
    hashes: np.ndarray
    starts: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: Sequence[bytes], depth: int) -> "Suffixes":
        words = Words.of(texts)
        starts = words.run_starts(depth)
        counts = np.maximum(words.counts() - depth + 1, 0)
        positions = (starts - np.repeat(words.bounds[:-1], counts)).astype(np.int32)
        return cls(depth, words.hashes(), starts, np.repeat(doc_ids, counts), positions)

    def prefixes(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the selected suffixes' prefix hashes for each length from 1 to ``depth``."""
        starts = self.starts[indices]
        prefix = np.zeros(len(starts), np.uint64)
        for length in range(self.depth):
            prefix = splitmix64(prefix + self.hashes[starts + length])
            yield prefix

    def light_prefixes(self, heavy_prefixes: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-heavy prefix, and the indices of suffixes with none."""
        prefix = splitmix64(self.hashes[self.starts])
        heavy_indices = np.flatnonzero(heavy_prefixes.get_indexer(prefix) >= 0)
        for length in range(1, self.depth):
            extended = splitmix64(
                prefix[heavy_indices] + self.hashes[self.starts[heavy_indices] + length]
            )
            prefix[heavy_indices] = extended
            heavy_indices = heavy_indices[heavy_prefixes.get_indexer(extended) >= 0]
        return prefix, heavy_indices

    def leaves(self, indices: np.ndarray) -> Leaves:
        """Return the selected suffixes as leaves with encoded paths."""
        num_symbols, bits = _get_path_encoding(self.depth)
        fingerprints = rolling_hashes(self.hashes, self.depth)
        paths = fingerprints >> (num_symbols * bits)
        symbols = self.hashes >> (64 - bits)
        for index in range(num_symbols):
            paths |= symbols[index : index + len(paths)] << (64 - bits * (index + 1))
        starts = self.starts[indices]
        checksums = fingerprints.astype(np.uint32)
        return Leaves(
            paths[starts],
            checksums[starts],
            self.doc_id[indices],
            self.position[indices],
        )


class Subtree:
    """The suffix tree of one group, truncated at ``depth`` words.

    It is stored as a suffix array and a longest common prefix (LCP) array: the sorted leaves, and
    the depth of each leaf's lowest common ancestor with the previous leaf. A node at a given depth
    is a maximal run of leaves whose branch depths are at least that depth.
    """

    def __init__(self, leaves: Leaves, depth: int):
        self._leaves = leaves
        self._order = np.argsort(leaves.path)
        num_symbols, bits = _get_path_encoding(depth)
        paths = leaves.path[self._order]
        thresholds = [
            1,
            *(2 ** (64 - bits * length) for length in range(num_symbols, 0, -1)),
        ]
        unmatched_levels = np.searchsorted(
            np.array(thresholds, np.uint64), paths[1:] ^ paths[:-1], "right"
        )
        self._bottom = num_symbols + 1
        self.branch_depths = np.append(0, self._bottom - unmatched_levels)

    def deep_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf indices grouped by full-depth internal node, and the group boundaries."""
        matches_previous = self.branch_depths == self._bottom
        has_match = matches_previous | np.append(matches_previous[1:], False)
        leaf_indices = self._order[has_match]
        node_keys = (
            np.cumsum(~matches_previous[has_match]) << 32
            | self._leaves.check[leaf_indices]
        )
        order = np.argsort(node_keys)
        return leaf_indices[order], run_bounds(node_keys[order])

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return doc ids and positions of leaves that match an earlier document at full depth."""
        leaf_indices, bounds = self.deep_nodes()
        doc_ids = self._leaves.doc_id[leaf_indices]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )
        repeat_indices = leaf_indices[doc_ids > min_doc_ids]
        return (
            self._leaves.doc_id[repeat_indices],
            self._leaves.position[repeat_indices],
        )


def find_maximal_repeats(
    positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a document's overlapping or adjacent repeats and return their starts and ends."""
    starts = np.sort(positions)
    has_gap = np.diff(starts) > depth
    return starts[np.append(True, has_gap)], starts[np.append(has_gap, True)] + depth


def _get_path_encoding(depth: int) -> tuple[int, int]:
    """Return the number of words encoded in a path and the number of bits per word."""
    num_symbols = min(depth, _PATH_BITS)
    return num_symbols, _PATH_BITS // num_symbols
