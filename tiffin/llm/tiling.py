"""Running Karp-Rabin greedy string tiling of two word sequences (Wise, 1993)."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tiffin.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A span of words shared by the item and the text, with zero-based word positions."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_length`` words, longest first.

    Ties are broken by earliest position in the item, then in the text. Spans are matched by hash
    without enumerating all pairs, so memory stays linear even when both sequences repeat one
    phrase throughout.
    """
    item_seeds, text_seeds = (
        rolling_hashes(words, min_length) for words in (item, text)
    )
    item_seq = _TilingSequence(item, np.isin(item_seeds, text_seeds), min_length)
    text_seq = _TilingSequence(text, np.isin(text_seeds, item_seeds), min_length)
    tiles, max_length = [], len(item)
    while length := _longest_match_length(item_seq, text_seq, min_length, max_length):
        tiles += _match_tiles(item_seq, text_seq, length)
        max_length = length - 1
    return tiles


class _TilingSequence:
    """The segments of a word sequence spanned by shared seeds, with a mask of unmarked words."""

    def __init__(self, words: np.ndarray, is_shared: np.ndarray, seed_length: int):
        in_shared_seed = np.zeros(len(words), bool)
        for offset in range(seed_length):
            in_shared_seed[offset : offset + len(is_shared)] |= is_shared
        # Keep the word after each segment as a marked separator so matches can't cross segments.
        self.positions = np.flatnonzero(in_shared_seed | np.roll(in_shared_seed, 1))
        self.words, self.free = words[self.positions], in_shared_seed[self.positions]

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all spans of ``length`` unmarked words."""
        prefix_sums = np.append(0, np.cumsum(self.free))
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, rolling_hashes(self.words, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        return self.free[start : start + length].all()

    def cover(self, start: int, length: int) -> int:
        """Mark a span as tiled and return its start position in the original sequence."""
        self.free[start : start + length] = False
        return int(self.positions[start])


def _longest_match_length(
    item: _TilingSequence, text: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Return the length of the longest unmarked match within the bounds, or 0 if there is none."""

    def has_match(length: int) -> bool:
        return np.isin(text.free_runs(length)[1], item.free_runs(length)[1]).any()

    lengths = range(
        min(max_length, item.free.sum(), text.free.sum()), min_length - 1, -1
    )
    index = bisect_left(lengths, True, key=has_match)
    return lengths[index] if index < len(lengths) else 0


def _match_tiles(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[Tile]:
    """Match each unmarked item span, in order, to the earliest equal unmarked span of the text."""
    starts, hashes = text.free_runs(length)
    order = np.argsort(hashes, kind="stable")
    starts = starts[order]
    hashes = hashes[order]
    candidates_by_hash = {}
    for item_start, span_hash in zip(*item.free_runs(length)):
        if not item.is_free(item_start, length):
            continue
        candidates = starts[
            np.searchsorted(hashes, span_hash) : np.searchsorted(
                hashes, span_hash, "right"
            )
        ]
        for text_start in candidates_by_hash.setdefault(span_hash, iter(candidates)):
            if text.is_free(text_start, length):
                yield Tile(
                    item.cover(item_start, length),
                    text.cover(text_start, length),
                    length,
                )
                break
