"""Splitting batches of texts into words and hashing runs of words, for use inside tasks.

Everything works on UTF-8 bytes and on a whole batch at once, so no Python object is made per word.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Ways to read a text. Only ASCII is affected: its white space, its capitals, its punctuation.
CASE_PRESERVING_TABLE = _make_translation_table(string.whitespace, lower_case=False)
LOWER_CASE_TABLE = _make_translation_table(string.whitespace, lower_case=True)
_STRIP_PUNCTUATION_TABLE = _make_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)

# The Unicode blocks of Latin-1, general and East Asian punctuation and spaces.
_UNICODE_PUNCTUATION_RE = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class Words:
    """The words of several texts in a row. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], spelling: bytes = CASE_PRESERVING_TABLE
    ) -> "Words":
        """Split texts. In ``data``, one space precedes each text."""
        data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(spelling), np.uint8
        )
        inside = data != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def bare(cls, texts: Sequence[bytes]) -> "Words":
        """Split texts into words without case or punctuation, in any script."""

        def folded(text: bytes) -> bytes:
            return _UNICODE_PUNCTUATION_RE.sub(
                " ", text.decode(errors="replace").casefold()
            ).encode()

        return cls.of(
            [text if text.isascii() else folded(text) for text in texts],
            _STRIP_PUNCTUATION_TABLE,
        )

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def run_starts(self, length: int) -> np.ndarray:
        """The words at which a run of ``length`` words begins and stays inside its text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each offset, as one number."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return eight[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.bytes_at(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        pieces = self.bytes_at(self.starts[word] + skipped, lengths[word] - skipped)
        np.add.at(
            hashes, word, splitmix64(splitmix64(pieces) + skipped.view(np.uint64))
        )
        return splitmix64(hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that looks random: the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of each run of ``length`` values, in constant time per run."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(), out=sums[1:]
    )
    back_to_start = np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
    return splitmix64((sums[length:] - sums[:count]) * back_to_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def iter_text_chunks(
    texts: pa.Array, size: int = 2**20
) -> Iterator[tuple[slice, list[bytes]]]:
    """Whole texts in lists of about ``size`` bytes, with their rows. Null becomes empty."""
    texts = texts.cast(pa.large_binary())
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_bounds(np.cumsum(lengths) // size)
    for rows in map(slice, bounds[:-1], bounds[1:]):
        yield rows, [text or b"" for text in texts[rows].to_pylist()]


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The ``doc_id`` and ``text`` of a task's batches, in chunks of about ``size`` bytes."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], size):
            yield batch["doc_id"][rows], texts


def to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """An Arrow column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow column with a list for each row of a matrix."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Words.of(texts).counts() for _, texts in iter_text_chunks(column)]
            )
        )

    return arrow_udf(count, "long")(text)
