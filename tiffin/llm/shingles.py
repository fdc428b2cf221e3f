"""Sets of word shingles, their minwise tokens and their exact overlap, for use inside tasks."""

from collections.abc import Sequence

import numpy as np

from tiffin.llm.words import LOWER_CASE_TABLE, Words, rolling_hashes

NUM_MINHASHES = 128
PARITY_BITS = 1024


def compute_shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` words, as sorted 64-bit hashes.

    A shorter text is one shingle, and a text without words has none.
    """
    words = Words.of(texts, LOWER_CASE_TABLE)
    hashes = words.hashes()
    bounds = words.bounds.tolist()
    sets = []
    runs = rolling_hashes(hashes, length)
    for first, end in zip(bounds, bounds[1:]):
        if end - first < length:
            sets.append(rolling_hashes(hashes[first:end], max(end - first, 1)))
            continue
        shingles = np.sort(runs[first : end - length + 1])
        is_new = shingles[1:] != shingles[:-1]
        sets.append(shingles if is_new.all() else shingles[np.append(True, is_new)])
    return sets


def compute_minhashes(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """For each set, its least member under each of ``TOKENS`` random orders.

    Two sets agree in a token with a probability equal to their Jaccard similarity.
    """
    filled = [members if len(members) else np.zeros(1, np.uint64) for members in sets]
    firsts = np.cumsum([0, *map(len, filled[:-1])])
    members = np.concatenate(filled).astype(np.uint32)
    orders = (
        np.random.default_rng(seed).integers(2**32, size=NUM_MINHASHES, dtype=np.uint32)
        | 1
    )
    tokens = np.empty((NUM_MINHASHES, len(sets)), np.uint32)
    permuted = np.empty_like(members)
    for row, multiplier in zip(tokens, orders):
        np.minimum.reduceat(
            np.multiply(members, multiplier, out=permuted), firsts, out=row
        )
    return np.ascontiguousarray(tokens.T)


def compute_two_bit_sketches(tokens: np.ndarray) -> np.ndarray:
    """Two bits of each token in four numbers: the first bits of all tokens, then the second."""
    bits = np.hstack([tokens >> 4 & 1, tokens >> 5 & 1]).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64)


def compute_odd_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Odd sketches (Mitzenmacher, Pagh and Pham, 2014): each member flips one of ``PARITY_BITS``.

    Shared members cancel, so two sketches differ only where the members of one set alone fall.
    """
    bins = (np.concatenate(sets) >> 32).astype(np.int64) % PARITY_BITS
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    flipped = np.zeros(len(sets) * PARITY_BITS // 64, np.int64)
    np.bitwise_xor.at(flipped, (owners * PARITY_BITS + bins) >> 6, 1 << (bins & 63))
    return flipped.reshape(len(sets), -1)


def overlap(first: np.ndarray, second: np.ndarray) -> tuple[int, int]:
    """The sizes of the intersection and of the union of two sets."""
    merged = np.sort(np.concatenate([first, second]))
    shared = np.count_nonzero(merged[1:] == merged[:-1])
    return shared, len(merged) - shared
