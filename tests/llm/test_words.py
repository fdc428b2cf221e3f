import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tiffin.llm.words import LOWER_CASE_TABLE, Words, iter_text_chunks, rolling_hashes

TEXTS = st.lists(
    st.text("aAé\0 \t\n\v\f\r\xa0\x1c", max_size=40).map(str.encode), max_size=6
)


@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    words = Words.of(texts, LOWER_CASE_TABLE)
    expected = [text.lower().split() for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(Words.of(variants).hashes())) == 100


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_iff_ngrams_match(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    hashes = rolling_hashes(Words.of(words).hashes(), length).tolist()
    assert len(ngrams) == len(hashes)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 50, None, "", "b" * 3, "c" * 9]
    chunks = list(iter_text_chunks(pa.array(texts), size=10))
    assert [text.decode() for _, chunk in chunks for text in chunk] == [
        t or "" for t in texts
    ]
    assert np.concatenate([np.arange(5)[rows] for rows, _ in chunks]).tolist() == [
        0,
        1,
        2,
        3,
        4,
    ]
