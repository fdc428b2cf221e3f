import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, random_words, split_words
from tests.support import assert_matches_sql, assert_same_rows
from tiffin.llm.jobs import REPEATED_PASSAGES_SQL, repeated_passages
from tiffin.llm.substring_dedup import remove_repeated_passages
from tiffin.llm.suffix_trees import Subtree, Suffixes

TEXTS = st.lists(st.lists(st.sampled_from("ab"), min_size=6, max_size=30), min_size=1)


def brute_force_repeats(texts: list[list[str]], length: int) -> set[tuple[int, int]]:
    first_seen = {}
    return {
        (doc_id, start)
        for doc_id, words in enumerate(texts)
        for start in range(len(words) - length + 1)
        if first_seen.setdefault(tuple(words[start : start + length]), doc_id) < doc_id
    }


def build_suffixes(texts: list[list[str]], depth: int) -> Suffixes:
    return Suffixes.of(
        np.arange(len(texts)), [" ".join(words).encode() for words in texts], depth
    )


@given(TEXTS, st.integers(1, 6))
def test_subtree_repeats_match_brute_force(texts, depth):
    suffixes = build_suffixes(texts, depth)
    tree = Subtree(suffixes.leaves(np.arange(len(suffixes.starts))), depth)
    assert set(zip(*tree.repeats())) == brute_force_repeats(texts, depth)


def test_hot_prefixes_are_extended_until_infrequent():
    suffixes = build_suffixes(
        [list("abc"), list("abd"), list("aef"), list("aeg"), list("xyz")], 3
    )
    hot_prefixes = pd.Index(np.concatenate(list(suffixes.prefixes(np.array([0])))))
    prefixes, common = suffixes.light_prefixes(hot_prefixes)
    assert pd.factorize(prefixes)[0].tolist() == [0, 1, 2, 2, 3]
    assert common.tolist() == [0]


@pytest.mark.parametrize("length", [13, 60])
def test_rare_and_frequent_passages_match_brute_force(spark, as_if_large, length):
    boilerplate = random_words(70, "notice")
    rare = random_words(90, "rare")
    texts = [
        random_words(n % 9, n) + boilerplate + random_words(20, -n)
        for n in range(1, 300)
    ]
    texts += [
        rare + rare,
        rare[: length - 1],
        ["x", *rare[5 : 5 + length], "y"],
        rare[::-1],
    ]
    texts += [["same"] * 500] * 2
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = remove_repeated_passages(
        docs, length, group_suffixes=500, waves=3
    ).collect()
    repeats = brute_force_repeats(texts, length)
    covered = {
        (doc_id, start + offset)
        for doc_id, start in repeats
        for offset in range(length)
    }
    assert covered == {
        (r.doc_id, n) for r in result for span in r.removed for n in range(*span)
    }
    assert len(result) == len(texts)
    for row in result:
        expected = [
            word
            for n, word in enumerate(texts[row.doc_id])
            if (row.doc_id, n) not in covered
        ]
        assert (split_words(row.text), row.n_words - row.n_removed) == (
            expected,
            len(expected),
        )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(200_000, "long"))
    rows = [
        (-1, "a b c"),
        (-1, "a b c"),
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, "A b c"),
    ]
    rows += [(4, "x\ty\na  b\nc z"), (5, long_text), (6, long_text + " end"), (6, "")]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 3).drop("removed"),
        [
            (-1, "a b c", 3, 0),
            (None, "a b c", 3, 0),
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, "A b c", 3, 0),
            (4, "x\ty\nz", 6, 3),
            (5, long_text, 200_000, 0),
            (6, "end", 200_001, 200_000),
        ],
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert (
        remove_repeated_passages(documents(spark, rows[:6]))
        .where("n_removed = 0")
        .count()
        == 5
    )


def test_sample_documents_match_reference_sql(spark, sample_tables):
    result = repeated_passages(spark, sample_tables)
    assert_matches_sql(result, sample_tables, REPEATED_PASSAGES_SQL)
