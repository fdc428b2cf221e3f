import random
from unittest.mock import patch

from tests.llm.support import (
    documents,
    random_words,
    brute_force_near_duplicate_groups,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df
from tiffin.llm import near_dedup
from tiffin.llm.components import find_connected_components
from tiffin.llm.crowds import within_reach
from tiffin.llm.jobs import near_duplicates
from tiffin.llm.near_dedup import ChosenPathSettings, find_near_duplicate_groups


def test_sample_documents_match_brute_force(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_tables, "documents")
    }
    assert_same_rows(
        near_duplicates(spark, sample_tables), brute_force_near_duplicate_groups(texts)
    )


def test_thresholds_chains_large_clusters_and_boilerplate_match_brute_force(spark):
    texts = []
    for seed in range(40):
        words = random_words(104, seed)
        texts += [words, words[: 79 - seed % 2]]
    chain, page, boilerplate = (
        random_words(300, name) for name in ("chain", "page", "notice")
    )
    texts += [chain[start : start + 100] for start in range(0, 200, 10)]
    texts += [[*page[:n], "edited", *page[n + 1 :]] for n in range(300)]
    texts += [
        boilerplate[:60] + random_words(5 + n % 40, f"own {n}") for n in range(200)
    ]
    random.Random(0).shuffle(texts)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    groups = find_near_duplicate_groups(
        documents(spark, texts.items()), ChosenPathSettings(leaf_size=8)
    )
    assert_same_rows(groups, brute_force_near_duplicate_groups(texts))


def test_oversized_boilerplate_bucket_is_pruned_and_matches_brute_force(spark):
    boilerplate = random_words(124, "notice")
    texts = [boilerplate + random_words(15 + n % 40, f"own {n}") for n in range(600)]
    texts += [[*words[:-1], "edited"] for words in texts[:80]]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    with patch.object(near_dedup, "within_reach", wraps=within_reach) as prune_spy:
        groups = find_near_duplicate_groups(
            documents(spark, texts.items()), ChosenPathSettings(leaf_size=1)
        )
    prune_spy.assert_called_once()
    assert_same_rows(groups, brute_force_near_duplicate_groups(texts))


def test_pruning_keeps_only_candidates_with_a_possible_match(spark):
    # The boilerplate has 120 shingles, so two texts match if they add at most 40 words in total.
    boilerplate = random_words(124, "notice")
    long_suffix = random_words(90, "long")
    suffixes = [random_words(count, count) for count in (10, 30, 31, 200)]
    suffixes += [long_suffix, long_suffix[:-1], long_suffix[::-1], long_suffix[:0:-1]]
    texts = [(n, " ".join(boilerplate + suffix)) for n, suffix in enumerate(suffixes)]
    groups = [0, 1, 2, 3, 4, 5, 6, 6]
    members = [(9, doc_id, group) for doc_id, group in enumerate(groups)]
    bucket = make_df(spark, "node long, doc_id long, group long", members)
    candidates = within_reach(
        bucket, make_df(spark, "doc_id long, text string", texts), 75, 5
    )
    assert_same_rows(candidates, [members[n] for n in (0, 1, 4, 5)])


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(200_000, "long"))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hello  World"),
        (-5, "hello\tworld"),
        (6, "É"),
    ]
    rows += [
        (7, "é"),
        (8, long_text),
        (8, long_text),
        (9, long_text + " more"),
        (9, None),
        (None, "hello world"),
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)),
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, -5, False),
            (-5, 1, -5, True),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (8, 199_996, 8, True),
            (9, 199_997, 8, False),
            (None, 1, None, True),
        ],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_higher_recall_requires_more_trees():
    assert (
        1
        < ChosenPathSettings(recall=0.9).trees()
        < ChosenPathSettings(recall=0.9999).trees()
        < 40
    )


def test_connected_components_map_long_paths_and_cycles_to_min_node(spark):
    cycle = random.Random(0).sample(range(100, 160), 60)
    pairs = [*zip(range(40), range(1, 41)), *zip(cycle, cycle[1:] + cycle[:1])]
    edges = make_df(
        spark, "high long, low long", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [(n, 0) for n in range(1, 41)] + [(n, 100) for n in range(101, 160)]
    assert_same_rows(find_connected_components(edges), expected)
