import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_words, random_prose, read_table_rows
from tests.support import assert_same_rows, make_df, collect_rows
from tiffin.llm.decontamination import LeakRule, decontaminate, find_leaks
from tiffin.llm.jobs import benchmark_leaks
from tiffin.llm.tiling import find_greedy_tiles
from tiffin.llm.words import Words

ITEM = random_words(40, "item")
OTHER = random_words(20, "other")
SEQUENCES = st.lists(st.sampled_from([b"a", b"b"]), max_size=40)


def brute_force_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                matches = [x is not None and x == y for x, y in zip(item[a:], text[b:])]
                best = max(best, ([*matches, False].index(False), -a, -b))
        length, a, b = map(abs, best)
        if length < min_length:
            return tiles
        item[a : a + length] = text[b : b + length] = [None] * length
        tiles.append((a, b, length))


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string, doc_id string", rows)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_tiles_match_brute_force(item, text, min_length):
    tiles = find_greedy_tiles(
        Words.of(item).hashes(), Words.of(text).hashes(), min_length
    )
    assert tiles == brute_force_tiles(item, text, min_length)


def test_tiling_uses_linear_memory_when_both_inputs_repeat_one_word():
    item, text = (Words.of([b"0 " * count]).hashes() for count in (500, 200_000))
    tracemalloc.start()
    try:
        assert find_greedy_tiles(item, text, 4) == [(0, 0, 500)]
        assert tracemalloc.get_traced_memory()[1] < 20 * text.nbytes
    finally:
        tracemalloc.stop()


def test_detects_reordered_and_partial_items_across_blocks(spark):
    texts = {
        1: [
            random_prose(30, 1),
            *ITEM[30:],
            random_prose(9, 2),
            *ITEM[10:30],
            *ITEM[:10],
        ],
        2: [f"{word.upper()}," for word in ITEM],
        3: ITEM[:20],
        4: ITEM[:19] * 3,
        5: ITEM[::-1],
        6: [random_prose(200_000, 3), *OTHER, *ITEM],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    items = make_benchmark_df(spark, [(1, " ".join(ITEM)), (2, " ".join(OTHER))])
    leaks = find_leaks(docs, items, LeakRule(block_bytes=200))
    expected = [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 0.5), (6, 1, 1.0), (6, 2, 1.0)]
    assert_same_rows(leaks.drop("tiles"), expected)
    assert leaks.filter("doc_id = 1").first().tiles == [
        (10, 49, 20),
        (0, 69, 10),
        (30, 30, 10),
    ]


def test_edge_case_rows(spark):
    leaked = " ".join(ITEM)
    clean = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, "clean"),
        (None, "clean"),
    ]
    docs = documents(spark, [*clean, (4, leaked), (None, leaked)])
    items = make_benchmark_df(
        spark, [(None, leaked), (None, leaked), (2, None), (3, ""), (4, "too short")]
    )
    assert_same_rows(
        find_leaks(docs, items).drop("tiles"), [(4, None, 1.0), (None, None, 1.0)]
    )
    decontaminated = decontaminate(docs, items)
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)
    assert find_leaks(docs, make_benchmark_df(spark, [])).count() == 0
    assert find_leaks(documents(spark, []), items).count() == 0


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        item["text"].split() for item in read_table_rows(sample_tables, "benchmark")
    ]
    rows = read_table_rows(sample_tables, "documents")
    docs = {row["doc_id"]: " ".join(row["text"].split()) for row in rows}

    def find_docs_containing(passages):
        return {
            doc_id
            for doc_id, text in docs.items()
            if any(" ".join(p) in text for p in passages)
        }

    flags = dict(
        collect_rows(
            benchmark_leaks(spark, sample_tables).select("doc_id", "contaminated")
        )
    )
    flagged_ids = {doc_id for doc_id, contaminated in flags.items() if contaminated}
    ngrams = [
        item[start : start + 6]
        for item in items
        for start in range(0, len(item) - 5, 3)
    ]
    assert flags.keys() == docs.keys()
    assert (
        set()
        < find_docs_containing(items)
        <= flagged_ids
        <= find_docs_containing(ngrams)
    )
