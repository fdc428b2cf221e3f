from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, split, transform, when

from tests.llm.support import documents, read_table_rows, split_words
from tests.support import collect_rows
from tiffin.llm.flow import solve_min_cost_flow
from tiffin.llm.frames import Lineup, uniform
from tiffin.llm.jobs import source_mix
from tiffin.llm.mixing import compute_capped_targets, mix_sources
from tiffin.llm.words import word_count

SOURCE_PATTERNS = st.sampled_from(
    [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")]
)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(SOURCE_PATTERNS, unique=True, max_size=3),
    st.tuples(*[st.integers(0, 4)] * 3),
)
def test_min_cost_max_flow_matches_brute_force(pools, demands):
    quotas = dict(zip("abc", demands))
    arcs = [(quota, pool) for pool in pools for quota in pool]

    def score_flow(amounts):
        used, allocated = Counter(), Counter()
        for (quota, pool), amount in zip(arcs, amounts):
            used[pool] += amount
            allocated[quota] += amount
        is_feasible = max(used.values(), default=0) <= 3 and allocated <= Counter(
            quotas
        )
        return is_feasible, sum(amounts), -sum(epochs**2 for epochs in used.values())

    flow = solve_min_cost_flow(dict.fromkeys(pools, 1), quotas, tiers=[1, 1, 1])
    best_score = max(map(score_flow, product(range(4), repeat=len(arcs))))
    assert score_flow([flow[quota][pool] for quota, pool in arcs]) == best_score


def test_excess_over_cap_is_fully_redistributed():
    targets = compute_capped_targets(
        {"a": 5, "b": 2, "c": 1}, {"a": 30, "b": 300, "c": 900, "d": 9}, 800
    )
    assert targets == {"a": 30, "b": 300, "c": 470, "d": 0}


def test_multi_source_documents_are_allocated_to_avoid_upsampling(spark, as_if_large):
    memberships = ["web"] * 100 + ["web,science"] * 60 + ["science"] * 40
    docs = documents(
        spark, [(n, "a b c", "en", names) for n, names in enumerate(memberships)]
    )
    mixture = mix_sources(docs, {"web": 1, "science": 1}, split("source", ","), lit(3))
    counts = Counter(
        (row.source, *row.taken_for) for row in mixture.decisions().collect()
    )
    assert counts == {
        ("web", "web"): 100,
        ("web,science", "science"): 60,
        ("science",) * 2: 40,
    }


def test_partial_sort_matches_full_sort_at_each_cutoff(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "id % 3 AS group", "id % 5 * (id % 3) AS weight"
    )
    ordering = Lineup.of(df.withColumn("place", uniform(0, "id")))
    slice_boundary = ordering.slices.where("group = 1 AND slice = 9").first().after
    cutoffs = lit([0.0, 0.5, float(slice_boundary), 1234.5, 2000.0, 5432.0])
    group_cutoffs = df.select("group", cutoffs.alias("marks")).distinct()

    def compare_to_cutoffs(offsets):
        midpoint = col("before") + col("weight") / 2
        past_cutoffs = transform(
            cutoffs, lambda cutoff: cutoff % col("total") <= midpoint
        )
        return sorted(
            collect_rows(offsets.select("id", when(col("weight") > 0, past_cutoffs)))
        )

    assert compare_to_cutoffs(
        ordering.offsets_against(group_cutoffs, ["id"])
    ) == compare_to_cutoffs(ordering.offsets(["id"]))


def test_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, long_text, "en", "a"),
        (1, long_text, "en", "a"),
        (None, "x y", None, None),
    ]
    rows += [(2, None, "en", "a"), (3, "", "en", "a"), (4, "no weight", "en", "b")]

    def build_mixture(docs):
        return mix_sources(docs, {"a": 1, None: 1}, array("source"), word_count("text"))

    docs = documents(spark, rows)
    mixture = build_mixture(docs)
    assert mixture.decisions().count() == len(rows)
    assert mixture.documents().columns == docs.columns
    counts = Counter(collect_rows(mixture.documents().select("doc_id", "size")))
    assert counts == {(1, "extra"): 2, (None, "extra"): 3}
    assert build_mixture(documents(spark, [])).documents().count() == 0


def test_raises_when_max_patterns_is_exceeded(spark):
    docs = documents(spark, [(n, "a", "en", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(docs, {}, array("source"), lit(1), max_patterns=2)


def test_each_source_is_within_half_a_document_of_its_target(spark, sample_tables):
    mix = source_mix(spark, sample_tables).toPandas()
    docs = read_table_rows(sample_tables, "documents")
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert dict(zip(mix.doc_id, mix["size"])) == word_counts
    weights = dict(zip(sorted(set(mix.source)), [5, 2, 1] * 20))
    for source, rows in mix.groupby("source"):
        target = mix["size"].sum() * weights[source] / sum(weights.values())
        assert set(rows.source_size) == {rows["size"].sum()}
        assert rows.target.to_numpy() == pytest.approx(target)
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        copies = rows.taken / rows["size"]
        assert copies.max() <= min(copies.min() + 1, 3)
    rerun = source_mix(spark, sample_tables).select("doc_id", "taken")
    assert set(collect_rows(rerun)) == set(zip(mix.doc_id, mix.taken))
