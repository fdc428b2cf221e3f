import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, random_prose, read_table_rows
from tests.support import make_df, collect_rows
from tiffin.llm.jobs import quality_scores
from tiffin.llm.quality import score_quality, parse_host_and_path, with_site_priors

VOTE_SCHEMA = "host string, path string, vote double"


def collect_quality_scores(spark, rows, labels):
    labels = make_df(spark, "doc_id long, quality int, label string", labels)
    return score_quality(
        documents(spark, rows), labels, col("source"), col("lang")
    ).collect()


def test_site_priors_shrink_for_sparse_sites_and_track_mean_for_dense_sites(
    spark, as_if_large
):
    rng, rows = random.Random(0), []
    for host in range(30):
        for path in range(4):
            positive_rate = 0.2 + 0.6 * (host % 2) + rng.uniform(-0.2, 0.2)
            rows += [
                (str(host), str(path), float(rng.random() < positive_rate))
                for _ in range(40)
            ]
    rows += (
        [("dense", "a", 0.0)] * 500
        + [("dense", "new", 1.0)]
        + [("sparse", "a", 0.0)] * 2
    )
    rows += [("single", None, 0.0), (None, "a", 0.0), (None, "a", 0.0)]
    result = with_site_priors(make_df(spark, VOTE_SCHEMA, rows)).collect()
    prior = {(row.host, row.path): row.site_prior for row in result}
    global_mean = sum(vote for *_, vote in rows) / len(rows)
    assert len(result) == len(rows)
    assert (
        prior["dense", "a"]
        < 0.01
        < prior["dense", "new"]
        < prior["sparse", "a"]
        < global_mean
    )
    assert prior["single", None] == prior[None, "a"] == pytest.approx(global_mean)


def test_site_prior_determines_score_when_text_is_uninformative(spark):
    rows = [(n, random_prose(60, n), "en", f"host {n % 10}") for n in range(400)]
    rows += [
        (400, random_prose(60, "same"), "en", "host 0"),
        (401, random_prose(60, "same"), "en", "host 1"),
    ]
    result = {
        row.doc_id: row
        for row in collect_quality_scores(spark, rows, [(n, n % 2) for n in range(400)])
    }
    assert result[400].text_score == result[401].text_score
    assert result[400].score < 0.2 and result[401].score > 0.8


def test_edge_case_rows(spark):
    texts = [
        random_prose(20 + 9 * n, n) if n % 2 else "BUY!! " * (20 + 9 * n)
        for n in range(60)
    ]
    rows = [(n, text, "en", "a") for n, text in enumerate(texts)]
    labels = [(n, n % 2) for n in range(60)] + [(None, 0), (1, None), (0, 1)]
    edge_cases = [
        (None, random_prose(90, "x")),
        (-1, None),
        (-2, ""),
        (-2, ""),
        (-3, "NOW!! " * 10**5),
    ]
    result = collect_quality_scores(spark, rows + edge_cases, labels)
    assert len(result) == 65 and all(0 <= row.score <= 1 for row in result)
    score = {row.doc_id: row.score for row in result}
    assert score[-1] == score[-2] == 0 and score[-3] < 0.5 < score[None]


def test_without_labels_or_rows(spark):
    assert [
        row.score
        for row in collect_quality_scores(spark, [(1, "words", "en", "a")], [])
    ] == [0.5]
    assert collect_quality_scores(spark, [], []) == []


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=/y",
        "http://m.example.org/1",
        "no url",
        None,
    ]
    sites = (
        make_df(spark, "url string", zip(urls))
        .select(*parse_host_and_path(col("url")))
        .toDF("a", "b")
    )
    assert collect_rows(sites) == [
        ("example.org", "news"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_held_out_accuracy(spark, large_tables):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_tables, "labels")
    }
    held_out = quality_scores(spark, large_tables).where("held_out").toPandas()
    positive_rate_by_label = held_out.groupby(
        held_out.doc_id.map(true_labels)
    ).predicted.mean()
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1
