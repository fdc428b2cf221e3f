"""Predefined jobs, each of which applies one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    min_by,
    sha2,
    size,
    struct,
    trim,
)

from tiffin.llm.decontamination import find_leaks
from tiffin.llm.exact_dedup import ExactDeduplicator
from tiffin.llm.extraction import extract_main_text
from tiffin.llm.frames import read_table, collapse_whitespace
from tiffin.llm.mixing import Source, mix_sources
from tiffin.llm.near_dedup import find_near_duplicate_groups
from tiffin.llm.quality import score_quality
from tiffin.llm.sharding import assign_shards
from tiffin.llm.substring_dedup import remove_repeated_passages
from tiffin.llm.toxicity import ToxicityClassifier
from tiffin.llm.words import word_count
from tiffin.operators.joins import lookup_join
from tiffin.sources.tables import resolve_table_path
from tiffin.storage import materialize_as_table, new_work_dir

NUM_SHARDS = 8

# DuckDB reference queries for two of the jobs. Tests compare the jobs' output against them.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
      FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)]) AS run
    FROM texts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def cycling_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights 5, 2 and 1 round-robin, upsampling some sources and downsampling others."""
    return dict(zip(sources, cycle((5, 2, 1))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    Uses ``source`` as the host and ``lang`` as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    scored = score_quality(docs, labels, host=col("source"), path=col("lang"))
    return scored.select(*_prediction_columns(), "text_score", "site_prior")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(docs, read_training_labels(spark, data_dir))
    return classifier.score(docs).select(*_prediction_columns())


def _prediction_columns() -> list[Column]:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return [col("doc_id"), is_held_out().alias("held_out"), col("score"), predicted]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for readers to verify it.

    Shards are balanced by row count. Adding a shard requires full resharding, so ``grown_shard``
    is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries, num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its highest-coverage benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    top_matches = leaks.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
    )
    is_contaminated = col("coverage").isNotNull().alias("contaminated")
    joined = lookup_join(docs.select("doc_id"), top_matches, "doc_id")
    return joined.select("doc_id", is_contaminated, "coverage", "item_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and map each document to the copy that is kept."""
    source_path = resolve_table_path(spark, data_dir, "documents")
    deduplicator = ExactDeduplicator(
        spark, source_path, new_work_dir(spark, "exact-dedup")
    )
    return deduplicator.catch_up().withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a hash of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under ``cycling_weights``, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize_as_table(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    decisions = mix_sources(
        sizes, cycling_weights, array("source"), col("size")
    ).decisions()
    quota = col("quotas")[0]
    return decisions.select(
        "doc_id",
        "size",
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (col("size") * size("taken_for")).alias("taken"),
        "source",
    )
