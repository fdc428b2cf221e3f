"""Five-stage pipeline that turns raw documents into training shards.

The pipeline filters out toxic documents, removes near-duplicates and drops documents contaminated
with benchmark data. It then resamples the rest by source weight and assigns shards. Each stage
is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the labels and the benchmark.
Each stage's output is materialized to Parquet, so executor loss does not recompute earlier stages.

    spark-submit corpus_pipeline.py DATA SHARDS
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tiffin.llm.decontamination import decontaminate
from tiffin.llm.frames import read_table
from tiffin.llm.jobs import NUM_SHARDS, cycling_weights, read_training_labels
from tiffin.llm.mixing import mix_sources
from tiffin.llm.near_dedup import drop_near_duplicates
from tiffin.llm.sharding import assign_shards, write_shards
from tiffin.llm.toxicity import ToxicityClassifier
from tiffin.llm.words import word_count
from tiffin.session import build_session
from tiffin.storage import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity classifier. Each row is classified on its text alone."""
    return ToxicityClassifier.fit(docs, read_training_labels(spark, sf_dir)).keep_clean(
        docs
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group and per ID. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, even if reordered. Empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Drop rows with no words."""
    return mix_sources(
        docs, cycling_weights, array("source"), word_count("text")
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, preserving extra columns. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.data), args.shards)


if __name__ == "__main__":
    main()
