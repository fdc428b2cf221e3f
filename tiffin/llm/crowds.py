"""Prune candidates from oversized nodes whose documents share boilerplate but are not duplicates.

Branching never separates these documents, since most of their MinHash tokens come from the
boilerplate. Counting shared shingles does: a shingle unique to one group cannot be in a cross-group
intersection, so the remaining shingles give an upper bound on a document's similarity to any
document in another group. Pruning by this bound introduces no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tiffin.llm.shingles import compute_shingle_sets
from tiffin.llm.words import iter_document_chunks, to_list_array
from tiffin.operators.joins import lookup_join, filter_by_keys
from tiffin.storage import materialize_as_table


def within_reach(
    members: DataFrame, texts: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return the ``members`` (node, doc_id, group) that could match another group in their node."""
    n_shingles = col("n_shingles")
    n_shared = col("shared")
    shingle_counts = _count_shared_shingles(
        members.select("doc_id", "group").distinct(), texts, shingle_words
    )
    candidates = members.join(
        shingle_counts.filter(100 * n_shared >= percent * n_shingles), "doc_id"
    )
    candidates = materialize_as_table(candidates, "nodes")
    # Jaccard upper bound: assume the node's smallest candidate contains all the shared shingles.
    min_sizes = candidates.groupBy("node").agg(F.min(n_shingles).alias("smallest"))
    can_meet_threshold = 100 * n_shared >= percent * (
        n_shingles + col("smallest") - n_shared
    )
    return (
        lookup_join(candidates, min_sizes, "node")
        .filter(can_meet_threshold)
        .select(*members.columns)
    )


def _count_shared_shingles(
    doc_groups: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Count each document's shingles (``n_shingles``) and those ``shared`` with another group.

    Documents with no shared shingles are omitted.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_document_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk, shingle_words)
            sizes = list(map(len, shingle_sets))
            shingles = to_list_array(
                np.cumsum([0, *sizes]), np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_shingles": sizes, "shingles": shingles}
            )

    doc_groups = materialize_as_table(doc_groups, "crowds")
    member_texts = filter_by_keys(texts, texts["doc_id"], doc_groups.select("doc_id"))
    shingle_sets = member_texts.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, shingles array<long>"
    )
    shingle_sets = materialize_as_table(
        shingle_sets.join(doc_groups, "doc_id"), "shingles"
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "group", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("several")
    )
    shared = lookup_join(
        doc_shingles, shared_flags.filter("several"), "shingle", "left_semi"
    )
    return shared.groupBy("doc_id", "n_shingles").agg(count("*").alias("shared"))
