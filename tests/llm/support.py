"""Synthetic text generators and reference implementations for testing the operators."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row group place weight slice key before total rank identity node high low count size score "
    "label shape host path digest location positions shard slot quotas taken_for draw bytes"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns).repartition(3)
    )


def random_words(count: int, seed: object) -> list[str]:
    """Generate random words that are very unlikely to overlap across seeds."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("abcdefghijklmnoprstuvé", k=7)) for _ in range(count)]


def random_prose(count: int, seed: object) -> str:
    """Generate text from random words interleaved with stop words."""
    rng = random.Random(str(seed))
    stop_words = ["the", "of", "and", "to", "in"]
    words = random_words(count, seed)
    return " ".join(
        rng.choice(stop_words) if n % 3 == 0 else word for n, word in enumerate(words)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_near_duplicate_groups(texts: Mapping[int, str | None]) -> list[tuple]:
    """Compare all documents that share a shingle and cluster pairs by Jaccard similarity."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words((text or "").translate(_LOWER))
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if groups[a] is not groups[b] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return [
        (key, len(shingles[key]), min(ids), key == min(ids))
        for key, ids in groups.items()
    ]
