"""Find near-duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples MinHash positions at random and partitions its documents by their values at
those positions. Similar documents tend to follow the same path, while others separate quickly.
Small nodes are compared exhaustively, and the number of independent trees is set by the target
recall. Every match is verified against the full shingle sets.

Duplicates never separate, so splitting alone would not shrink their nodes. Identical sets are
therefore deduplicated before the trees are built, and the most central document in each first-level
node is compared with all other members. Documents that are already connected are not compared
again, which keeps the cost linear for large groups. Documents that share only boilerplate do not
separate either; the ``crowds`` module prunes them with a count-based filter.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.components import find_connected_components
from tiffin.llm.crowds import within_reach
from tiffin.llm.frames import deduplicate_by_doc_id, uniform
from tiffin.llm.shingles import (
    PARITY_BITS,
    NUM_MINHASHES,
    compute_minhashes,
    overlap,
    compute_odd_sketches,
    compute_shingle_sets,
    compute_two_bit_sketches,
)
from tiffin.llm.words import (
    iter_text_chunks,
    iter_document_chunks,
    matrix_to_list_array,
)
from tiffin.operators.joins import lookup_join, filter_by_keys
from tiffin.operators.rows import union_by_name
from tiffin.storage import materialize_as_table

_PairGenerator = Callable[[DataFrame], DataFrame]

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, tokens array<int>, sketch array<long>, "
    "parity array<long>"
)

_LONGS_PER_SKETCH = {"sketch": 4, "parity": PARITY_BITS // 64}
_STALLED_LEAF_SIZE = 50

# Probability that a sketch filter rejects a pair exactly at the similarity threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for the chosen-path similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. ``recall`` is the probability of finding a worst-case pair: one exactly
    at the threshold whose nodes stay large down to ``max_depth``. Recall for other pairs is much
    higher. A node becomes a leaf if at most ``leaf_size`` of its documents are outside its largest
    known group. The limit is 50 times higher if the documents are so similar that splitting has not
    halved the number of pairs. In nodes that still exceed the higher limit at ``max_depth``
    (``crowds``), documents are compared only if their non-shared text does not rule out a match.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 100
    max_depth: int = 5
    seed: int = 0

    def branching(self) -> float:
        """Return the mean number of MinHash positions sampled per node.

        A pair at the similarity threshold agrees on one of them on average.
        """
        return 100 / self.percent

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach the target recall."""
        agreement = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        min_branches, extra_prob = divmod(self.branching(), 1)
        survival_prob = np.ones_like(agreement)
        for _ in range(self.max_depth):
            miss_prob = 1 - agreement * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        pmf = _binomial_pmf(self.percent / 100)
        return next(
            n for n in count(1) if pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def max_sketch_distance(self) -> int:
        """Return the maximum number of sketch positions at which a candidate pair may differ."""
        pmf = _binomial_pmf((1 - self.percent / 100) * 3 / 4)
        return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_FALSE_NEGATIVE_RATE))


def find_near_duplicate_groups(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Matching documents form connected components. Each is identified by its smallest id, which is
    the document kept. Text is tokenized on ASCII whitespace, ignoring ASCII case. Text shorter than
    a shingle counts as one shingle. Null or empty text has no shingles and never matches. Rows with
    a null id never match and are always kept. Rows that share an id are deduplicated to the one
    whose text sorts last. Other columns are ignored, and empty input gives an empty result.
    """
    return _compute_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), settings
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with their columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _compute_duplicate_groups(docs, settings).filter(~col("kept")).select("doc_id")
    )
    return filter_by_keys(docs, docs["doc_id"], duplicate_ids, "left_anti")


def _compute_duplicate_groups(
    docs: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures = materialize_as_table(
        _compute_signatures(texts, settings), "signatures"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    eligible = signatures.filter(is_eligible).select("doc_id", "digest")
    canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("original"))
    duplicates = (
        lookup_join(eligible, canonical_ids, "digest")
        .filter("doc_id != original")
        .drop("digest")
    )
    duplicates = materialize_as_table(duplicates, "copies")
    deduplicated = filter_by_keys(
        signatures, signatures["doc_id"], duplicates.select("doc_id"), "left_anti"
    )
    components = _similarity_join(deduplicated.filter(is_eligible), texts, settings)

    joined = lookup_join(
        signatures.select("doc_id", "n_shingles"), duplicates, "doc_id"
    )
    joined = lookup_join(
        joined.withColumn("high", coalesce("original", "doc_id")), components, "high"
    )
    component_id = coalesce("low", "high")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _similarity_join(
    signatures: DataFrame, texts: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Map each matched document (``high``) to the smallest id in its component (``low``)."""
    minhashes = signatures.select("doc_id", "tokens")
    # Flatten to scalar fields so the generated comparison code is small enough for the JVM to compile.
    sketch_cols = [
        get(name, n).alias(f"{name}{n}")
        for name in _LONGS_PER_SKETCH
        for n in range(_LONGS_PER_SKETCH[name])
    ]
    sketches = signatures.select(
        "doc_id", struct("doc_id", "n_shingles", *sketch_cols).alias("set")
    )
    roots = explode(sequence(lit(1).cast("long"), lit(settings.trees())))
    children = _split_nodes(minhashes.withColumn("node", roots), settings).drop(
        "tokens"
    )
    node_sizes = (
        children.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize_as_table(
        lookup_join(children, node_sizes, "node", "inner"), "nodes"
    )

    components = find_connected_components(
        _verify_pairs(_pairs_with_centres(members, sketches), texts, settings)
    )
    members = _with_group_ids(members, components).withColumn(
        "parent_size", lit(math.inf)
    )
    leaves = []
    has_stalled = settings.branching() * (col("size") / col("parent_size")) ** 2 > 1 / 2
    leaf_size = settings.leaf_size * when(has_stalled, _STALLED_LEAF_SIZE).otherwise(1)
    for depth in range(1, settings.max_depth + 1):
        members = materialize_as_table(_filter_unresolved_nodes(members), "nodes")
        is_leaf = (col("outsiders") <= leaf_size) | lit(depth == settings.max_depth)
        leaves.append(members.filter(is_leaf))
        parent_size = col("size").cast("double").alias("parent_size")
        nodes_to_split = members.filter(~is_leaf).select(
            "node", "doc_id", "group", parent_size
        )
        if nodes_to_split.isEmpty():
            break
        active_minhashes = filter_by_keys(
            minhashes, minhashes["doc_id"], nodes_to_split.select("doc_id")
        )
        members = _split_nodes(
            nodes_to_split.join(active_minhashes, "doc_id"), settings
        ).drop("tokens")

    def update_components(
        edges: DataFrame, generate_pairs: _PairGenerator, nodes: DataFrame
    ) -> DataFrame:
        pairs = generate_pairs(nodes.join(sketches, "doc_id"))
        return find_connected_components(
            edges.union(_verify_pairs(pairs, texts, settings))
        )

    is_oversized = col("outsiders") > settings.leaf_size * _STALLED_LEAF_SIZE
    components = update_components(
        components, _pairs_in_leaves, union_by_name(leaves).filter(~is_oversized)
    )
    oversized = leaves[-1].filter(is_oversized)
    if oversized.isEmpty():
        return components
    components = update_components(components, _pairs_with_smallest, oversized)
    candidates = within_reach(
        _with_group_ids(oversized, components),
        texts,
        settings.percent,
        settings.shingle_words,
    )
    return update_components(
        components,
        _pairs_in_leaves,
        materialize_as_table(_filter_unresolved_nodes(candidates), "nodes"),
    )


def _with_group_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set each member's ``group`` to the smallest id in its currently known component."""
    members = lookup_join(members, components.toDF("doc_id", "low"), "doc_id")
    return members.select("node", "doc_id", coalesce("low", "doc_id").alias("group"))


def _split_nodes(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Assign each member to one child node per MinHash position sampled by its ``node``."""
    node = col("node")
    num_branches = floor(settings.branching() + uniform(settings.seed, node))
    branch_hash = xxhash64(lit(settings.seed), node, "choice")
    minhash = get("tokens", pmod(branch_hash, NUM_MINHASHES).cast("int"))
    exploded = members.withColumn(
        "choice", explode(sequence(lit(0), num_branches.cast("int") - 1))
    )
    return exploded.withColumn("node", xxhash64(branch_hash, minhash)).drop("choice")


def _filter_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Keep the members of nodes that contain more than one group.

    Adds each node's ``size``, ``largest`` group and member count outside that group (``outsiders``).
    """
    group_counts = members.groupBy("node", "group").count()
    node_stats = group_counts.groupBy("node").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias("size"),
    )
    return lookup_join(members, node_stats.filter("outsiders > 0"), "node", "inner")


def _pairs_with_centres(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pair each member with its node's centre: the member with the most collisions in all trees."""
    doc_stats = (
        members.filter("size > 2")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("company"), collect_list("node").alias("nodes"))
    )
    scored = doc_stats.join(sketches, "doc_id").withColumn("node", explode("nodes"))
    centre = max_by("set", struct("company", bitwise_not("doc_id")))
    return lookup_join(
        scored, scored.groupBy("node").agg(centre.alias("other")), "node", "inner"
    )


def _pairs_with_smallest(crowds: DataFrame) -> DataFrame:
    """Pair each member with its node's smallest shingle set, which has the least non-shared text."""
    smallest = min_by("set", struct("set.n_shingles", "doc_id"))
    return lookup_join(
        crowds, crowds.groupBy("node").agg(smallest.alias("other")), "node", "inner"
    )


def _pairs_in_leaves(leaves: DataFrame) -> DataFrame:
    """Generate each pair of members that are not yet connected, once per leaf."""
    minority_members = leaves.filter("group != largest").select("node", "set", "group")
    pairs = lookup_join(
        leaves, minority_members.toDF("node", "other", "other_group"), "node", "inner"
    )
    return pairs.filter("group = largest OR group < other_group")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return the ids of (``set``, ``other``) pairs whose exact similarity meets the threshold."""
    id_cols = "set.doc_id", "other.doc_id"
    candidates = pairs.filter(_is_candidate_pair(col("set"), col("other"), settings))
    id_pairs = candidates.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    id_pairs = materialize_as_table(id_pairs.filter("high != low").distinct(), "pairs")
    candidate_texts = filter_by_keys(
        texts, texts["doc_id"], id_pairs.select(explode(array("high", "low")))
    )
    text_pairs = lookup_join(
        lookup_join(id_pairs, candidate_texts.toDF("high", "a"), "high"),
        candidate_texts.toDF("low", "b"),
        "low",
    )

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_sets, right_sets = (
                _iter_shingle_sets(batch[side], settings) for side in "ab"
            )
            overlaps = map(overlap, left_sets, right_sets)
            is_match = [
                100 * intersection >= settings.percent * union
                for intersection, union in overlaps
            ]
            yield batch.select(["high", "low"]).filter(pa.array(is_match, pa.bool_()))

    return text_pairs.mapInArrow(filter_by_jaccard, "high long, low long")


def _iter_shingle_sets(
    column: pa.Array, settings: ChosenPathSettings
) -> Iterator[np.ndarray]:
    for _, texts in iter_text_chunks(column):
        yield from compute_shingle_sets(texts, settings.shingle_words)


def _is_candidate_pair(
    first: Column, second: Column, settings: ChosenPathSettings
) -> Column:
    """Return whether two shingle sets pass the size and sketch prefilters."""
    sizes = first["n_shingles"], second["n_shingles"]
    sketch_xor, parity_xor = (
        [first[f"{name}{n}"].bitwiseXOR(second[f"{name}{n}"]) for n in range(num_longs)]
        for name, num_longs in _LONGS_PER_SKETCH.items()
    )
    distance = sum(
        bit_count(sketch_xor[i].bitwiseOR(sketch_xor[i + 2])) for i in range(2)
    )
    max_symmetric_diff = (
        sum(sizes) * (100 - settings.percent) / (100 + settings.percent)
    )
    return (
        (100 * least(*sizes) >= settings.percent * greatest(*sizes))
        & (distance <= settings.max_sketch_distance())
        & (
            sum(map(bit_count, parity_xor))
            <= least(max_symmetric_diff, _max_flipped_bits(max_symmetric_diff))
        )
    )


def _max_flipped_bits(num_elements: Column) -> Column:
    """Return a probabilistic upper bound on the parity bits flipped by ``num_elements`` elements.

    Accounts for elements that hash to the same bit and cancel out.
    """
    bias = exp(-2 * num_elements / PARITY_BITS)
    stddev = sqrt(PARITY_BITS * (1 - bias * bias)) / 2
    return (
        PARITY_BITS * (1 - bias) / 2
        - NormalDist().inv_cdf(_SKETCH_FALSE_NEGATIVE_RATE) * stddev
    )


def _compute_signatures(texts: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_document_chunks(batches, 2**19):
            shingle_sets = compute_shingle_sets(chunk, settings.shingle_words)
            minhashes = compute_minhashes(shingle_sets, settings.seed)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "tokens": matrix_to_list_array(minhashes.view(np.int32)),
                    "sketch": matrix_to_list_array(compute_two_bit_sketches(minhashes)),
                    "parity": matrix_to_list_array(compute_odd_sketches(shingle_sets)),
                }
            )

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_MINHASHES`` trials with success probability ``p``."""
    successes = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([math.comb(NUM_MINHASHES, k) for k in successes], float)
    return coefficients * p**successes * (1 - p) ** (NUM_MINHASHES - successes)
