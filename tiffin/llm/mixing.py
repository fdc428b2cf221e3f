"""Mix sources to target weights when a document may belong to several sources.

Document sizes are aggregated by membership pattern (the set of sources a document belongs to). A
min-cost flow allocates each pattern's words to its sources' quotas. Each additional pass over a
pattern costs more, so text is repeated only when less-used text cannot fill a quota. Whole
documents are then sampled in a seeded order until each allocation is met. Only per-pattern totals
are collected to the driver, and only the few documents near an allocation boundary are shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from tiffin.llm.flow import Pool, solve_min_cost_flow
from tiffin.llm.frames import Lineup, pack_rows, unpack_rows, uniform

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_TIERS_PER_PASS = 8
_QUOTA_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.float64(),
        "end": pa.float64(),
    }
)
_PLAN_SCHEMA = pa.schema(
    {"group": pa.list_(pa.string()), "quotas": pa.list_(_QUOTA_TYPE)}
)


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``. Added columns replace input columns of the same name."""

    rows: DataFrame

    def decisions(self) -> DataFrame:
        """Return every input row once, whether or not it was sampled.

        ``size`` is the row's size, ``quotas`` holds the ``source_size`` and ``target`` of each of
        its sources, and ``taken_for`` lists the source that each sampled copy counts towards.
        """
        quotas = transform("quotas", lambda quota: quota.dropFields("start", "end"))
        return unpack_rows(
            self.rows, size=col("weight"), quotas=quotas, taken_for=col("taken_for")
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy of an input row."""
        return unpack_rows(self.rows.select("row", explode("taken_for")))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sources: Column,
    size: Column,
    *,
    budget: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
    max_patterns: int = 100_000,
) -> Mixture:
    """Sample ``budget`` times the corpus's total ``size``, split across sources by ``weights``.

    ``sources`` is an array column of source names. ``weights`` is a mapping, or a function that
    builds one from the sorted names. Each row is sampled at most ``max_passes`` times. A source
    misses its target by at most one document per pattern, unless the targets of overlapping sources
    exceed their combined capacity. More than ``max_patterns`` distinct patterns raise ``ValueError``.

    A null name is a valid source and sorts last. Sources without a weight get no allocation. Rows
    with no sources, or with a null or zero size, are never sampled. Duplicate rows count separately.
    The result depends on ``seed`` and ``identity``, not on row order. Empty input gives an empty mix.
    """
    packed = pack_rows(
        docs,
        group=array_sort(
            array_distinct(coalesce(sources.cast("array<string>"), array()))
        ),
        place=uniform(seed, *identity),
        weight=greatest(size.cast("long"), lit(0)),
        identity=struct(*identity),
    )
    ordering = Lineup.of(packed)
    totals = ordering.totals().orderBy("group").take(max_patterns + 1)
    if len(totals) > max_patterns:
        raise ValueError(
            f"more than {max_patterns} membership patterns; use coarser sources"
        )
    pattern_sizes = {tuple(pattern): total for pattern, total in totals}
    plan = docs.sparkSession.createDataFrame(
        _build_sampling_plan(pattern_sizes, weights, budget, max_passes)
    )

    # Each source is allocated a range of its pattern's cumulative size, which runs across passes.
    # A copy of a document is assigned to the source whose range contains its midpoint.
    def assign_source(pass_index: Column) -> Column:
        midpoint = pass_index * col("total") + col("before") + col("weight") / 2
        matching_quotas = F.filter(
            "quotas", lambda quota: (quota.start <= midpoint) & (midpoint < quota.end)
        )
        return matching_quotas["source"]

    assignments = flatten(
        transform(sequence(lit(0), lit(max_passes - 1)), assign_source)
    )
    boundaries = plan.select("group", col("quotas.end").alias("marks"))
    with_offsets = ordering.offsets_against(boundaries, ["identity", "weight"]).join(
        broadcast(plan), "group"
    )
    taken_for = when(col("weight") > 0, assignments).otherwise(array())
    return Mixture(with_offsets.withColumn("taken_for", taken_for))


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _build_sampling_plan(
    pattern_sizes: Mapping[Pool, int], weights: Weights, budget: float, max_passes: int
) -> pa.Table:
    """Compute the offset range allocated to each source within each membership pattern."""
    source_sizes = Counter()
    for pattern, total in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        weights(sources) if callable(weights) else weights,
        {source: max_passes * source_sizes[source] for source in sources},
        budget * sum(pattern_sizes.values()),
    )
    flow = solve_min_cost_flow(
        pattern_sizes, targets, [1 / _TIERS_PER_PASS] * (_TIERS_PER_PASS * max_passes)
    )
    plan = []
    for pattern in pattern_sizes:
        quotas, end = [], 0.0
        for source in pattern:
            start, end = end, end + flow[source][pattern]
            quotas.append((source, source_sizes[source], targets[source], start, end))
        plan.append({"group": pattern, "quotas": quotas})
    return pa.Table.from_pylist(plan, _PLAN_SCHEMA)
