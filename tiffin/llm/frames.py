"""DataFrame helpers shared by the text operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    lit,
    max_by,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_mod,
    when,
    xxhash64,
)

from tiffin.operators.joins import filter_by_keys
from tiffin.session import shuffle_partitions
from tiffin.sources.tables import resolve_table_path
from tiffin.storage import materialize_as_table

_SLICES_PER_TASK = 4
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``columns``, avoiding column name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(columns))


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``columns``, replacing any columns of the same name."""
    row = col("row")
    retained_fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.select(
        *(row[name].alias(name) for name in retained_fields), *_alias_columns(columns)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / lit(float(2**53))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. Rows with a null id are all kept.

    Only rows with duplicate ids are shuffled.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    rows = pack_rows(
        docs, doc_id=col("doc_id"), rank=struct("text", to_json(struct("*")))
    )
    deduplicated = (
        filter_by_keys(rows, rows.doc_id, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_by("row", "rank"))
    )
    unique_rows = filter_by_keys(rows, rows.doc_id, duplicate_ids, "left_anti").select(
        "row"
    )
    return unpack_rows(unique_rows.union(deduplicated.drop("doc_id")))


@dataclass(frozen=True)
class Lineup:
    """Computes prefix sums of weight per ``group``, ordered by a ``place`` uniform in [0, 1).

    A plain window would send a whole group to one task. Instead, ``place`` is range-partitioned
    into equal slices, the window runs within each slice, and the weight of earlier slices is added.
    """

    rows: DataFrame
    slices: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Lineup":
        """Build from a DataFrame with the columns ``group``, ``place`` and ``weight``."""
        n_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        rows = df.withColumn("slice", floor(col("place") * n_slices))
        weights = rows.groupBy("group", "slice").agg(F.sum("weight").alias("weight"))
        group_window = Window.partitionBy("group")
        slices = weights.select(
            "group",
            "slice",
            F.sum("weight")
            .over(group_window.orderBy("slice").rowsBetween(*_PRECEDING_ROWS))
            .alias("before"),
            F.sum("weight").over(group_window.orderBy("slice")).alias("after"),
            F.sum("weight").over(group_window).alias("total"),
        )
        return cls(rows, materialize_as_table(slices, "slices"))

    def totals(self) -> DataFrame:
        """Return the ``total`` weight of each ``group``."""
        return self.slices.filter(col("before").isNull()).select("group", "total")

    def offsets(self, tie_breakers: Sequence[str]) -> DataFrame:
        """Add the weight of the preceding rows in the group (``before``) and the group ``total``."""
        # A struct key is null-safe on the group and lets the join and window share a shuffle.
        join_key = struct("group", "slice")
        slice_window = Window.partitionBy("key").orderBy("place", *tie_breakers)
        local_offset = F.sum("weight").over(slice_window.rowsBetween(*_PRECEDING_ROWS))
        slices = self.slices.select(join_key.alias("key"), "before", "total")
        joined = self.rows.withColumn("key", join_key).join(slices, "key")
        offset = coalesce("before", lit(0)) + coalesce(local_offset, lit(0))
        return joined.withColumn("before", offset).drop("key", "slice")

    def offsets_against(
        self, cutoffs: DataFrame, tie_breakers: Sequence[str]
    ) -> DataFrame:
        """Approximate ``offsets``, keeping each row on the correct side of every cutoff.

        Only rows in boundary slices (those containing a cutoff) are shuffled and sorted. All other
        rows skip the shuffle and take the end offset of the preceding boundary slice.

        ``cutoffs`` has one row per ``group``, which must not be null, with its cutoffs in the array
        column ``marks``. Cutoffs beyond the group's total wrap around. The DataFrame is broadcast,
        so the caller must limit its size.
        """
        start = coalesce("before", lit(0)).alias("before")
        wrapped = transform("marks", lambda cutoff: try_mod(cutoff, "total"))
        has_cutoff = exists(
            wrapped, lambda cutoff: (start <= cutoff) & (cutoff < col("after"))
        )
        boundary_slices = collect_list(
            when(has_cutoff, struct("slice", start, "after"))
        )
        slices = self.slices.join(broadcast(cutoffs), "group")
        groups = slices.groupBy("group", "total").agg(boundary_slices.alias("marked"))
        last_boundary = array_max(
            F.filter("marked", lambda boundary: boundary["slice"] <= col("slice"))
        )
        rows = self.rows.join(broadcast(groups), "group").withColumn(
            "marked", last_boundary
        )

        in_boundary_slice = col("marked.slice").eqNullSafe(col("slice"))
        slice_window = Window.partitionBy("group", "slice").orderBy(
            "place", *tie_breakers
        )
        local_offset = coalesce(
            F.sum("weight").over(slice_window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
        )
        exact_rows = rows.filter(in_boundary_slice).withColumn(
            "before", col("marked.before") + local_offset
        )
        approx_rows = rows.filter(~in_boundary_slice).withColumn(
            "before", coalesce("marked.after", lit(0))
        )
        return exact_rows.unionByName(approx_rows).drop("slice", "marked")
