"""Sharding that preserves the corpus's source mixture, by proportional stratified interleaving.

Each source is randomly ordered and ranked independently. Rank ``r`` of ``n`` becomes the fraction
``r / n``, which spaces every source evenly from 0 to 1. Sorting all rows by that fraction
interleaves the sources proportionally, so any contiguous range matches the mixture.

Assignments are computed from the source and identity columns alone. The full rows are shuffled
only once, to match them to their slots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lead, lit, pmod, struct, when

from tiffin.functions import named_struct
from tiffin.llm.frames import Lineup, pack_rows, unpack_rows, uniform
from tiffin.operators.rows import union_by_name

# A prime above any row count. Multiplying ranks by it permutes them and separates adjacent rows.
_STRIDE = 3141592653589793239


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based position within the shard.

    Shard sizes differ by at most one row. The result depends on ``seed``, ``source_col`` and
    ``id_cols``, not on input order. Document text is never inspected.

    Null sources and ids are treated as ordinary values. Duplicate rows get distinct slots, spread
    apart from one another. Empty input returns an empty result. Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack_rows(
        docs,
        group=col(source_col),
        place=uniform(seed, *id_cols),
        weight=lit(1),
        identity=struct(*id_cols),
    ).withColumn("owner", struct("identity", "group"))
    rank = pmod(col("before").cast("decimal(18, 0)") * _STRIDE, col("total")).cast(
        "long"
    )
    # Give each source a random offset so that tiny sources don't all land in the same shard.
    fractional_ranks = (
        Lineup.of(rows)
        .offsets(["identity"])
        .select(
            "owner",
            col("group").alias("source"),
            rank.alias("rank"),
            ((rank + uniform(seed, "group")) / col("total")).alias("place"),
            "weight",
        )
    )
    interleaved = Lineup.of(fractional_ranks.withColumn("group", lit(0))).offsets(
        ["source", "rank"]
    )
    sharded = interleaved.withColumn("shard", expr(f"before * {num_shards} div total"))
    shard_start = expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    shard_slot = named_struct(
        shard=col("shard").cast("int"), slot=col("before") - shard_start
    )
    assigned = _match_rows_to_slots(
        rows.select("owner", "row"), sharded.select("owner", shard_slot.alias("seat"))
    )
    return unpack_rows(assigned, shard=col("seat.shard"), slot=col("seat.slot"))


def _match_rows_to_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Match the n-th ``row`` to the n-th slot (``seat``) within each ``owner`` key.

    A join would produce a Cartesian product for duplicate keys.
    """
    key_window = Window.partitionBy("owner")
    is_data_row = col("seat").isNull()
    running_window = key_window.orderBy("seat").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordinal = when(is_data_row, count("*").over(running_window)).otherwise(
        count("seat").over(running_window)
    )
    numbered = union_by_name([rows, slots]).withColumn("turn", ordinal)
    paired = numbered.withColumn(
        "taken", lead("seat").over(key_window.orderBy("turn", "seat"))
    )
    return paired.filter(is_data_row).select("row", col("taken").alias("seat"))


def write_shards(sharded: DataFrame, path: str, rows_per_block: int = 100_000) -> None:
    """Write Parquet partitioned as ``shard=S/block=B``, one file per partition, sorted by slot.

    Each shard is written by multiple tasks. Read its blocks in numeric order to recover the row
    order. An input column named ``block`` is replaced.
    """
    blocks = sharded.withColumn("block", expr(f"slot div {rows_per_block}"))
    ordered = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    ordered.write.partitionBy("shard", "block").parquet(path)
