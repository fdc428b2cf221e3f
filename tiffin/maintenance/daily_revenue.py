"""Incrementally maintained order counts and revenue per date and restaurant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tiffin.functions.measures import sum_amounts
from tiffin.functions.times import utc_date
from tiffin.operators.joins import lookup_join
from tiffin.sinks.events import append_batch
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.storage import exists, materialize

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    "order_date date, restaurantId string, order_count long, revenue double",
    ("order_date",),
    section="order_date",
)
# Together, these columns form the deduplication key for order events.
_LEDGER_COLUMNS = "orderId string, timestamp timestamp, restaurantId string, totalAmount double, order_date date"


class DailyRevenue:
    """The daily revenue table stored under ``root``.

    A ledger of processed orders is stored alongside it to deduplicate replayed events. Both are
    partitioned by date, and an incremental merge reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._totals = KeyedTable(spark, root, DAILY_REVENUE)
        self._ledger = f"{root}/counted_orders"

    def read(self) -> DataFrame:
        """Return one row per date and restaurant."""
        return self._totals.read()

    def merge(self, orders: DataFrame) -> None:
        """Idempotently merge order events into the daily totals."""
        new_orders = to_aggregate = materialize(
            orders.dropna(subset=["orderId", "timestamp"])
            .select("orderId", "timestamp", "restaurantId", "totalAmount")
            .distinct()
            .withColumn("order_date", utc_date("timestamp"))
        )
        if exists(self._spark, self._ledger):
            ledger = self._spark.read.schema(_LEDGER_COLUMNS).parquet(self._ledger)
            processed = _filter_to_order_dates(new_orders, ledger)
            new_orders = materialize(
                lookup_join(new_orders, processed, new_orders.columns, "left_anti")
            )
            to_aggregate = _filter_to_order_dates(new_orders, ledger).unionByName(
                new_orders
            )
        if new_orders.isEmpty():
            return
        totals = to_aggregate.groupBy("order_date", "restaurantId").agg(
            count("*").alias("order_count"), sum_amounts("totalAmount").alias("revenue")
        )
        # Write the ledger last, so a retry after a failure between the writes reprocesses the orders.
        self._totals.upsert(totals)
        append_batch(new_orders, self._ledger, ["order_date"])


def _filter_to_order_dates(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    dates = [row.order_date for row in orders.select("order_date").distinct().collect()]
    return ledger.filter(col("order_date").isin(dates))
