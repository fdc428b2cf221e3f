"""Dish price history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.measures import is_finite
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import lead, lag, running_sum, with_window_columns
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.storage import materialize

# Keyed by dish ID only, so an upsert replaces all existing versions of a dish.
PRICE_HISTORY = TableSpec(
    "price_history",
    "id string, version int, price double, valid_from timestamp, valid_to timestamp",
    ("id",),
)
_PRICE_UPDATES = TableSpec(
    "price_announcements",
    "id string, timestamp timestamp, price double",
    ("id", "timestamp"),
)


def extract_price_updates(menu_items: DataFrame) -> DataFrame:
    """Return one price update per dish and timestamp, keeping the highest ``price``."""
    valid_items = menu_items.dropna(subset=["id", "timestamp"]).filter(
        is_finite("price")
    )
    return valid_items.groupBy("id", "timestamp").agg(F.max("price").alias("price"))


def build_price_versions(updates: DataFrame) -> DataFrame:
    """Build one version per price change, valid until the next change."""
    with_old_price = with_window_columns(
        updates, ["id"], ["timestamp"], old_price=lag("price")
    )
    changes = with_old_price.filter(~col("price").eqNullSafe(col("old_price"))).select(
        "id", "price", col("timestamp").alias("valid_from")
    )
    version_number = running_sum(lit(1))
    return with_window_columns(
        changes,
        ["id"],
        ["valid_from"],
        version=version_number,
        valid_to=lead("valid_from"),
    )


class PriceHistory:
    """The price history table stored under ``root``.

    Price updates are stored alongside it, including those that repeat the previous price. These
    create no version, but may do so later if a late-arriving update is inserted before them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._history = KeyedTable(spark, root, PRICE_HISTORY)
        self._announcements = KeyedTable(spark, root, _PRICE_UPDATES)

    def read(self) -> DataFrame:
        """Return all versions of all dishes. Current prices have a null ``valid_to``."""
        return self._history.read()

    def merge(self, menu_items: DataFrame) -> None:
        """Merge new or late-arriving menu events, rebuilding history only for affected dishes."""
        existing = self._announcements.read()
        new_updates = materialize(
            extract_price_updates(menu_items)
            .join(
                existing.withColumnRenamed("price", "known_price"),
                ["id", "timestamp"],
                "left",
            )
            .filter(col("known_price").isNull() | (col("price") > col("known_price")))
            .drop("known_price")
        )
        if new_updates.isEmpty():
            return
        prior_updates = lookup_join(
            existing, new_updates.select("id").distinct(), "id", "left_semi"
        )
        # Write the history before recording the updates as processed, so a retry after a failure
        # between the two writes reprocesses them.
        self._history.upsert(
            build_price_versions(
                extract_price_updates(prior_updates.unionByName(new_updates))
            )
        )
        self._announcements.upsert(new_updates)
