"""Menu item sales, market basket analysis and order price reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    posexplode,
    sort_array,
    when,
)

from tiffin import catalog
from tiffin.entities import get_latest_non_null, aggregate_per_order
from tiffin.functions.measures import finite
from tiffin.functions.text import parse_id_list
from tiffin.maintenance.price_history import extract_price_updates
from tiffin.operators.baskets import find_frequent_pairs
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import as_of_join
from tiffin.operators.ranking import top_k
from tiffin.sources.tables import read_events

_PRICE_TOLERANCE = 0.005


def top_menu_items(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return each restaurant's top ``size`` menu items by units ordered."""
    placed = read_events(spark, data_dir, catalog.PLACED)
    orders = aggregate_per_order(
        placed.select("orderId", "restaurantId", "itemIds")
    ).dropna()
    # In a sorted array, an item's first occurrence differs from the previous element.
    is_first_occurrence = ~get("items", col("position") - 1).eqNullSafe(col("item_id"))
    sales = (
        orders.withColumn("items", sort_array(parse_id_list("itemIds")))
        .select(
            "restaurantId", "items", posexplode("items").alias("position", "item_id")
        )
        .groupBy("restaurantId", "item_id")
        .agg(
            count("*").alias("units"),
            count_if(is_first_occurrence).alias("order_count"),
        )
    )
    top_items = top_k(sales, ["restaurantId"], [desc("units"), "item_id"], size)
    item_names = get_latest_non_null(
        read_events(spark, data_dir, catalog.MENU_ITEMS), "item_id", "name"
    )
    return lookup_join(top_items, item_names, "item_id").select(
        "restaurantId", "rank", "item_id", "name", "units", "order_count"
    )


def items_ordered_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find item pairs frequently ordered together, with confidence in both directions and lift."""
    basket_items = (
        read_events(spark, data_dir, catalog.PLACED)
        .dropna(subset="orderId")
        .select(
            col("orderId").alias("basket"),
            explode(parse_id_list("itemIds")).alias("item"),
        )
    )
    pair_count = col("pair_count")
    count_a = col("count_a")
    count_b = col("count_b")
    return find_frequent_pairs(basket_items, min_orders).select(
        "item_a",
        "item_b",
        pair_count,
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count / count_a * col("basket_count") / count_b).alias("lift"),
    )


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against the menu prices in effect when it was placed."""
    amounts = [finite(name).alias(name) for name in ("totalAmount", "deliveryCost")]
    placed = read_events(spark, data_dir, catalog.PLACED)
    order_items = (
        aggregate_per_order(placed.select("orderId", "timestamp", "itemIds", *amounts))
        .dropna(subset="timestamp")
        .select("*", posexplode(parse_id_list("itemIds")).alias("position", "id"))
        .drop("itemIds")
    )
    prices = extract_price_updates(read_events(spark, data_dir, catalog.MENU_ITEMS))
    priced_items = as_of_join(
        order_items, prices, "id", "timestamp", "price", ["orderId", "position"]
    )
    unpriced_count = count_if(col("price").isNull())
    list_total = when(unpriced_count == 0, F.round(F.sum("price"), 2))
    difference = F.max("totalAmount") - (list_total + F.max("deliveryCost"))
    return priced_items.groupBy("orderId").agg(
        count("*").alias("unit_count"),
        unpriced_count.alias("unpriced_count"),
        list_total.alias("list_total"),
        (F.abs(difference) < _PRICE_TOLERANCE).alias("matches"),
    )
