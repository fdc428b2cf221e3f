"""Tests for the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha1, spark_partition_id, when

from tests.support import MessageLogFixture, get_final_plan
from tiffin import catalog
from tiffin.operators.decoding import decode
from tiffin.operators.distribution import Distribution
from tiffin.operators.joins import lookup_join
from tiffin.operators.ranking import top_k
from tiffin.plans import reports, restaurants
from tiffin.session import default_settings
from tiffin.sources.tables import LOG_TABLE, read_events, read_log
from tiffin.streaming.orders import start_unique_orders
from tiffin.streaming.runtime import running


def test_top_restaurants_reads_one_column_and_avoids_full_sort(spark, sample_tables):
    plan = get_final_plan(reports.top_restaurants(spark, sample_tables))
    assert "ReadSchema: struct<restaurantId:string>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_decode_pushes_down_topic_filter_and_parses_typed_fields_once(spark, tmp_path):
    MessageLogFixture(tmp_path / LOG_TABLE).deliver(
        catalog.PLACED, {"orderId": "o", "timestamp": 1}
    )
    events_df = decode(
        read_log(spark, str(tmp_path)), catalog.PLACED, ["orderId", "timestamp"]
    )
    plan = get_final_plan(
        events_df.filter("orderId IS NOT NULL AND timestamp IS NOT NULL")
    )
    assert f"EqualTo(topic,{catalog.PLACED})" in plan
    assert "ReadSchema: struct<topic:string,value:binary>" in plan
    assert plan.count("from_json(StructField") == 1
    assert "Exchange" not in plan


def test_single_file_log_is_read_without_shuffle(spark, sample_tables):
    assert "Exchange" not in get_final_plan(
        read_log(spark, sample_tables).select("offset_no")
    )


def test_empty_histogram_bins_below_extreme_outlier_are_generated_in_parallel(spark):
    amounts_df = spark.range(1000).select(
        expr("if(id = 0, 1e7, id % 100)").alias("amount")
    )
    bins_df = Distribution.of_columns(amounts_df, ["amount"]).histogram()
    stats_df = bins_df.withColumn("task", spark_partition_id()).selectExpr(
        "count(DISTINCT task)",
        "count(*)",
        "max(bin) + 1",
        "sum(bin)",
        "sum(value_count)",
    )
    task_count, bin_count, expected_bin_count, bin_index_sum, value_count = (
        stats_df.first()
    )
    assert task_count > 3 and bin_count == expected_bin_count > 900_000
    assert (bin_index_sum, value_count) == (bin_count * (bin_count - 1) // 2, 1000)


def test_redeliveries_are_deduplicated_before_state_store_and_each_key_stored_once(
    spark, archive, setup
):
    archive.deliver(catalog.PLACED, {"orderId": "other"}, *[{"orderId": "same"}] * 5000)
    with running(start_unique_orders(spark, setup)) as (query,):
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_scorecard_combines_four_tables_without_join(spark, sample_tables):
    plan = get_final_plan(restaurants.restaurant_scorecard(spark, sample_tables))
    assert "Join" not in plan
    assert plan.count("hashpartitioning(orderId") == 1


def test_top_k_limits_each_group_before_shuffle(spark, sample_tables):
    orders_df = read_events(spark, sample_tables, catalog.PLACED)
    plan = get_final_plan(top_k(orders_df, ["restaurantId"], ["timestamp"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_splits_skewed_key_even_between_aggregations_on_join_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts_df = spark.range(300_000).select(
        skewed_key, sha1(col("id").cast("string")).alias("ballast")
    )
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    def get_aggregation_plan(joined_df):
        with default_settings(spark, skew_join_settings):
            return get_final_plan(
                joined_df.groupBy("key").agg(F.max("ballast"), F.sum("count"))
            )

    assert "skew=true" in get_aggregation_plan(lookup_join(facts_df, lookup_df, "key"))
    assert "skew=true" not in get_aggregation_plan(
        facts_df.join(lookup_df, "key", "left")
    )
