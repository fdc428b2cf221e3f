"""Test profile refresh and skew join handling in streaming order enrichment."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.support import assert_same_rows, data_files, events
from tiffin import catalog
from tiffin.session import default_settings
from tiffin.sinks.events import append_batch
from tiffin.storage import get_checkpoint_dir
from tiffin.streaming.orders import read_enriched_orders, start_enriched_orders
from tiffin.streaming.runtime import running, supervise_queries

SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def land_profile(spark, setup):
    def append_profile(topic: str, **profile) -> None:
        append_batch(events(spark, topic, [profile]).coalesce(1), setup.output(topic))

    append_profile(catalog.USERS, id="c", dietRestrictions="vegan")
    append_profile(catalog.RESTAURANTS, id="old", town="t")
    return append_profile


@pytest.mark.parametrize(
    ("lifetime", "town"), [(timedelta(0), "u"), (timedelta(hours=1), None)]
)
def test_running_query_refreshes_stale_profiles(
    spark, archive, setup, land_profile, lifetime, town
):
    def count_profile_snapshots() -> int:
        return sum(
            map(
                bool,
                map(data_files, Path(get_checkpoint_dir(spark)).glob("profiles-*")),
            )
        )

    initial_count = count_profile_snapshots()
    interval_setup = replace(setup, trigger="100 milliseconds")
    archive.deliver(catalog.PLACED, {"restaurantId": "new"})
    with running(
        start_enriched_orders(spark, interval_setup, refresh_every=lifetime)
    ) as (query,):
        query.processAllAvailable()
        land_profile(catalog.RESTAURANTS, id="new", town="u")
        archive.deliver(catalog.PLACED, {"restaurantId": "new"})
        while sum(batch.numInputRows for batch in query.recentProgress) < 2:
            query.processAllAvailable()

    enriched = read_enriched_orders(spark, setup.output_root)
    assert_same_rows(enriched.select("offset_no", "town"), [(0, None), (1, town)])
    assert count_profile_snapshots() - initial_count == 2


@pytest.mark.usefixtures("as_if_large", "land_profile")
def test_skew_join_splits_hot_restaurant_across_tasks(spark, archive, setup):
    orders = [{"restaurantId": "old", "customerId": f"c{n}"} for n in range(8000)]
    archive.deliver(catalog.PLACED, *orders)
    with default_settings(spark, SKEW_JOIN_CONF):
        supervise_queries(start_enriched_orders(spark, setup))

    # Restaurants are joined last, so each task of that join writes a file.
    enriched = read_enriched_orders(spark, setup.output_root).filter("town = 't'")
    rows_per_task = [
        count for _, count in enriched.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 8000 / 3
