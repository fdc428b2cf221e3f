"""Recommend restaurants that a customer has not visited.

Restaurants that share customers are grouped into clusters (the ``circle`` column) by label
propagation over the customer-restaurant graph. A restaurant's score is the share of the customer's
visits that fall in its cluster, multiplied by its own share of that cluster's visits. A low-weight
global cluster of all restaurants provides a popularity fallback when there are too few candidates.

Restaurants are ranked once per cluster. If a customer has visited v of them, their top k unvisited
restaurants must be among the first v + k. The results are therefore exact, and the cost scales with
the number of visits rather than with customers times restaurants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import group_sum, running_sum, with_window_columns
from tiffin.operators.ranking import top_k
from tiffin.operators.rows import replicate_rows, union_by_name
from tiffin.storage import materialize

# Pseudocount added to each cluster's visits, so that tiny clusters cannot produce high scores.
_SHRINKAGE = 2
_GLOBAL_POPULARITY_WEIGHT = 0.01


def recommend(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` unvisited restaurants per customer in ``history``, or all if fewer."""
    visits = materialize(
        history.select("customerId", "restaurantId").dropna().distinct()
    )
    clusters = materialize(_cluster_restaurants(visits))
    visit_counts = visits.groupBy("customerId").agg(count("*").alias("tried"))
    cluster_affinities = (
        lookup_join(visits, clusters, "restaurantId")
        .groupBy("customerId", "circle")
        .count()
        .join(visit_counts, "customerId")
        .withColumns({"liking": col("count") / col("tried"), "tried": col("count")})
    )
    affinities = union_by_name(
        [
            cluster_affinities,
            visit_counts.withColumn("liking", lit(_GLOBAL_POPULARITY_WEIGHT)),
        ]
    )
    candidate_ranks = replicate_rows(affinities, "place", col("tried") + k)
    scores = (
        lookup_join(
            candidate_ranks,
            _rank_within_clusters(clusters),
            ["circle", "place"],
            "inner",
        )
        .groupBy("customerId", "restaurantId")
        .agg(F.max(col("liking") * col("share")).alias("score"))
        .join(visits, ["customerId", "restaurantId"], "left_anti")
    )
    recommendations = top_k(scores, ["customerId"], [desc("score"), "restaurantId"], k)
    return recommendations.select("customerId", "rank", "restaurantId", "score")


def _cluster_restaurants(visits: DataFrame) -> DataFrame:
    """Return each restaurant's ``visitors`` and cluster ID (``circle``), a popular member's ID."""
    visitor_counts = visits.groupBy("restaurantId").agg(count("*").alias("visitors"))
    labels = visitor_counts.select(
        "restaurantId", struct("visitors", "restaurantId").alias("label")
    )
    for src_key, dst_key in [
        ("restaurantId", "customerId"),
        ("customerId", "restaurantId"),
    ] * 2:
        votes = lookup_join(visits, labels, src_key).groupBy(dst_key, "label").count()
        labels = votes.groupBy(dst_key).agg(
            F.max(struct("count", "label"))["label"].alias("label")
        )
    clusters = labels.select("restaurantId", col("label.restaurantId").alias("circle"))
    return clusters.join(visitor_counts, "restaurantId")


def _rank_within_clusters(clusters: DataFrame) -> DataFrame:
    """Return each restaurant's visit ``share`` and zero-based rank (``place``) per cluster.

    A null ``circle`` denotes the global cluster.
    """
    memberships = union_by_name([clusters, clusters.drop("circle")]).withColumn(
        "falling", -col("visitors")
    )
    window_columns = {"rank": running_sum(lit(1)), "visits": group_sum("visitors")}
    return with_window_columns(
        memberships, ["circle"], ["falling", "restaurantId"], **window_columns
    ).select(
        "circle",
        "restaurantId",
        (col("rank") - 1).alias("place"),
        (col("visitors") / (col("visits") + _SHRINKAGE)).alias("share"),
    )
