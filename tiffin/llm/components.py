"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tiffin.operators.joins import lookup_join
from tiffin.storage import materialize_as_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each node points to its component's minimum node.

    The minimum nodes themselves have no output row. In each iteration, a node picks its smallest
    neighbour as its parent, moves its other edges to that parent, and jumps to its grandparent.
    Paths shrink geometrically, the edge count never grows, and no adjacency lists are collected.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = materialize_as_table(edges.select(high, low), "links")
    while True:
        parents = edges.groupBy(high).agg(F.min(low).alias("parent"))
        with_parents = lookup_join(
            lookup_join(edges, parents, "high"), parents.toDF("low", "beyond"), "low"
        )
        endpoints = when(low == parent, high).otherwise(parent), coalesce("beyond", low)
        rewired = with_parents.select(
            greatest(*endpoints).alias("high"),
            least(*endpoints).alias("low"),
            ((low != parent) | col("beyond").isNotNull()).alias("moved"),
        )
        next_edges = materialize_as_table(
            rewired.groupBy(high, low).agg(F.max("moved").alias("moved")), "links"
        )
        edges = next_edges.filter(high != low).select(high, low)
        if not next_edges.filter("moved").count():
            return edges
