"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_aliased_columns
from holdfast.operators.joins import lookup_join
from holdfast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node as ``component_id``, omitting that smallest node itself.

    ``edges`` has two columns of node ids. Iterations alternate the large-star and small-star steps of Kiveris et al.
    (2014), "Connected Components in MapReduce and Beyond": the edge count never grows, and long chains halve each time.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one <> other")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = _with_min_neighbour(edges, "low", "high").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        small_star_edges = _with_min_neighbour(
            large_star_edges, "high", "low"
        ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        edges = materialize(small_star_edges.distinct())
    return edges.toDF("node", "component_id")


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of each edge's ``endpoint``, or null if it has no smaller neighbour."""
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias("node")).agg(
            *to_aliased_columns(lowest="min(low)")
        )
    )
    return lookup_join(
        edges,
        min_neighbours.toDF(endpoint, "lowest"),
        [endpoint],
        other_endpoint,
        "left",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(*to_aliased_columns(open="max(is_high) = 1 AND count(*) > 1"))
        .filter("open")
        .count()
        == 0
    )
