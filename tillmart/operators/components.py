"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations instead of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import salted_join
from tillmart.session import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``root``.

    Root nodes have no output row. Each iteration, including the result, is stored in ``scratch``.
    """
    node_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges_df = scratch.keep(edges_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.keep(_large_star(edges_df))
        edges_df = scratch.keep(_small_star(edges_df))
    return edges_df.toDF("node", "root")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df, "low"), "low", "high", "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _min_neighbours(edges_df, "high"), "high", "low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return degrees_df.filter(F.col("has_lower") & (F.col("edges") > 1)).isEmpty()
