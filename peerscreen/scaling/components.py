"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path of ``n`` edges converges in about ``log n`` iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import join_lookup


def find_connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node. Roots have no row of their own in the output.
    """
    src, dst = edge_list_df.columns
    edges_df = edge_list_df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    while True:
        edges_df = materialize(edges_df.filter(col("high") != col("low")).distinct())
        nodes_df, n_unconverged = materialize_with_aggregate(
            _summarize_neighbourhoods(edges_df), count_if("unsettled")
        )
        if not n_unconverged:
            return edges_df.toDF("node", "root")
        edges_df = _small_star(materialize(_large_star(edges_df, nodes_df)))


def _summarize_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbour. A node has converged once that is its only neighbour."""
    endpoints = array(
        struct(col("high").alias("node"), col("low").alias("smaller")),
        struct(col("low").alias("node"), lit(None).alias("smaller")),
    )
    grouped_by_node = edges_df.select(inline(endpoints)).groupBy("node")
    return grouped_by_node.agg(
        F.min("smaller").alias("least"), (count("*") > 1).alias("unsettled")
    ).dropna()


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup(
        edges_df, nodes_df.select(col("node").alias("low"), "least"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return join_lookup(edges_df, min_neighbour_df, ["high"]).select(
        new_high.alias("high"), col("least").alias("low")
    )
