"""Peer search and clustering by similarity in P/E, market cap and price-to-book ratio, regardless of industry."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log,
    posexplode,
    stddev_pop,
    struct,
)

from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.neighbours import find_nearest_neighbours_nd

FEATURES = ("pe", "market_cap", "price_to_book")

_Z_SCORE_COLUMNS = [f"z_{feature}" for feature in FEATURES]


def find_similar_companies(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return each company's exact ``k`` nearest neighbours, excluding itself, with their rank and distance."""
    neighbours = find_nearest_neighbours_nd(
        _standardize_features(metrics).select("row_ord", *_Z_SCORE_COLUMNS),
        _Z_SCORE_COLUMNS,
        k,
    )
    return neighbours.select(
        "row_ord", posexplode("neighbours").alias("place", "peer")
    ).select(
        "row_ord",
        (col("place") + 1).cast("long").alias("rank"),
        col("peer.row_ord").alias("peer_row_ord"),
        "peer.distance",
    )


def cluster_peers(metrics: DataFrame, n_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Cluster companies with k-means and compute each P/E relative to its cluster mean."""
    points = VectorAssembler(
        inputCols=_Z_SCORE_COLUMNS, outputCol="features"
    ).transform(_standardize_features(metrics))
    if not points.isEmpty():
        k_means = KMeans(
            k=n_clusters, seed=seed, tol=0.02, solver="row", predictionCol="cluster_id"
        )
        clustered = k_means.fit(points).transform(points)
    else:
        clustered = points.withColumn("cluster_id", lit(0))
    clustered = materialize(
        clustered.select("row_ord", "ticker", "pe", col("cluster_id").cast("long"))
    )
    means = clustered.groupBy("cluster_id").agg(avg("pe").alias("cluster_avg_pe"))
    return join_lookup(clustered, means, ["cluster_id"]).withColumn(
        "pe_relative", col("pe") / col("cluster_avg_pe")
    )


def _standardize_features(metrics: DataFrame) -> DataFrame:
    """Filter to companies whose features are all positive and add z-scores of the log features."""
    valid_metrics = metrics.filter(
        " AND ".join(f"{feature} > 0" for feature in FEATURES)
    )
    moments = [
        array(avg(log(feature)), stddev_pop(log(feature))).alias(feature)
        for feature in FEATURES
    ]
    companies, stats = materialize_with_aggregate(
        valid_metrics.select("row_ord", "ticker", *FEATURES), struct(*moments)
    )
    z_scores = {}
    for feature, z_column in zip(FEATURES, _Z_SCORE_COLUMNS):
        mean, stddev = stats[feature]
        z_scores[z_column] = (log(feature) - mean) / stddev if stddev else lit(0.0)
    return companies.withColumns(z_scores)
