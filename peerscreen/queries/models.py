"""Queries that fit and apply models on market data. Supervised models hold out IDs divisible by five."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerscreen.models import anomalies, dividend_cuts, fair_value, similarity
from peerscreen.models.industry_classifier import predict_industries
from peerscreen.queries.market import MarketDataset


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest neighbors by P/E, market cap and price-to-book."""
    return similarity.find_similar_companies(
        MarketDataset(spark, data_dir).metrics(*similarity.FEATURES)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight peer groups by their metrics and compare each P/E with its cluster's."""
    return similarity.cluster_peers(
        MarketDataset(spark, data_dir).metrics(*similarity.FEATURES)
    )


def fair_pe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fair P/E from industry, market cap and price-to-book to identify companies trading below it."""
    return fair_value.fair_pe(
        MarketDataset(spark, data_dir).metrics("pe", "market_cap", "price_to_book")
    )


def industry_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's industry from its name and business description."""
    market = MarketDataset(spark, data_dir)
    return predict_industries(
        market.companies(), market.stored(), held_out=col("row_ord") % 5 == 0
    )


def dividend_cut_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dividend payer's probability of a cut, to help detect yield traps."""
    outcomes_df = dividend_cuts.build_dividend_outcomes(
        MarketDataset(spark, data_dir).feed()
    )
    return dividend_cuts.predict_cuts(
        outcomes_df, held_out=col("first_fetch_id") % 5 == 0
    )


def payload_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payload for inconsistency between its values and identify the anomalous field."""
    return anomalies.score_payloads(MarketDataset(spark, data_dir).feed())
