"""Queries for industry aggregates and within-industry company comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerscreen.operators import industries
from peerscreen.queries.market import MarketDataset
from peerscreen.scaling.ordering import number_rows


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and count of each metric per industry."""
    return industries.summary(MarketDataset(spark, data_dir).metrics())


def industry_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the industry summary in one pass, using approximate medians with at most 0.1% rank error."""
    return industries.summary(MarketDataset(spark, data_dir).metrics(), accuracy=1000)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry summary with report row numbers, ordered by industry with nulls last."""
    summary = industry_summary(spark, data_dir).withColumn(
        "unnamed", col("industry").isNull()
    )
    return number_rows(summary, [], ["unnamed", "industry"], "report_pos").drop(
        "unnamed"
    )


def industry_avg_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by mean P/E in ascending order."""
    return industries.rank_industries_by_pe(
        MarketDataset(spark, data_dir).metrics("pe")
    )


def industry_avg_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five metrics with the corresponding industry means."""
    return industries.with_industry_means(MarketDataset(spark, data_dir).metrics())


def pe_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each company's P/E to its industry mean."""
    return industries.compute_relative_pe(
        MarketDataset(spark, data_dir)
        .metrics("pe")
        .select("row_ord", "ticker", "industry", "pe")
    )


def industry_pe_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's mean P/E, excluding outliers beyond three standard deviations."""
    return industries.compute_sigma_clipped_pe(
        MarketDataset(spark, data_dir).metrics("pe")
    )


def industry_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's total market cap, concentration and cap-weighted P/E."""
    return industries.compute_concentration(
        MarketDataset(spark, data_dir).metrics("pe", "market_cap")
    )


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute benchmark weights by market cap within each industry, capped at 10%."""
    return industries.compute_capped_weights(
        MarketDataset(spark, data_dir).metrics("market_cap")
    )
