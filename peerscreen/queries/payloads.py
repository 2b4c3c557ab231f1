"""Queries that extract metrics from payloads and check the provider's data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import metrics, quality, snapshot, timelines
from peerscreen.operators.lookups import parse_feed
from peerscreen.queries.market import MarketDataset


def metrics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five typed metrics for each listed company, the input to all summaries and screens."""
    label_columns = ["row_ord", "ticker", "company_name", "asx_code", "industry"]
    return (
        MarketDataset(spark, data_dir)
        .metrics()
        .select(*label_columns, *metrics.METRICS)
    )


def metric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each metric field in the cached payloads to a finite number, or null if that fails."""
    return metrics.explode_metric_keys(
        MarketDataset(spark, data_dir).stored(), "row_ord"
    )


def metric_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cached payload's P/E and EPS come from the trailing or the forward key."""
    payloads_df = metrics.with_parsed_info(MarketDataset(spark, data_dir).stored())
    source_key_columns = [
        metrics.source_key(metric).alias(f"{metric}_key") for metric in ("pe", "eps")
    ]
    return payloads_df.select(
        "row_ord",
        "ticker",
        *source_key_columns,
        *map(metrics.metric_value, ("pe", "eps")),
    )


def metrics_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics from the legacy typed snapshot, nulling NaN, infinities and non-positive P/Es."""
    legacy_df = spark.read.parquet(MarketDataset(spark, data_dir).path("legacy_cache"))
    return metrics.extract_typed_metrics(legacy_df, "row_ord", "ticker")


def lookup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's outcome, metrics and price, with the source keys for P/E and EPS."""
    return (
        parse_feed(MarketDataset(spark, data_dir).feed())
        .drop("error_type", "info_json")
        .distinct()
    )


def payload_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fetched payload to strict JSON and count the values replaced with null."""
    lookups_df = (
        MarketDataset(spark, data_dir)
        .feed()
        .select("fetch_id", "ticker", "info_json")
        .distinct()
    )
    return snapshot.sanitize_payloads_with_count(lookups_df)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value sources and missing-value reasons by industry and metric."""
    market = MarketDataset(spark, data_dir)
    return quality.compute_metric_coverage(market.companies(), market.stored())


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to the industry median that should be reviewed before use."""
    return quality.find_outliers(MarketDataset(spark, data_dir).metrics())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys, their JSON types and when they first appeared, to detect schema drift."""
    return quality.profile_payload_keys(MarketDataset(spark, data_dir).feed())


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each metric over all lookups."""
    return quality.compute_monthly_percentiles(MarketDataset(spark, data_dir).feed())


def ticker_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct counts of tickers with usable data."""
    return quality.estimate_active_tickers(MarketDataset(spark, data_dir).feed())


def lookup_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive unusable responses per ticker, with their end times."""
    return timelines.find_failure_streaks(MarketDataset(spark, data_dir).feed())


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per ticker and period of unchanged metrics."""
    return timelines.build_metric_periods(MarketDataset(spark, data_dir).feed())


def pe_trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each P/E observation with the same ticker's trailing 30-day window."""
    return timelines.trailing_pe(MarketDataset(spark, data_dir).feed())
