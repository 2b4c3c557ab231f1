"""Queries that run each streaming job until it has processed all input in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peerscreen.operators import snapshot
from peerscreen.operators.metrics import METRICS
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import new_workspace_path
from peerscreen.streaming.job import stream_input
from peerscreen.streaming.listings import ListingMaster
from peerscreen.streaming.market import (
    IndustryDaily,
    LatestMetrics,
    LiveScreen,
    PeAlerts,
)
from peerscreen.streaming.payloads import (
    PayloadIngest,
    ProviderHealthMonitor,
    SnapshotFill,
)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each lookup once into the metrics or quarantine table, and return the union of both."""
    job = PayloadIngest(spark, new_workspace_path(spark, "payload-ingest"))
    job.catch_up(_stream_feed_in_batches(MarketDataset(spark, data_dir)))
    valid_df = job.metrics.read().withColumns(
        {"stored_in": lit("metrics"), "outcome": lit("good")}
    )
    quarantined_df = job.quarantine.read().withColumn("stored_in", lit("quarantine"))
    ingested_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    return ingested_df.select(
        "fetch_id", "ticker", "fetch_date", "stored_in", "outcome", *METRICS
    )


def stream_snapshot_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first response for each new ticker into the snapshot as it arrives."""
    market = MarketDataset(spark, data_dir)
    job = SnapshotFill(spark, new_workspace_path(spark, "snapshot-fill"))
    job.seed(market.stored())
    job.catch_up(_stream_as_single_batch(market, "payload_feed"))
    return snapshot.with_key_count_and_metrics(job.read(), ["pe"])


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest usable metrics per ticker, handling out-of-order lookups."""
    job = LatestMetrics(spark, new_workspace_path(spark, "latest-metrics"))
    job.catch_up(_stream_feed_in_batches(MarketDataset(spark, data_dir)))
    return job.latest.read()


def stream_industry_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily P/E and market cap aggregates per industry, excluding responses over a day late."""
    market = MarketDataset(spark, data_dir)
    job = IndustryDaily(
        spark, new_workspace_path(spark, "industry-daily"), market.companies()
    )
    job.catch_up(_stream_feed_in_batches(market))
    return job.read()


def stream_live_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all ten screens as payloads arrive, and return the latest long-format report."""
    market = MarketDataset(spark, data_dir)
    job = LiveScreen(
        spark, new_workspace_path(spark, "live-screen"), market.companies()
    )
    job.catch_up(_stream_feed_in_batches(market))
    return job.report.read()


def stream_pe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a ticker's P/E falls below 10 or returns to 10 or above."""
    job = PeAlerts(spark, new_workspace_path(spark, "pe-alerts"))
    job.catch_up(
        _stream_as_single_batch(MarketDataset(spark, data_dir), "payload_feed")
    )
    return job.alerts.read()


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed, throttled and late lookups per hour."""
    job = ProviderHealthMonitor(spark, new_workspace_path(spark, "provider-health"))
    job.catch_up(_stream_feed_in_batches(MarketDataset(spark, data_dir)))
    return job.hours.read()


def stream_listing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a master table of every ticker ever listed as listing files arrive."""
    job = ListingMaster(spark, new_workspace_path(spark, "listing-master"))
    job.catch_up(
        _stream_as_single_batch(MarketDataset(spark, data_dir), "listing_lines")
    )
    return job.read()


def _stream_feed_in_batches(market: MarketDataset) -> DataFrame:
    """Stream the feed in micro-batches of up to 1 GiB per core, for order-independent jobs."""
    batch_bytes = 2**30 * market.spark.sparkContext.defaultParallelism
    return stream_input(
        market.spark, "payload_feed", market.path("payload_feed"), batch_bytes
    )


def _stream_as_single_batch(market: MarketDataset, table: str) -> DataFrame:
    """Stream a table as one micro-batch for order-sensitive jobs, since stored tables are unordered."""
    return stream_input(market.spark, table, market.path(table))
