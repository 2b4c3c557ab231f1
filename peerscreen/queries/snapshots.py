"""Queries that read the stored payload snapshot or write a new version of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import snapshot
from peerscreen.operators.lookups import get_usable_lookups, latest_per_ticker
from peerscreen.operators.metrics import METRICS, extract_payload_metrics
from peerscreen.plans import snapshot_upkeep
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import new_workspace_path
from peerscreen.sources.snapshots import SnapshotStore, read_snapshot


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one payload per stored ticker, replacing malformed payloads with ``{}``."""
    return snapshot.scan_snapshot(MarketDataset(spark, data_dir).stored())


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot by ticker, keeping the last row written exactly as stored."""
    return snapshot.deduplicate_by_ticker(MarketDataset(spark, data_dir).stored())


def snapshot_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed tickers that are missing from the snapshot and need to be fetched."""
    market = MarketDataset(spark, data_dir)
    return snapshot.find_cache_misses(market.companies(), market.stored())


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed tickers with no usable stored payload, ranked by refetch priority."""
    market = MarketDataset(spark, data_dir)
    return snapshot.build_refetch_queue(
        market.companies(), market.stored(), market.feed()
    )


def listing_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listed company with its full stored payload, if it has one."""
    market = MarketDataset(spark, data_dir)
    companies_df = market.companies().select(
        "row_ord", "ticker", "company_name", "industry"
    )
    return snapshot.enrich_companies(companies_df, market.stored())


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored metrics that differ from the ticker's latest usable lookup."""
    market = MarketDataset(spark, data_dir)
    live_df = latest_per_ticker(
        get_usable_lookups(market.feed(), amounts={}).drop("received_at")
    )
    return snapshot.detect_metric_drift(
        snapshot.extract_stored_metrics(market.stored()), live_df
    )


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the snapshot as strict JSON with one row per ticker, and read its metrics back."""
    store = _create_seeded_store(MarketDataset(spark, data_dir))
    snapshot_upkeep.compact_snapshot(store)
    return snapshot.with_key_count_and_metrics(store.read(), METRICS)


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing tickers into the snapshot and return the origin of each stored payload."""
    market = MarketDataset(spark, data_dir)
    saved_df = snapshot_upkeep.refresh_snapshot(
        _create_seeded_store(market), market.companies(), market.feed()
    ).saved()
    return snapshot.with_key_count_and_metrics(
        saved_df.select("ticker", "origin", "info_json"), ["pe"]
    )


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshot from the listing and feed, and return the action taken for each ticker."""
    market = MarketDataset(spark, data_dir)
    store = _create_seeded_store(market)
    actions_df = snapshot_upkeep.upsert_snapshot(
        store, market.companies(), market.feed()
    )
    return actions_df.join(
        extract_payload_metrics(store.read(), "ticker"), "ticker", "left"
    )


def snapshot_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy snapshot from nested payloads to sanitised JSON strings."""
    legacy_df = read_snapshot(
        spark, MarketDataset(spark, data_dir).path("legacy_cache")
    )
    store = SnapshotStore(spark, new_workspace_path(spark, "snapshot"))
    nulled_counts_df = snapshot_upkeep.migrate_snapshot(store, legacy_df)
    saved_df = extract_payload_metrics(
        store.read(), "ticker", "info_json", metrics=["pe", "eps"]
    )
    return saved_df.join(nulled_counts_df, "ticker").select(
        "ticker", "info_json", "n_nulled", "pe", "eps"
    )


def snapshot_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ticker's payload and store one row per leaf value, with its path and type."""
    return snapshot_upkeep.flatten_snapshot(
        MarketDataset(spark, data_dir).stored(), new_workspace_path(spark, "leaves")
    )


def _create_seeded_store(market: MarketDataset) -> SnapshotStore:
    """Create a store seeded from the dataset's snapshot, without modifying the original."""
    return SnapshotStore(
        market.spark,
        new_workspace_path(market.spark, "snapshot"),
        market.path("payload_cache"),
    )
