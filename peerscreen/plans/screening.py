"""End-to-end screening pipeline that builds reports from a company listing and provider payloads."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import listing
from peerscreen.operators.lookups import FETCH_ORDER, latest_per_ticker
from peerscreen.operators.metrics import join_company_metrics, extract_payload_metrics
from peerscreen.operators.screens import run_screens
from peerscreen.operators.snapshot import find_cache_misses, extract_stored_metrics
from peerscreen.plans.audit import Run, recorded_run
from peerscreen.plans.config import RunConfig
from peerscreen.plans.exports import ReportFolder
from peerscreen.plans.listing_loads import read_companies
from peerscreen.plans.snapshot_upkeep import refresh_snapshot
from peerscreen.runtime import run_concurrently, materialize
from peerscreen.scaling.joins import materialize_and_measure, n_rows, prefilter_by_keys
from peerscreen.sources.inputs import read_input
from peerscreen.sources.provider import fetch_into_feed
from peerscreen.sources.snapshots import SnapshotStore

LISTING_LOADED = "listing loaded"
SNAPSHOT_SAVED = "snapshot saved"
METRICS_BUILT = "metrics built"
REPORTS_WRITTEN = "reports written"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningResult:
    """A completed run, with its reports and their source DataFrames."""

    run: Run
    reports: ReportFolder
    metrics: DataFrame
    picks: DataFrame


def run_screening(
    spark: SparkSession, config: RunConfig, on_stage: Callable[[str], None] = _log.info
) -> ScreeningResult:
    """Run the configured screens and write all reports and a run record to a new run directory.

    ``on_stage`` is called after each stage and can abort the run by raising. When caching is enabled,
    the snapshot is saved before any report is written, so a run that fails after that point can be
    retried without refetching payloads.
    """
    with recorded_run(spark, config.out_dir, asdict(config)) as run:
        config.validate()
        companies = _load_companies(spark, config, run)
        on_stage(LISTING_LOADED)

        if config.feed_path is None:
            ticker_metrics = extract_stored_metrics(
                SnapshotStore(
                    spark, config.snapshot_path, config.cache_seed_path
                ).load()
            )
        elif config.cache_enabled:
            store = SnapshotStore(spark, config.snapshot_path, config.cache_seed_path)
            feed = _fetch_and_read_feed(
                spark, config, wanted=lambda: find_cache_misses(companies, store.load())
            )
            refresh = refresh_snapshot(store, companies, feed)
            ticker_metrics, run.counts["cache_misses"] = (
                refresh.metrics(),
                refresh.n_misses,
            )
            on_stage(SNAPSHOT_SAVED)
        else:
            feed = _fetch_and_read_feed(spark, config, wanted=lambda: companies)
            if config.max_tickers is not None:
                feed = prefilter_by_keys(feed, companies.select("ticker"))
            ticker_metrics = extract_payload_metrics(
                latest_per_ticker(feed.select("ticker", *FETCH_ORDER, "info_json")),
                "ticker",
            )
        metrics = materialize(join_company_metrics(companies, ticker_metrics))
        on_stage(METRICS_BUILT)

        reports = ReportFolder(spark, run.folder, config.screens, config.reports)
        picks, _ = run_concurrently(
            spark,
            lambda: _run_screens_and_write_reports(metrics, config, reports, run),
            lambda: run.outputs.append(
                reports.write_summary(metrics, run.counts["tickers_loaded"])
            ),
        )
        on_stage(REPORTS_WRITTEN)
    return ScreeningResult(run, reports, metrics, picks)


def _load_companies(spark: SparkSession, config: RunConfig, run: Run) -> DataFrame:
    def write_rejects(rejects: DataFrame) -> None:
        path = f"{run.folder}/quarantine"
        rejects.hint("rebalance").write.parquet(path)
        run.outputs.append(path)

    companies = read_companies(
        spark,
        config.listing_path,
        config.listing_format,
        config.ticker_suffix,
        write_rejects,
    )
    if config.max_tickers is not None:
        companies = materialize(listing.limit_companies(companies, config.max_tickers))
    run.counts["tickers_loaded"] = companies.count()
    return companies


def _fetch_and_read_feed(
    spark: SparkSession, config: RunConfig, wanted: Callable[[], DataFrame]
) -> DataFrame:
    """Fetch the ``wanted`` tickers into the feed if a provider is configured, then read the feed."""
    if config.provider:
        fetch_into_feed(
            wanted(),
            resolve_name(config.provider),
            config.feed_path,
            config.connections,
        )
    return read_input(spark, "payload_feed", config.feed_path)


def _run_screens_and_write_reports(
    metrics: DataFrame, config: RunConfig, reports: ReportFolder, run: Run
) -> DataFrame:
    picks = materialize_and_measure(
        run_screens(metrics, config.screens, config.registry)
    )
    run.counts["selected_rows"] = n_rows(picks)
    run.outputs.extend(reports.write_picks(picks))
    return picks
