"""Queries for end-to-end screening runs, report exports and run audit records."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from peerscreen.models.fair_value import fair_pe
from peerscreen.operators.industries import pe_to_median
from peerscreen.operators.peers import value_and_income
from peerscreen.operators.reports import build_long_report
from peerscreen.operators.run_records import parse_records, with_last_success
from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    TOP_OVERALL,
    TOP_PER_INDUSTRY,
    ScreenSpec,
    Strategy,
)
from peerscreen.plans.audit import read_run_records
from peerscreen.plans.config import RunConfig
from peerscreen.plans.exports import ReportFolder, export_reports, export_screens
from peerscreen.plans.profiles import run_saved_profiles
from peerscreen.plans.screening import SNAPSHOT_SAVED, run_screening
from peerscreen.queries.listings import TRIAL_ROW_LIMIT
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import materialize, new_workspace_path

BOOK_VALUE_STRATEGIES = (
    Strategy(
        "low_price_to_book", "price_to_book", ascending=True, admits="price_to_book > 0"
    ),
    Strategy(
        "low_pe_times_book",
        "pe_times_book",
        ascending=True,
        formula="pe * price_to_book",
        admits="pe > 0 AND price_to_book > 0",
    ),
)

PEER_STRATEGIES = (
    Strategy("low_pe_to_median", "pe_to_median", ascending=True, step=pe_to_median),
    Strategy("low_pe_to_fair", "pe_to_fair", ascending=True, step=fair_pe),
    Strategy(
        "high_value_income", "dividend_yield", ascending=False, step=value_and_income
    ),
)


class InjectedFailure(RuntimeError):
    """Raised deliberately during a run to exercise restart recovery."""


def screen_run_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline on the latest listing files and fresh payloads, and return the long report."""
    config = _build_config(
        MarketDataset(spark, data_dir), "listing_lines", listing_format="lines"
    )
    return run_screening(spark, config).reports.long()


def screen_run_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial on the first 500 companies in the listing, and return the long report."""
    config = _build_config(
        MarketDataset(spark, data_dir),
        "listings",
        listing_format="table",
        max_tickers=TRIAL_ROW_LIMIT,
    )
    return build_long_report(run_screening(spark, config).picks)


def screen_run_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with cached payloads, fetching only cache misses, and return the wide report."""
    return run_screening(
        spark, _build_cached_config(MarketDataset(spark, data_dir))
    ).reports.wide()


def screen_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a cached run after its snapshot is saved, restart it, and return the restarted run's summary."""
    config = _build_cached_config(MarketDataset(spark, data_dir))

    def fail_after_snapshot(stage: str) -> None:
        if stage == SNAPSHOT_SAVED:
            raise InjectedFailure("Stopped after saving the snapshot")

    with suppress(InjectedFailure):
        run_screening(spark, config, on_stage=fail_after_snapshot)
    return run_screening(spark, config).reports.summary()


def screen_run_table_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-ins plus three DataFrame transform strategies offline, and return the long report."""
    market = MarketDataset(spark, data_dir)
    registry = BUILT_IN.register(*PEER_STRATEGIES)
    config = RunConfig(
        market.path("listings"),
        feed_path=None,
        out_dir=new_workspace_path(spark, "screening"),
        listing_format="table",
        cache_seed_path=market.path("payload_cache"),
        screens=tuple(
            ScreenSpec(name, TOP_OVERALL, TOP_PER_INDUSTRY) for name in registry
        ),
        strategies=PEER_STRATEGIES,
    )
    return run_screening(spark, config).reports.long()


def screen_run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved profile, write a long report for each valid one, and return all picks."""
    market = MarketDataset(spark, data_dir)
    return run_saved_profiles(
        market.metrics(),
        market.read("screen_specs"),
        new_workspace_path(spark, "profiles"),
    ).picks


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved profile, and return the status and counts from the resulting audit records."""
    market = MarketDataset(spark, data_dir)
    out_dir = new_workspace_path(spark, "profiles")
    run_saved_profiles(market.metrics(), market.read("screen_specs"), out_dir)
    records_df = parse_records(read_run_records(spark, out_dir))
    return records_df.select(
        "profile_id", "status", "error_message", "tickers_loaded", "selected_rows"
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse historical run records into typed columns, adding the previous successful run's start time."""
    records_df = parse_records(MarketDataset(spark, data_dir).read("run_records"))
    return with_last_success(records_df.drop("profile_id", "error_message"))


def custom_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two book value strategies, write their reports, and return their picks."""
    specs = [
        ScreenSpec(strategy.name, TOP_OVERALL, TOP_PER_INDUSTRY)
        for strategy in BOOK_VALUE_STRATEGIES
    ]
    metrics_df = MarketDataset(spark, data_dir).metrics("pe", "price_to_book")
    picks_df = materialize(
        run_screens(metrics_df, specs, BUILT_IN.register(*BOOK_VALUE_STRATEGIES))
    )
    ReportFolder(spark, new_workspace_path(spark, "reports"), specs).write_picks(
        picks_df
    )
    return build_long_report(picks_df)


def screen_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV report per strategy and mode, and return their records."""
    return export_screens(
        MarketDataset(spark, data_dir).picks(), new_workspace_path(spark, "reports")
    ).screens()


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, ticker, long and wide reports, and list their records in file order."""
    return export_reports(
        MarketDataset(spark, data_dir).metrics(), new_workspace_path(spark, "reports")
    ).outline()


def _build_config(
    market: MarketDataset, listing: str, **overrides: object
) -> RunConfig:
    out_dir = new_workspace_path(market.spark, "screening")
    return RunConfig(
        market.path(listing), market.path("payload_feed"), out_dir, **overrides
    )


def _build_cached_config(market: MarketDataset) -> RunConfig:
    seed_path = market.path("payload_cache")
    return _build_config(
        market,
        "listings",
        listing_format="table",
        cache_enabled=True,
        cache_seed_path=seed_path,
    )
