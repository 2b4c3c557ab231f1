"""Queries that rank and screen companies and build reports from the resulting picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import peers, reports, snapshot
from peerscreen.operators.metrics import join_company_metrics
from peerscreen.operators.screens import summarize_eligibility, rank_all, run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    OVERALL,
    PER_INDUSTRY,
    TOP_OVERALL,
    TOP_PER_INDUSTRY,
    ScreenSpec,
    screen_names,
)
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import run_concurrently

_SCREEN_NAMES = screen_names(DEFAULT_SCREENS)


def low_pe_absolute_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 companies with the lowest P/E."""
    return _build_overall_report(MarketDataset(spark, data_dir), "low_pe_absolute")


def low_pe_absolute_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two lowest-P/E companies per industry, with the industry mean."""
    return _build_per_industry_report(MarketDataset(spark, data_dir), "low_pe_absolute")


def low_pe_relative_industry_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 companies with the lowest P/E relative to their industry mean."""
    return _build_overall_report(
        MarketDataset(spark, data_dir), "low_pe_relative_industry"
    )


def low_pe_relative_industry_per_industry(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the two companies per industry with the lowest P/E relative to the industry mean."""
    return _build_per_industry_report(
        MarketDataset(spark, data_dir), "low_pe_relative_industry"
    )


def high_market_cap_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 companies by market cap."""
    return _build_overall_report(MarketDataset(spark, data_dir), "high_market_cap")


def high_market_cap_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two companies per industry by market cap, with the industry mean."""
    return _build_per_industry_report(MarketDataset(spark, data_dir), "high_market_cap")


def high_eps_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 companies by earnings per share."""
    return _build_overall_report(MarketDataset(spark, data_dir), "high_eps")


def high_eps_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two companies per industry by earnings per share, with the industry mean."""
    return _build_per_industry_report(MarketDataset(spark, data_dir), "high_eps")


def high_dividend_yield_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 companies by dividend yield."""
    return _build_overall_report(MarketDataset(spark, data_dir), "high_dividend_yield")


def high_dividend_yield_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two companies per industry by dividend yield, with the industry mean."""
    return _build_per_industry_report(
        MarketDataset(spark, data_dir), "high_dividend_yield"
    )


def top_n_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 companies overall for each of the five strategies."""
    return _build_overall_report(MarketDataset(spark, data_dir), *BUILT_IN)


def top_m_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two companies per industry for each of the five strategies."""
    return _build_per_industry_report(MarketDataset(spark, data_dir), *BUILT_IN)


def selection_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screen's selected listing rows and ranks, without deduplicating across screens."""
    return (
        MarketDataset(spark, data_dir)
        .picks()
        .select("strategy", "mode", "rank", "row_ord", "ticker")
    )


def selection_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks from all ten screens in the long report schema."""
    return reports.build_long_report(MarketDataset(spark, data_dir).picks())


def screen_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long report for all ten screens, with row numbers."""
    return reports.build_numbered_long_report(MarketDataset(spark, data_dir).picks())


def selected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist of tickers selected by at least one screen."""
    return reports.get_picked_tickers(MarketDataset(spark, data_dir).picks())


def selection_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected ticker, with its rank and metric value in each screen."""
    return reports.build_wide_report(
        MarketDataset(spark, data_dir).picks(), _SCREEN_NAMES
    )


def selected_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screens that selected each watchlist ticker."""
    return selection_wide(spark, data_dir).select("ticker", "selected_in")


def ticker_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single industry reported for each watchlist ticker."""
    return selection_wide(spark, data_dir).select("ticker", "industry")


def screen_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in selected tickers for each pair of screens."""
    return reports.compute_screen_overlap(
        MarketDataset(spark, data_dir).picks(), _SCREEN_NAMES
    )


def screen_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies eligible for each screen and summarize the exclusion reasons."""
    return summarize_eligibility(MarketDataset(spark, data_dir).metrics())


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies across the whole market for each strategy."""
    return rank_all(MarketDataset(spark, data_dir).metrics(), OVERALL)


def rank_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within their industry for each strategy, and include the industry mean."""
    return rank_all(MarketDataset(spark, data_dir).metrics(), PER_INDUSTRY)


def rerun_pick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks that change on a rerun solely because saving the snapshot sanitized its payloads."""
    market = MarketDataset(spark, data_dir)

    def screen_sanitized_snapshot() -> DataFrame:
        sanitized_metrics_df = snapshot.extract_stored_metrics(
            snapshot.sanitize_payloads(market.stored())
        )
        return run_screens(
            join_company_metrics(market.companies(), sanitized_metrics_df)
        )

    return reports.diff_picks(
        *run_concurrently(spark, market.picks, screen_sanitized_snapshot)
    )


def composite_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all five strategies into a composite rank, both overall and per industry."""
    return peers.compute_composite_rank(MarketDataset(spark, data_dir).metrics())


def value_income_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sizeable, profitable companies with a lower P/E and higher yield than their industry median."""
    return peers.value_and_income(
        MarketDataset(spark, data_dir).metrics(
            "pe", "market_cap", "eps", "dividend_yield"
        )
    )


def size_band_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two lowest-P/E companies per industry and market cap decile."""
    return peers.find_lowest_pe_by_size_band(
        MarketDataset(spark, data_dir).metrics("pe", "market_cap")
    )


def pareto_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies on their industry's Pareto frontier for P/E, dividend yield and market cap."""
    return peers.find_pareto_frontier(
        MarketDataset(spark, data_dir).metrics("pe", "market_cap", "dividend_yield")
    )


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's P/E with its five nearest industry peers by market cap."""
    return peers.compare_pe_to_size_peers(
        MarketDataset(spark, data_dir).metrics("pe", "market_cap")
    )


def _build_overall_report(market: MarketDataset, *strategies: str) -> DataFrame:
    specs = [ScreenSpec(name, top_overall=TOP_OVERALL) for name in strategies]
    return reports.build_long_report(market.picks(specs))


def _build_per_industry_report(market: MarketDataset, *strategies: str) -> DataFrame:
    specs = [ScreenSpec(name, top_per_industry=TOP_PER_INDUSTRY) for name in strategies]
    return reports.build_long_report(market.picks(specs))
