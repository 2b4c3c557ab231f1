"""Multi-metric screens and peer group comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    size,
    try_divide,
    when,
)

from peerscreen.operators.screens import rank_all
from peerscreen.operators.strategies import BUILT_IN, OVERALL, Strategies
from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.medians import compute_exact_medians
from peerscreen.scaling.neighbours import find_nearest_neighbours_1d
from peerscreen.scaling.ordering import first_row_per_group, number_rows, top_k
from peerscreen.scaling.skyline import compute_skyline

_COMPANY_COLUMNS = ("row_ord", "ticker", "industry")


def compute_composite_rank(
    metrics: DataFrame, registry: Strategies = BUILT_IN
) -> DataFrame:
    """Rank companies by the sum of their market-wide ranks across all strategies, overall and by industry.

    A company that is ineligible for a strategy is assigned that strategy's last rank plus one.
    """
    ranks = rank_all(metrics, OVERALL, registry)
    worst_rank_sum = ranks.count() + len(registry)
    rank_improvement = F.sum(col("n_eligible") + 1 - col("rank"))
    scored = ranks.groupBy(*_COMPANY_COLUMNS).agg(
        count("*").alias("n_strategies"),
        (worst_rank_sum - rank_improvement).alias("points"),
    )
    ranked = number_rows(scored, [], ["points", "row_ord"], "overall_rank")
    ranked = number_rows(ranked, ["industry"], ["overall_rank"], "industry_rank")
    return ranked.withColumn(
        "industry_rank", when(col("industry").isNotNull(), col("industry_rank"))
    )


def value_and_income(metrics: DataFrame) -> DataFrame:
    """Select profitable companies of at least median market cap with P/E below and yield above the industry median."""
    companies = materialize(
        metrics.select(*_COMPANY_COLUMNS, "pe", "dividend_yield", "eps", "market_cap")
    )
    median_cap = compute_exact_medians(
        companies, [], {"median_cap": "market_cap"}
    ).scalar()
    medians = compute_exact_medians(
        companies.filter(col("industry").isNotNull()),
        ["industry"],
        {"median_pe": "pe", "median_dividend_yield": "dividend_yield"},
    )
    return (
        join_lookup(companies, medians, ["industry"])
        .filter(
            "pe < median_pe AND dividend_yield > greatest(median_dividend_yield, 0) AND eps > 0"
        )
        .filter(col("market_cap") >= median_cap)
        .select(
            *_COMPANY_COLUMNS,
            "pe",
            "median_pe",
            "dividend_yield",
            "median_dividend_yield",
            "eps",
            "market_cap",
        )
    )


def find_lowest_pe_by_size_band(
    metrics: DataFrame, n_bands: int = 10, top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` lowest-P/E companies per industry and size band (market-wide market cap quantile)."""
    companies = metrics.filter(col("market_cap").isNotNull())
    companies = materialize(
        companies.select(
            *_COMPANY_COLUMNS, "pe", (-col("market_cap")).alias("smallness")
        )
    )
    peers = (
        number_rows(companies, [], ["smallness", "row_ord"], "place", "n")
        .withColumn("size_band", expr(f"1 + ({n_bands} * (place - 1)) DIV n"))
        .dropna(subset=["industry", "pe"])
    )
    group_keys = ["industry", "size_band"]
    peer_stats = peers.groupBy(*group_keys).agg(
        avg("pe").alias("peer_avg_pe"), count("*").alias("n_peers")
    )
    picks = top_k(peers, group_keys, ["pe", "row_ord"], top_n).join(
        peer_stats, group_keys
    )
    pe_relative = (col("pe") / col("peer_avg_pe")).alias("pe_relative")
    return picks.select(
        *_COMPANY_COLUMNS,
        "size_band",
        "rank",
        "pe",
        "peer_avg_pe",
        "n_peers",
        pe_relative,
    )


def find_pareto_frontier(metrics: DataFrame) -> DataFrame:
    """Return the dividend payers that are Pareto-optimal within their industry on P/E, yield and market cap."""
    columns = [*_COMPANY_COLUMNS, "pe", "dividend_yield", "market_cap"]
    dividend_payers = (
        metrics.select(*columns)
        .dropna(subset=["industry", "pe", "market_cap"])
        .filter("dividend_yield > 0")
    )
    costs = {"low_yield": -col("dividend_yield"), "smallness": -col("market_cap")}
    log_pe = log("pe")
    log_yield = log("dividend_yield")
    scaled_cap = asinh("market_cap") / 3
    base_score = log_pe - log_yield - scaled_cap
    scores = [
        base_score,
        base_score + 2 * log_pe,
        base_score - 2 * log_yield,
        base_score - 2 * scaled_cap,
    ]
    return compute_skyline(
        dividend_payers.withColumns(costs), "industry", ("pe", *costs), scores
    ).select(*columns)


def compare_pe_to_size_peers(metrics: DataFrame, n_peers: int = 5) -> DataFrame:
    """Compare each ticker's P/E to the mean P/E of its nearest industry peers by market cap."""
    complete_rows = metrics.select(*_COMPANY_COLUMNS, "pe", "market_cap").dropna(
        subset=["industry", "pe", "market_cap"]
    )
    companies = first_row_per_group(complete_rows, ["ticker"], ["row_ord"])
    with_neighbours = find_nearest_neighbours_1d(
        companies, "industry", "market_cap", ["ticker", "pe"], n_peers
    )
    peer_pe_sum = aggregate("neighbours.pe", lit(0.0), lambda acc, x: acc + x)
    return with_neighbours.select(
        "ticker",
        "industry",
        "pe",
        col("neighbours.ticker").alias("peers"),
        try_divide(peer_pe_sum, size("neighbours")).alias("peer_avg_pe"),
    ).withColumn("pe_relative", col("pe") / col("peer_avg_pe"))
