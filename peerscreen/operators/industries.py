"""Industry-level aggregates and company metrics relative to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
)

from peerscreen.functions.numbers import finite_or_null
from peerscreen.operators.metrics import METRICS
from peerscreen.runtime import (
    materialize,
    materialize_columns,
    materialize_with_aggregate,
)
from peerscreen.scaling.clipping import compute_sigma_clipped_means
from peerscreen.scaling.joins import join_lookup, join_null_safe
from peerscreen.scaling.medians import compute_exact_medians
from peerscreen.scaling.ordering import number_rows, top_k

SUMMARY_SCHEMA = "industry string, " + ", ".join(
    f"avg_{metric} double, median_{metric} double, n_{metric} bigint"
    for metric in METRICS
)


def summary(
    metrics: DataFrame, accuracy: int | None = None, n_companies: int | None = None
) -> DataFrame:
    """Compute the mean, median and count of each available metric by industry, with null as its own group.

    Medians are exact by default. With ``accuracy``, they are approximated in a single pass with a relative
    rank error of at most ``1 / accuracy``. Passing ``n_companies``, if known, can save a pass.
    """
    metric_columns = [metric for metric in METRICS if metric in metrics.columns]
    aggregates = [avg(m).alias(f"avg_{m}") for m in metric_columns] + [
        count(m).alias(f"n_{m}") for m in metric_columns
    ]
    if accuracy is None:
        companies = materialize_columns(metrics, "industry", *metric_columns)
        industry_stats = compute_exact_medians(
            companies,
            ["industry"],
            {f"median_{m}": m for m in metric_columns},
            *aggregates,
            n_rows=n_companies,
        )
    else:
        medians = [
            percentile_approx(m, 0.5, accuracy).alias(f"median_{m}")
            for m in metric_columns
        ]
        industry_stats = metrics.groupBy("industry").agg(*medians, *aggregates)
    return industry_stats.select(
        "industry",
        *[f"{stat}_{m}" for m in metric_columns for stat in ("avg", "median", "n")],
    )


def compute_industry_means(
    metrics: DataFrame, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Compute ``avg_<metric>`` and ``n_<metric>`` for each non-null industry."""
    aggregates = [
        agg
        for m in metric_names
        for agg in (avg(m).alias(f"avg_{m}"), count(m).alias(f"n_{m}"))
    ]
    return (
        metrics.filter(col("industry").isNotNull()).groupBy("industry").agg(*aggregates)
    )


def with_industry_means(metrics: DataFrame) -> DataFrame:
    """Return each company's metrics with its industry's ``avg_<metric>``, which is null for a null industry."""
    companies = materialize(metrics.select("row_ord", "ticker", "industry", *METRICS))
    metric_columns = [
        column for metric in METRICS for column in (metric, f"avg_{metric}")
    ]
    return join_lookup(
        companies, compute_industry_means(companies), ["industry"], "left"
    ).select("row_ord", "ticker", "industry", *metric_columns)


def rank_industries_by_pe(metrics: DataFrame) -> DataFrame:
    """Rank industries by mean P/E, excluding those with no P/E values."""
    return number_rows(
        compute_industry_means(metrics.dropna(subset="pe"), ["pe"]),
        [],
        ["avg_pe", "industry"],
    )


def compute_relative_pe(metrics: DataFrame) -> DataFrame:
    """Add the industry mean P/E and each company's ratio to it, dropping rows without a P/E or industry."""
    companies = materialize(metrics.dropna(subset=["pe", "industry"]))
    return (
        join_lookup(
            companies,
            compute_industry_means(companies, ["pe"]).drop("n_pe"),
            ["industry"],
        )
        .withColumn("pe_relative", finite_or_null(try_divide("pe", "avg_pe")))
        .filter(col("pe_relative").isNotNull())
    )


def pe_to_median(metrics: DataFrame) -> DataFrame:
    """Compute P/E relative to the outlier-resistant industry median, dropping rows without a P/E or industry."""
    companies = materialize_columns(metrics, "row_ord", "industry", "pe").dropna(
        subset=["industry", "pe"]
    )
    medians = compute_exact_medians(companies, ["industry"], {"median_pe": "pe"})
    return join_lookup(companies, medians, ["industry"]).withColumn(
        "pe_to_median", try_divide("pe", "median_pe")
    )


def compute_sigma_clipped_pe(metrics: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each industry's mean P/E before and after sigma clipping, iterating until no outliers remain."""
    pe_values = metrics.select("industry", "pe").dropna()
    return compute_sigma_clipped_means(pe_values, "industry", "pe", n_sigma).toDF(
        "industry",
        "n_pe",
        "avg_pe",
        "n_kept",
        "clipped_avg_pe",
        "max_kept_pe",
        "n_rounds",
    )


def compute_concentration(metrics: DataFrame) -> DataFrame:
    """Compute each industry's size, concentration (top-five share and HHI) and cap-weighted P/E."""
    market_cap = col("market_cap")
    companies, total_market_cap = materialize_with_aggregate(
        metrics.filter(market_cap > 0).select(
            "row_ord", "industry", "market_cap", "pe"
        ),
        F.sum(market_cap),
    )
    totals = companies.groupBy("industry").agg(F.sum(market_cap).alias("total_cap"))
    shares = join_lookup(companies, totals, ["industry"]).withColumn(
        "share", market_cap / col("total_cap")
    )
    industry_stats = shares.groupBy("industry").agg(
        count("*").alias("n_companies"),
        F.max("total_cap").alias("total_cap"),
        F.sum(col("share") ** 2).alias("hhi"),
        try_divide(
            F.sum(when(col("pe") > 0, market_cap)), F.sum(market_cap / col("pe"))
        ).alias("weighted_pe"),
    )
    top_five = (
        _get_top_k_by_market_cap(shares, 5)
        .groupBy("industry")
        .agg(F.sum("share").alias("top_five_share"))
    )
    return join_null_safe(industry_stats, top_five, ["industry"], "inner").select(
        "industry",
        "n_companies",
        "total_cap",
        (col("total_cap") / lit(total_market_cap)).alias("market_share"),
        "top_five_share",
        "hhi",
        "weighted_pe",
    )


def compute_capped_weights(metrics: DataFrame, limit_divisor: int = 10) -> DataFrame:
    """Compute market cap weights within each industry, limited to ``1 / limit_divisor`` where feasible.

    Repeatedly redistributing excess weight converges to ``min(limit, scale * market_cap)``. With the ``j``
    largest companies at the limit, the scale is ``(1 - j / limit_divisor) / (sum of the other market caps)``,
    and the correct ``j`` maximizes it. The ``limit_divisor`` largest market caps and the sum of the
    rest therefore determine the weights without iteration.
    """
    market_cap = col("market_cap")
    top_caps = col("top")
    columns = ["row_ord", "ticker", "industry", "market_cap"]
    companies = materialize(
        metrics.filter((market_cap > 0) & col("industry").isNotNull()).select(*columns)
    )
    sorted_caps = sort_array(collect_list(market_cap), asc=False).alias("top")
    with_top_caps = join_lookup(
        companies,
        _get_top_k_by_market_cap(companies, limit_divisor)
        .groupBy("industry")
        .agg(sorted_caps),
        ["industry"],
    )

    # Sum the remainder directly: subtracting the top caps from the total loses precision if one is extremely large.
    min_top_cap = element_at(top_caps, -1)
    tied_cap_sum = (count_if(market_cap >= min_top_cap) - limit_divisor) * F.max(
        min_top_cap
    )
    remaining_cap_sum = (
        F.sum(when(market_cap < min_top_cap, market_cap).otherwise(0.0)) + tied_cap_sum
    )
    industry_stats = with_top_caps.groupBy("industry", "top").agg(
        count("*").alias("n"), remaining_cap_sum.alias("rest")
    )

    def compute_scale(j: Column) -> Column:
        return try_divide(
            1 - j / limit_divisor,
            aggregate(
                F.slice(top_caps, j + 1, limit_divisor), "rest", lambda acc, x: acc + x
            ),
        )

    scale = array_max(
        transform(sequence(lit(0), lit(limit_divisor - 1)), compute_scale)
    )
    with_scale = join_lookup(
        companies,
        industry_stats.select("industry", "n", scale.alias("scale")),
        ["industry"],
    )
    capped_weight = least(lit(1 / limit_divisor), col("scale") * market_cap)
    weight = when(col("n") <= limit_divisor, 1 / col("n")).otherwise(capped_weight)
    return with_scale.select(*columns, weight.alias("weight"))


def _get_top_k_by_market_cap(companies: DataFrame, k: int) -> DataFrame:
    with_sort_key = companies.withColumn("smallness", -col("market_cap"))
    return top_k(with_sort_key, ["industry"], ["smallness", "row_ord"], k)
