"""DuckDB reference SQL for the industry queries, excluding the approximate and iterative ones."""

from peerscreen.queries.market_sql import METRIC_NAMES, METRICS_BUILD


def summary(metrics_sql: str) -> str:
    agg_exprs = [
        f"avg({m}) AS avg_{m}, median({m}) AS median_{m}, count({m}) AS n_{m}"
        for m in METRIC_NAMES
    ]
    return f"SELECT industry, {', '.join(agg_exprs)} FROM ({metrics_sql}) GROUP BY industry"


INDUSTRY_SUMMARY = summary(METRICS_BUILD)

REPORT_ORDER = f"SELECT *, row_number() OVER (ORDER BY industry NULLS LAST) AS report_pos FROM ({INDUSTRY_SUMMARY})"

INDUSTRY_AVG_PE = f"""
SELECT industry, avg_pe, n_pe, row_number() OVER (ORDER BY avg_pe, industry) AS rank
FROM ({INDUSTRY_SUMMARY}) WHERE industry IS NOT NULL AND n_pe > 0"""

INDUSTRY_AVG_ATTACH = f"""
SELECT row_ord, ticker, industry, {", ".join(f"{m}, avg_{m}" for m in METRIC_NAMES)}
FROM ({METRICS_BUILD}) LEFT JOIN ({INDUSTRY_SUMMARY}) USING (industry)"""

PE_RELATIVE = f"""
SELECT row_ord, ticker, industry, pe, avg(pe) OVER (PARTITION BY industry) AS avg_pe, pe / avg_pe AS pe_relative
FROM ({METRICS_BUILD}) WHERE pe IS NOT NULL AND industry IS NOT NULL"""

INDUSTRY_CONCENTRATION = f"""
WITH sized AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY industry) AS share,
        row_number() OVER (PARTITION BY industry ORDER BY market_cap DESC) AS place
    FROM ({METRICS_BUILD}) WHERE market_cap > 0
)
SELECT industry, count(*) AS n_companies, sum(market_cap) AS total_cap,
    total_cap / (SELECT sum(market_cap) FROM sized) AS market_share,
    sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS hhi,
    sum(market_cap) FILTER (pe IS NOT NULL) / sum(market_cap / pe) AS weighted_pe
FROM sized GROUP BY industry"""
