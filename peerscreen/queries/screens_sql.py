"""The screen queries in DuckDB SQL."""

from peerscreen.queries.industries_sql import INDUSTRY_SUMMARY
from peerscreen.queries.listings_sql import TICKER_NORMALIZE
from peerscreen.queries.market_sql import (
    METRICS_BUILD,
    SNAPSHOT_DEDUP,
    company_metrics_sql,
    with_metrics,
)

LONG_REPORT_COLUMNS_SQL = "ticker, industry, strategy, mode, rank, metric_name, metric_value, industry_avg, company_name, asx_code"

# Strategy -> (metric name, source column, sort direction), in report order.
_STRATEGIES = {
    "low_pe_relative_industry": ("pe_relative", "pe", 1),
    "low_pe_absolute": ("pe", "pe", 1),
    "high_market_cap": ("market_cap", "market_cap", -1),
    "high_eps": ("eps", "eps", -1),
    "high_dividend_yield": ("dividend_yield", "dividend_yield", -1),
}
STRATEGY_NAMES = list(_STRATEGIES)
_SCREEN_NAMES = sorted(
    f"{strategy}_{mode}"
    for strategy in _STRATEGIES
    for mode in ("overall", "per_industry")
)
_MODES = "(VALUES ('overall'), ('per_industry')) modes(mode)"


def _scores_sql(metrics_sql: str, within: str = "NULL") -> str:
    strategies_sql = " UNION ALL ".join(
        f"""SELECT *, '{strategy}' AS strategy, {strategy_no} AS strategy_no, '{metric_name}' AS metric_name, {sign} AS sign,
            {column} AS base, avg({column}) OVER (PARTITION BY {within}, industry) AS mean FROM companies"""
        for strategy_no, (strategy, (metric_name, column, sign)) in enumerate(
            _STRATEGIES.items()
        )
    )
    return f"""
    WITH companies AS MATERIALIZED ({metrics_sql})
    SELECT *, CASE WHEN metric_name = 'pe_relative' THEN base / mean ELSE base END AS metric_value,
        CASE WHEN mode = 'per_industry' THEN mean END AS industry_avg,
        CASE WHEN mode = 'per_industry' THEN industry END AS scope,
        CASE WHEN base IS NULL THEN 'no_metric'
            WHEN metric_name = 'dividend_yield' AND base <= 0 THEN 'not_positive'
            WHEN industry IS NULL AND (mode = 'per_industry' OR metric_name = 'pe_relative') THEN 'no_industry'
            ELSE 'eligible' END AS verdict
    FROM ({strategies_sql}), {_MODES}"""


def ranks_sql(metrics_sql: str, within: str = "NULL") -> str:
    """Build the SQL that ranks eligible companies for each strategy and mode."""
    return f"""
    SELECT *, row_number() OVER (rivals ORDER BY sign * metric_value, row_ord) AS rank,
        count(*) OVER rivals AS n_eligible
    FROM ({_scores_sql(metrics_sql, within)}) WHERE verdict = 'eligible'
    WINDOW rivals AS (PARTITION BY {within}, strategy, mode, scope)"""


def picks(metrics_sql: str, within: str = "NULL") -> str:
    return f"""
    SELECT *, strategy || '_' || mode AS screen,
        row_number() OVER (ORDER BY strategy_no, mode, scope, rank) AS report_pos
    FROM ({ranks_sql(metrics_sql, within)}) WHERE rank <= CASE WHEN mode = 'overall' THEN 50 ELSE 2 END"""


def long_report_sql(metrics_sql: str) -> str:
    return f"SELECT {LONG_REPORT_COLUMNS_SQL} FROM ({picks(metrics_sql)})"


def wide_report_sql(metrics_sql: str) -> str:
    return f"""
    SELECT ticker, arg_min(industry, report_pos) AS industry,
        {", ".join(f"min(rank) FILTER (screen = '{screen}') AS {screen}_rank" for screen in _SCREEN_NAMES)},
        {", ".join(f"arg_min(metric_value, report_pos) FILTER (screen = '{screen}') AS {screen}_value" for screen in _SCREEN_NAMES)},
        string_agg(DISTINCT screen, ', ' ORDER BY screen) AS selected_in
    FROM ({picks(metrics_sql)}) GROUP BY ticker"""


SELECTION_UNION = (
    f"SELECT strategy, mode, rank, row_ord, ticker FROM ({picks(METRICS_BUILD)})"
)

SELECTION_LONG = long_report_sql(METRICS_BUILD)

TOP_N_OVERALL = f"{SELECTION_LONG} WHERE mode = 'overall'"
LOW_PE_ABSOLUTE_OVERALL = f"{TOP_N_OVERALL} AND strategy = 'low_pe_absolute'"
LOW_PE_RELATIVE_INDUSTRY_OVERALL = (
    f"{TOP_N_OVERALL} AND strategy = 'low_pe_relative_industry'"
)
HIGH_MARKET_CAP_OVERALL = f"{TOP_N_OVERALL} AND strategy = 'high_market_cap'"
HIGH_EPS_OVERALL = f"{TOP_N_OVERALL} AND strategy = 'high_eps'"
HIGH_DIVIDEND_YIELD_OVERALL = f"{TOP_N_OVERALL} AND strategy = 'high_dividend_yield'"

TOP_M_PER_INDUSTRY = f"{SELECTION_LONG} WHERE mode = 'per_industry'"
LOW_PE_ABSOLUTE_PER_INDUSTRY = f"{TOP_M_PER_INDUSTRY} AND strategy = 'low_pe_absolute'"
LOW_PE_RELATIVE_INDUSTRY_PER_INDUSTRY = (
    f"{TOP_M_PER_INDUSTRY} AND strategy = 'low_pe_relative_industry'"
)
HIGH_MARKET_CAP_PER_INDUSTRY = f"{TOP_M_PER_INDUSTRY} AND strategy = 'high_market_cap'"
HIGH_EPS_PER_INDUSTRY = f"{TOP_M_PER_INDUSTRY} AND strategy = 'high_eps'"
HIGH_DIVIDEND_YIELD_PER_INDUSTRY = (
    f"{TOP_M_PER_INDUSTRY} AND strategy = 'high_dividend_yield'"
)

SCREEN_SUITE = (
    f"SELECT {LONG_REPORT_COLUMNS_SQL}, report_pos FROM ({picks(METRICS_BUILD)})"
)

SELECTED_TICKERS = f"SELECT DISTINCT ticker FROM ({SELECTION_LONG})"

SELECTION_WIDE = wide_report_sql(METRICS_BUILD)

SELECTED_IN = f"SELECT ticker, selected_in FROM ({SELECTION_WIDE})"

TICKER_INDUSTRY = f"SELECT ticker, industry FROM ({SELECTION_WIDE})"

SCREEN_OVERLAP = f"""
WITH sets AS (
    SELECT screen, list_distinct(list(ticker)) AS tickers
    FROM unnest({_SCREEN_NAMES}) screens(screen) LEFT JOIN ({picks(METRICS_BUILD)}) USING (screen) GROUP BY screen
)
SELECT a.screen AS screen_a, b.screen AS screen_b, len(a.tickers) AS n_a, len(b.tickers) AS n_b,
    len(list_intersect(a.tickers, b.tickers)) AS n_both, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM sets a JOIN sets b ON a.screen < b.screen"""

SCREEN_ELIGIBLE = f"""
SELECT strategy, mode, verdict, count(*) AS n_companies, count(DISTINCT ticker) AS n_tickers
FROM ({_scores_sql(METRICS_BUILD)}) GROUP BY ALL"""

RANK_OVERALL = f"""
SELECT strategy, row_ord, ticker, industry, metric_value, rank, n_eligible
FROM ({ranks_sql(METRICS_BUILD)}) WHERE mode = 'overall'"""

RANK_PER_INDUSTRY = f"""
SELECT strategy, row_ord, ticker, industry, metric_value, industry_avg, rank, n_eligible
FROM ({ranks_sql(METRICS_BUILD)}) WHERE mode = 'per_industry'"""

_RERUN = picks(
    company_metrics_sql(TICKER_NORMALIZE, with_metrics(SNAPSHOT_DEDUP, sanitized=True))
)

RERUN_PICK_CHANGES = f"""
SELECT strategy, mode, row_ord, coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.industry, b.industry) AS industry,
    a.rank AS first_rank, b.rank AS rerun_rank,
    CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'dropped' ELSE 'moved' END AS change
FROM ({picks(METRICS_BUILD)}) a FULL JOIN ({_RERUN}) b USING (strategy, mode, row_ord)
WHERE a.rank IS DISTINCT FROM b.rank"""

COMPOSITE_RANK = f"""
WITH ranks AS MATERIALIZED ({RANK_OVERALL}), sizes AS (
    SELECT strategy, count(rank) AS n
    FROM unnest({STRATEGY_NAMES}) strategies(strategy) LEFT JOIN ranks USING (strategy) GROUP BY strategy
), scored AS (
    SELECT row_ord, c.ticker, c.industry, count(rank) AS n_strategies, sum(coalesce(rank, n + 1))::BIGINT AS points
    FROM (SELECT DISTINCT row_ord, ticker, industry, sizes.* FROM ranks, sizes) c
    LEFT JOIN ranks USING (row_ord, strategy) GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY points, row_ord) AS overall_rank,
    CASE WHEN industry IS NOT NULL THEN row_number() OVER (PARTITION BY industry ORDER BY points, row_ord) END
        AS industry_rank
FROM scored"""

VALUE_INCOME_SCREEN = f"""
WITH companies AS ({METRICS_BUILD})
SELECT row_ord, ticker, industry, pe, median_pe, dividend_yield, median_dividend_yield, eps, market_cap
FROM companies JOIN ({INDUSTRY_SUMMARY}) USING (industry)
WHERE pe < median_pe AND dividend_yield > 0 AND dividend_yield > median_dividend_yield AND eps > 0
    AND market_cap >= (SELECT median(market_cap) FROM companies)"""

SIZE_BAND_SCREEN = f"""
WITH banded AS (
    SELECT *, 1 + (10 * (row_number() OVER (ORDER BY market_cap DESC, row_ord) - 1)) // count(*) OVER () AS size_band
    FROM ({METRICS_BUILD}) WHERE market_cap IS NOT NULL
)
SELECT row_ord, ticker, industry, size_band, row_number() OVER (peers ORDER BY pe, row_ord) AS rank, pe,
    avg(pe) OVER peers AS peer_avg_pe, count(*) OVER peers AS n_peers, pe / peer_avg_pe AS pe_relative
FROM banded WHERE industry IS NOT NULL AND pe IS NOT NULL
WINDOW peers AS (PARTITION BY industry, size_band) QUALIFY rank <= 2"""

PARETO_SCREEN = f"""
WITH payers AS MATERIALIZED (
    SELECT row_ord, ticker, industry, pe, dividend_yield, market_cap FROM ({METRICS_BUILD})
    WHERE industry IS NOT NULL AND pe IS NOT NULL AND market_cap IS NOT NULL AND dividend_yield > 0
)
SELECT * FROM payers a WHERE NOT EXISTS (
    FROM payers b WHERE b.industry = a.industry
        AND b.pe <= a.pe AND b.dividend_yield >= a.dividend_yield AND b.market_cap >= a.market_cap
        AND (b.pe < a.pe OR b.dividend_yield > a.dividend_yield OR b.market_cap > a.market_cap)
)"""

NEAREST_PEERS = f"""
WITH companies AS MATERIALIZED (
    FROM ({METRICS_BUILD}) WHERE industry IS NOT NULL AND pe IS NOT NULL AND market_cap IS NOT NULL
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY ticker)
), nearest AS (
    SELECT a.ticker, b.ticker AS peer, b.pe AS peer_pe,
        row_number() OVER (PARTITION BY a.ticker ORDER BY abs(a.market_cap - b.market_cap), b.row_ord) AS place
    FROM companies a JOIN companies b ON b.industry = a.industry AND b.ticker != a.ticker QUALIFY place <= 5
)
SELECT ticker, industry, pe, coalesce(list(peer ORDER BY place) FILTER (peer IS NOT NULL), []) AS peers,
    avg(peer_pe) AS peer_avg_pe, pe / peer_avg_pe AS pe_relative
FROM companies LEFT JOIN nearest USING (ticker) GROUP BY ticker, industry, pe"""
