"""DuckDB SQL for the payload queries, excluding approximate queries and those that return JSON strings."""

from peerscreen.queries.listings_sql import TICKER_NORMALIZE
from peerscreen.queries.market_sql import (
    GOOD_LOOKUPS,
    LOOKUP_METRICS,
    METRIC_COLUMNS_SQL,
    METRIC_NAMES,
    METRICS_BUILD,
    PAYLOAD_EXPR,
    SNAPSHOT_DEDUP,
    finite_or_null,
    number,
    positive_or_null,
    with_metrics,
)

METRIC_COERCE = " UNION ALL ".join(
    f"""SELECT row_ord, '{key}' AS payload_key, {finite_or_null(number(key))} AS metric_value
    FROM (SELECT row_ord, {PAYLOAD_EXPR} AS payload FROM payload_cache) WHERE json_type(payload, '{key}') != 'NULL'"""
    for key in (
        "trailingPE",
        "forwardPE",
        "marketCap",
        "trailingEps",
        "forwardEps",
        "priceToBook",
        "dividendYield",
    )
)

METRIC_FALLBACK = f"""
SELECT row_ord, ticker,
    CASE WHEN trailing_pe IS NOT NULL THEN 'trailingPE' WHEN forward_pe IS NOT NULL THEN 'forwardPE' END AS pe_key,
    CASE WHEN trailing_eps IS NOT NULL THEN 'trailingEps' WHEN forward_eps IS NOT NULL THEN 'forwardEps' END AS eps_key,
    pe, eps
FROM ({with_metrics("FROM payload_cache")})"""

METRICS_CLEAN = f"""
SELECT row_ord, ticker, {positive_or_null("raw[1]")} AS pe, {finite_or_null("raw[2]")} AS market_cap, {finite_or_null("raw[3]")} AS eps,
    {finite_or_null("raw[4]")} AS price_to_book, {finite_or_null("raw[5]")} AS dividend_yield,
    list_count(raw) - list_count([{METRIC_COLUMNS_SQL}]) AS n_cleaned
FROM (
    SELECT *, [coalesce(info.trailingPE, info.forwardPE), info.marketCap, coalesce(info.trailingEps, info.forwardEps),
        info.priceToBook, info.dividendYield]::DOUBLE[] AS raw
    FROM legacy_cache
)"""

_FALLBACK_CONDITIONS = {"pe": "trailing_pe IS NULL", "eps": "trailing_eps IS NULL"}
_COVERAGE_REASONS = " UNION ALL ".join(f"""SELECT industry, '{metric}' AS metric_name,
        CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN NOT cached THEN 'not_cached'
            WHEN payload IS NULL THEN 'unreadable' WHEN raw_{metric} IS NULL THEN 'absent'
            WHEN NOT isfinite(raw_{metric}) THEN 'not_numeric' WHEN {metric} IS NULL THEN 'not_positive'
            WHEN {_FALLBACK_CONDITIONS.get(metric, "false")} THEN 'fallback' ELSE 'primary' END AS reason
    FROM companies""" for metric in METRIC_NAMES)

METRIC_COVERAGE = f"""
WITH companies AS (
    SELECT c.ticker, industry, p.row_ord IS NOT NULL AS cached, p.* EXCLUDE (ticker)
    FROM ({TICKER_NORMALIZE}) c LEFT JOIN ({with_metrics(SNAPSHOT_DEDUP)}) p ON p.ticker = c.ticker
)
SELECT industry, metric_name, reason, count(*) AS n_companies,
    count(*) / (SELECT count(*) FROM listings l WHERE l.industry IS NOT DISTINCT FROM r.industry) AS share
FROM ({_COVERAGE_REASONS}) r GROUP BY industry, metric_name, reason"""

METRIC_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(metric_value) OVER (PARTITION BY industry, metric_name) AS industry_median
    FROM ({METRICS_BUILD}) UNPIVOT (metric_value FOR metric_name IN ({METRIC_COLUMNS_SQL})) WHERE industry IS NOT NULL
)
SELECT row_ord, metric_name, ticker, industry, metric_value, industry_median,
    median(abs(metric_value - industry_median)) OVER (PARTITION BY industry, metric_name) AS mad,
    (metric_value - industry_median) / mad AS score
FROM centred QUALIFY mad > 0 AND abs(score) > 8"""

PAYLOAD_KEY_PROFILE = f"""
SELECT key AS payload_key,
    CASE WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(*) AS n_lookups, count(DISTINCT ticker) AS n_tickers,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT DISTINCT fetch_id, ticker, fetched_at, {PAYLOAD_EXPR} AS payload FROM payload_feed), json_each(payload)
GROUP BY ALL"""

LOOKUP_FAILURE_STREAKS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'good') OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS n_good
    FROM ({LOOKUP_METRICS})
)
SELECT first(s.fetch_id ORDER BY s.fetched_at, s.fetch_id) AS first_fetch_id, s.ticker,
    min(s.fetched_at) AS started_at, max(s.fetched_at) AS ended_at, count(*) AS n_lookups,
    count(*) FILTER (s.outcome = 'failed') AS n_failed, min(g.fetched_at) AS recovered_at
FROM numbered s
LEFT JOIN (FROM numbered WHERE outcome = 'good') g ON g.ticker = s.ticker AND g.n_good = s.n_good + 1
WHERE s.outcome != 'good' GROUP BY s.ticker, s.n_good HAVING count(*) >= 3"""

METRICS_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS place,
        place - row_number() OVER (PARTITION BY ticker, {METRIC_COLUMNS_SQL} ORDER BY fetched_at, fetch_id) AS island
    FROM ({GOOD_LOOKUPS})
)
SELECT arg_min(fetch_id, place) AS fetch_id, ticker, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY min(place)) AS valid_to,
    {METRIC_COLUMNS_SQL}, count(*) AS n_lookups
FROM islands GROUP BY ticker, island, {METRIC_COLUMNS_SQL}"""

PE_TRAILING_RANGE = f"""
SELECT fetch_id, ticker, fetched_at, pe, count(*) OVER past AS n_readings, min(pe) OVER past AS low_pe,
    max(pe) OVER past AS high_pe, avg(pe) OVER past AS avg_pe, pe / avg_pe AS pe_to_avg
FROM ({LOOKUP_METRICS}) WHERE pe IS NOT NULL
WINDOW past AS (PARTITION BY ticker ORDER BY epoch_us(fetched_at) RANGE 720 * 3600000000 PRECEDING)"""
