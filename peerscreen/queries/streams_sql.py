"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from peerscreen.queries.listings_sql import LISTING_INGEST, TICKER_NORMALIZE
from peerscreen.queries.market_sql import (
    FETCH_DATE_EXPR,
    GOOD_LOOKUPS,
    LOOKUP_METRICS,
    METRIC_COLUMNS_SQL,
    company_metrics_sql,
    latest,
)
from peerscreen.queries.screens_sql import long_report_sql

STREAM_PAYLOAD_INGEST = f"""
SELECT fetch_id, ticker, {FETCH_DATE_EXPR} AS fetch_date,
    CASE WHEN outcome = 'good' THEN 'metrics' ELSE 'quarantine' END AS stored_in, outcome, {METRIC_COLUMNS_SQL}
FROM ({LOOKUP_METRICS})"""

STREAM_LATEST_METRICS = f"SELECT ticker, fetch_id, fetched_at, price, {METRIC_COLUMNS_SQL} FROM ({latest(GOOD_LOOKUPS)})"

STREAM_LIVE_SCREEN = long_report_sql(
    company_metrics_sql(TICKER_NORMALIZE, STREAM_LATEST_METRICS)
)

STREAM_INDUSTRY_DAILY = f"""
WITH readings AS (
    SELECT *, {FETCH_DATE_EXPR} AS fetch_date FROM ({GOOD_LOOKUPS})
    WHERE epoch_us(received_at) - epoch_us(fetched_at) <= 24 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY ticker, fetch_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
), industries AS (
    SELECT ticker, first(industry ORDER BY row_ord) AS industry FROM ({TICKER_NORMALIZE}) GROUP BY ticker
)
SELECT fetch_date, industry, count(*) AS n_tickers, count(pe) AS n_pe, avg(pe) AS avg_pe, sum(market_cap) AS total_cap
FROM readings JOIN industries USING (ticker) GROUP BY ALL"""

STREAM_PE_ALERTS = f"""
WITH accepted AS (
    FROM ({LOOKUP_METRICS}) WHERE pe IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY received_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER earlier, true)
)
SELECT fetch_id, ticker, fetched_at, CASE WHEN pe < 10 THEN 'below' ELSE 'back' END AS direction,
    lag(pe) OVER (PARTITION BY ticker ORDER BY fetched_at) AS previous_pe, pe
FROM accepted QUALIFY (pe < 10) != (previous_pe < 10)"""

STREAM_LISTING_MASTER = f"""
SELECT ticker, first(company_name ORDER BY edition DESC, file_name, line_no) AS company_name,
    first(industry ORDER BY edition DESC, file_name, line_no) AS industry,
    min(edition) AS first_edition, max(edition) AS last_edition, count(DISTINCT edition) AS n_editions,
    last_edition = max(last_edition) OVER () AS still_listed
FROM ({LISTING_INGEST}) WHERE ticker IS NOT NULL GROUP BY ticker"""

STREAM_PROVIDER_HEALTH = """
SELECT to_timestamp(3600 * floor(epoch(received_at) / 3600)) AS hour_start, count(*) AS n_lookups,
    count(*) FILTER (info_json IS NULL) AS n_failed, count(*) FILTER (error_type = 'rate_limited') AS n_throttled,
    count(*) FILTER (received_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM payload_feed) GROUP BY hour_start"""
