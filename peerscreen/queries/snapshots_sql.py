"""The snapshot queries in DuckDB SQL, except those that return sanitised JSON strings."""

from peerscreen.queries.listings_sql import TICKER_NORMALIZE
from peerscreen.queries.market_sql import (
    GOOD_LOOKUPS,
    METRIC_COLUMNS_SQL,
    PAYLOAD_EXPR,
    SNAPSHOT_DEDUP,
    latest,
    with_metrics,
)

SNAPSHOT_SCAN = f"""
SELECT ticker, coalesce(payload, '{{}}') AS info_json, payload IS NOT NULL AS readable,
    coalesce(len(list_distinct(json_keys(payload))), 0) AS n_keys, n_rows
FROM (SELECT ticker, {PAYLOAD_EXPR} AS payload FROM ({SNAPSHOT_DEDUP}))
JOIN (SELECT ticker, count(*) AS n_rows FROM payload_cache GROUP BY ticker) USING (ticker)"""

SNAPSHOT_MISSES = f"""
SELECT ticker, min(row_ord) AS first_row_ord, count(*) AS n_listed
FROM ({TICKER_NORMALIZE}) ANTI JOIN payload_cache USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker"""

REFETCH_QUEUE = f"""
SELECT ticker,
    CASE WHEN row_ord IS NULL THEN 'not_cached' WHEN payload IS NULL THEN 'unreadable' ELSE 'empty' END AS reason,
    fetched_at AS last_asked_at, error_type AS last_error,
    row_number() OVER (ORDER BY error_type IS NOT DISTINCT FROM 'not_found', fetched_at NULLS FIRST, ticker)
        AS queue_pos
FROM (SELECT DISTINCT ticker FROM ({TICKER_NORMALIZE}) WHERE ticker IS NOT NULL)
LEFT JOIN ({with_metrics(SNAPSHOT_DEDUP)}) USING (ticker) LEFT JOIN ({latest("FROM payload_feed")}) USING (ticker)
WHERE coalesce({METRIC_COLUMNS_SQL}) IS NULL"""

LISTING_ENRICH = f"""
SELECT row_ord, ticker, company_name, industry, n_rows IS NOT NULL AS cached, coalesce(info_json, '{{}}') AS info_json
FROM ({TICKER_NORMALIZE}) LEFT JOIN ({SNAPSHOT_SCAN}) USING (ticker)"""

SNAPSHOT_DRIFT = f"""
WITH cached AS (
    FROM ({with_metrics(SNAPSHOT_DEDUP)}) UNPIVOT INCLUDE NULLS (cached_value FOR metric_name IN ({METRIC_COLUMNS_SQL}))
), live AS (
    FROM ({latest(GOOD_LOOKUPS)}) UNPIVOT INCLUDE NULLS (live_value FOR metric_name IN ({METRIC_COLUMNS_SQL}))
)
SELECT ticker, metric_name, cached_value, live_value,
    CASE WHEN cached_value IS NULL THEN 'gained' WHEN live_value IS NULL THEN 'lost'
        WHEN live_value > cached_value THEN 'up' ELSE 'down' END AS change,
    fetched_at
FROM cached JOIN live USING (ticker, metric_name) WHERE cached_value IS DISTINCT FROM live_value"""

_UPSERTED = f"""
WITH listed AS (SELECT ticker FROM ({TICKER_NORMALIZE}) WHERE ticker IS NOT NULL),
answers AS (FROM ({latest(GOOD_LOOKUPS)}) SEMI JOIN listed USING (ticker))
SELECT ticker,
    CASE WHEN ticker NOT IN (FROM listed) THEN 'deleted' WHEN row_ord IS NULL THEN 'inserted'
        WHEN fetch_id IS NULL THEN 'kept' ELSE 'updated' END AS action,
    fetch_id, CASE WHEN ticker IN (FROM listed) THEN coalesce(answer, info_json) END AS info_json
FROM ({SNAPSHOT_DEDUP}) FULL JOIN answers USING (ticker)
LEFT JOIN (SELECT DISTINCT fetch_id, info_json AS answer FROM payload_feed) USING (fetch_id)"""

SNAPSHOT_UPSERT = f"SELECT ticker, action, fetch_id, {METRIC_COLUMNS_SQL} FROM ({with_metrics(_UPSERTED, sanitized=True)})"
