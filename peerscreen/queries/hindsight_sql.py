"""DuckDB reference SQL for the point-in-time queries."""

from peerscreen.queries.listings_sql import LISTING_INGEST
from peerscreen.queries.market_sql import GOOD_LOOKUPS, METRIC_COLUMNS_SQL
from peerscreen.queries.screens_sql import (
    LONG_REPORT_COLUMNS_SQL,
    STRATEGY_NAMES,
    picks,
)

_AS_OF_CTES = f"""
WITH listed AS MATERIALIZED ({LISTING_INGEST}), lookups AS MATERIALIZED ({GOOD_LOOKUPS}), editions AS (
    SELECT edition, lag(edition) OVER in_order AS previous, epoch_us((edition + 1)::TIMESTAMP) AS cut_off,
        lead(cut_off) OVER in_order AS next_cut_off
    FROM (SELECT DISTINCT edition FROM listed) WINDOW in_order AS (ORDER BY edition)
), known AS (
    SELECT edition, lookups.*
    FROM editions JOIN lookups ON epoch_us(fetched_at) < cut_off AND epoch_us(received_at) < cut_off
    QUALIFY row_number() OVER (PARTITION BY edition, ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
), as_of AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_ord
    FROM listed LEFT JOIN known USING (edition, ticker)
), picks AS ({picks("FROM as_of", within="edition")}),
picked AS (SELECT DISTINCT edition, strategy, mode, ticker FROM picks)"""

METRICS_AS_OF = f"""{_AS_OF_CTES}
SELECT edition, file_name, line_no, ticker, industry, fetch_id, price, {METRIC_COLUMNS_SQL} FROM as_of"""

SCREEN_BACKFILL = f"{_AS_OF_CTES} SELECT edition, {LONG_REPORT_COLUMNS_SQL} FROM picks"

SCREEN_TURNOVER = f"""{_AS_OF_CTES}, sets AS (
    SELECT edition, previous, strategy, mode, list_distinct(list(ticker)) AS tickers
    FROM (FROM editions, unnest({STRATEGY_NAMES}) s(strategy), unnest(['overall', 'per_industry']) m(mode))
    LEFT JOIN picked USING (edition, strategy, mode) GROUP BY ALL
), sizes AS (
    SELECT n.edition, n.strategy, n.mode, len(n.tickers) AS n_new, len(o.tickers) AS n_old,
        len(list_intersect(n.tickers, o.tickers)) AS n_stayed
    FROM sets n JOIN sets o ON o.edition = n.previous AND o.strategy = n.strategy AND o.mode = n.mode
)
SELECT edition, strategy, mode, n_new - n_stayed AS n_entered, n_old - n_stayed AS n_left, n_stayed,
    n_left / nullif(n_old, 0) AS turnover
FROM sizes"""

SCREEN_BACKTEST = f"""{_AS_OF_CTES}, ends AS (
    SELECT edition, ticker, last(price ORDER BY fetched_at, fetch_id) AS end_price
    FROM editions JOIN lookups ON epoch_us(fetched_at) >= cut_off
        AND epoch_us(fetched_at) < next_cut_off AND epoch_us(received_at) < next_cut_off
    WHERE price IS NOT NULL GROUP BY ALL
), growths AS (
    SELECT DISTINCT edition, ticker, end_price / price AS growth FROM as_of JOIN ends USING (edition, ticker)
), market AS (SELECT edition, avg(growth) AS market_growth FROM growths GROUP BY edition)
SELECT edition, strategy, mode, count(*) AS n_picked, count(growth) AS n_priced, avg(growth) AS pick_growth,
    market_growth
FROM picked JOIN editions USING (edition) LEFT JOIN growths USING (edition, ticker) LEFT JOIN market USING (edition)
WHERE next_cut_off IS NOT NULL GROUP BY ALL"""

INDUSTRY_TREND = f"""{_AS_OF_CTES}, figures AS (
    SELECT edition, industry, count(*) AS n_companies, count(pe) AS n_pe, avg(pe) AS avg_pe,
        median(pe) AS median_pe, sum(market_cap) AS total_cap
    FROM as_of GROUP BY ALL
)
SELECT n.*, n.median_pe / o.median_pe AS median_ratio FROM figures n JOIN editions USING (edition)
LEFT JOIN figures o ON o.edition = previous AND o.industry IS NOT DISTINCT FROM n.industry"""
