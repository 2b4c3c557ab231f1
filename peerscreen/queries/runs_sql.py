"""DuckDB SQL that reproduces the output of the run and export queries."""

from peerscreen.queries.industries_sql import INDUSTRY_SUMMARY, summary
from peerscreen.queries.listings_sql import (
    LISTING_CONFORM,
    LISTING_HEAD,
    TICKER_NORMALIZE,
)
from peerscreen.queries.market_sql import (
    METRICS_BUILD,
    PAYLOAD_EXPR,
    SNAPSHOT_DEDUP,
    company_metrics_sql,
    latest,
    with_metrics,
)
from peerscreen.queries.screens_sql import (
    LONG_REPORT_COLUMNS_SQL,
    SCREEN_SUITE,
    SELECTED_TICKERS,
    SELECTION_LONG,
    SELECTION_WIDE,
    STRATEGY_NAMES,
    long_report_sql,
    ranks_sql,
    wide_report_sql,
)

_LABEL_COLUMNS = ("industry", "company_name", "asx_code")
_LATEST_FETCHED_PAYLOADS = latest("FROM payload_feed")
_CACHED_AND_FETCHED_PAYLOADS = f"""SELECT ticker, info_json FROM ({SNAPSHOT_DEDUP})
UNION ALL SELECT ticker, info_json FROM ({_LATEST_FETCHED_PAYLOADS}) ANTI JOIN payload_cache USING (ticker)"""


def _csv_round_trip_sql(report_sql: str, *string_columns: str) -> str:
    """Build SQL that simulates a CSV round trip, which converts empty strings to null."""
    nullif_exprs = ", ".join(
        f"nullif({column}, '') AS {column}" for column in string_columns
    )
    return f"SELECT * REPLACE ({nullif_exprs}) FROM ({report_sql})"


SCREEN_RUN_FRESH = _csv_round_trip_sql(
    long_report_sql(
        company_metrics_sql(LISTING_CONFORM, with_metrics(_LATEST_FETCHED_PAYLOADS))
    ),
    *_LABEL_COLUMNS,
)

SCREEN_RUN_LIMITED = long_report_sql(
    company_metrics_sql(LISTING_HEAD, with_metrics(_LATEST_FETCHED_PAYLOADS))
)

SCREEN_RUN_CACHED = _csv_round_trip_sql(
    wide_report_sql(
        company_metrics_sql(
            TICKER_NORMALIZE, with_metrics(_CACHED_AND_FETCHED_PAYLOADS)
        )
    ),
    "industry",
)

SCREEN_RUN_RESTART = _csv_round_trip_sql(
    summary(
        company_metrics_sql(
            TICKER_NORMALIZE, with_metrics(_CACHED_AND_FETCHED_PAYLOADS, sanitized=True)
        )
    ),
    "industry",
)

_IS_UNKNOWN_STRATEGY = f"NOT list_contains({STRATEGY_NAMES}, coalesce(strategy, ''))"

SCREEN_RUN_PROFILES = f"""
SELECT profile_id, spec_id, row_ord, {LONG_REPORT_COLUMNS_SQL} FROM screen_specs JOIN ({ranks_sql(METRICS_BUILD)}) USING (strategy)
WHERE rank <= CASE WHEN mode = 'overall' THEN top_overall ELSE top_per_industry END
    AND profile_id NOT IN (SELECT profile_id FROM screen_specs WHERE {_IS_UNKNOWN_STRATEGY})"""

RUN_AUDIT = f"""
WITH profiles AS (
    SELECT profile_id, arg_min(concat('Unknown strategy: ', strategy), spec_id) FILTER ({_IS_UNKNOWN_STRATEGY}) AS error_message
    FROM screen_specs GROUP BY profile_id
), counts AS (SELECT profile_id, count(*) AS n FROM ({SCREEN_RUN_PROFILES}) GROUP BY profile_id)
SELECT profile_id, CASE WHEN error_message IS NULL THEN 'success' ELSE 'error' END AS status, error_message,
    (SELECT count(*) FROM listings) AS tickers_loaded, coalesce(n, 0) AS selected_rows
FROM profiles LEFT JOIN counts USING (profile_id)"""


def _json_field_sql(path: str, sql_type: str, *json_types: str) -> str:
    return f"""CASE WHEN json_type(payload, '$.{path}') IN {list(json_types)}
        THEN try_cast(payload ->> '$.{path}' AS {sql_type}) END"""


RUN_HISTORY = rf"""
WITH runs AS (
    SELECT run_id,
        CASE WHEN payload IS NULL THEN 'unreadable' ELSE {_json_field_sql("status", "VARCHAR", "VARCHAR")} END AS status,
        CASE WHEN regexp_matches(payload ->> 'start_utc', '\d:\d\d.*(Z|[+-]\d\d:\d\d)$')
            THEN {_json_field_sql("start_utc", "TIMESTAMPTZ", "VARCHAR")} END AS start_utc,
        {_json_field_sql("duration_seconds", "DOUBLE", "DOUBLE", "BIGINT", "UBIGINT")} AS duration_seconds,
        {_json_field_sql("config.cache_enabled", "BOOLEAN", "BOOLEAN")} AS cache_enabled,
        {_json_field_sql("counts.tickers_loaded", "BIGINT", "BIGINT", "UBIGINT")} AS tickers_loaded,
        {_json_field_sql("counts.selected_rows", "BIGINT", "BIGINT", "UBIGINT")} AS selected_rows,
        {_json_field_sql("error.type", "VARCHAR", "VARCHAR")} AS error_type,
        CASE WHEN json_type(payload, 'output_files') = 'ARRAY'
            THEN json_array_length(payload, 'output_files')::BIGINT END AS n_outputs
    FROM (SELECT run_id, record_json AS info_json, {PAYLOAD_EXPR} AS payload FROM run_records)
)
SELECT *, (SELECT max(s.start_utc) FROM runs s WHERE s.status = 'success' AND s.start_utc < r.start_utc)
    AS last_success_at
FROM runs r"""

CUSTOM_SCREEN = f"""
WITH companies AS (
    SELECT *, avg(price_to_book) OVER (PARTITION BY industry) AS book_mean FROM ({METRICS_BUILD})
), scored AS (
    SELECT *, 'low_price_to_book' AS strategy, 'price_to_book' AS metric_name, price_to_book AS metric_value,
        book_mean AS mean
    FROM companies WHERE price_to_book > 0
    UNION ALL SELECT *, 'low_pe_times_book', 'pe_times_book', pe * price_to_book, NULL
    FROM companies WHERE price_to_book > 0 AND pe > 0
)
SELECT {LONG_REPORT_COLUMNS_SQL} FROM (
    SELECT *, 'per_industry' AS mode, mean AS industry_avg,
        row_number() OVER (PARTITION BY strategy, industry ORDER BY metric_value, row_ord) AS rank
    FROM scored WHERE industry IS NOT NULL QUALIFY rank <= 2
    UNION ALL SELECT *, 'overall', NULL,
        row_number() OVER (PARTITION BY strategy ORDER BY metric_value, row_ord) AS rank
    FROM scored QUALIFY rank <= 50
)"""

SCREEN_EXPORT = f"SELECT strategy || '_' || mode AS screen, * FROM ({_csv_round_trip_sql(SELECTION_LONG, *_LABEL_COLUMNS)})"


def _report_outline_sql(
    report_name: str, report_sql: str, first_column: str, sort_column: str
) -> str:
    return f"""
    SELECT '{report_name}' AS report, row_number() OVER (ORDER BY {sort_column} NULLS LAST) AS report_pos,
        nullif({first_column}, '') AS first_field, len([1 FOR field IN fields IF coalesce(field, '') = '']) AS n_empty
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields FROM ({report_sql}))"""


REPORT_EXPORT = " UNION ALL ".join(
    [
        _report_outline_sql("summary", INDUSTRY_SUMMARY, "industry", "industry"),
        _report_outline_sql("tickers", SELECTED_TICKERS, "ticker", "ticker"),
        _report_outline_sql("long", SCREEN_SUITE, "ticker", "report_pos"),
        _report_outline_sql("wide", SELECTION_WIDE, "ticker", "ticker"),
    ]
)
