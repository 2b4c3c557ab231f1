"""DuckDB SQL fragments for payload parsing and metric extraction, shared by the other ``_sql`` modules.

DuckDB accepts trailing commas in JSON and uses the first value of a duplicate key, so this SQL is only
correct for payloads without trailing commas or duplicate keys.
"""

from peerscreen.queries.listings_sql import TICKER_NORMALIZE, trim_sql

METRIC_NAMES = ("pe", "market_cap", "eps", "price_to_book", "dividend_yield")
METRIC_COLUMNS_SQL = ", ".join(METRIC_NAMES)

PAYLOAD_EXPR = r"CASE WHEN json_valid(info_json) AND regexp_matches(info_json, '^\s*\{') THEN info_json END"


def number(key: str) -> str:
    """Build SQL that extracts ``key`` from ``payload`` as a double: null if missing, NaN if non-numeric."""
    trimmed_expr = trim_sql(f"(payload ->> '{key}')")
    return rf"""CASE WHEN json_type(payload, '{key}') = 'BOOLEAN' THEN ({trimmed_expr} = 'true')::DOUBLE
        WHEN regexp_full_match({trimmed_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN coalesce(try_cast({trimmed_expr} AS DOUBLE), 'inf')
        WHEN {trimmed_expr} IS NOT NULL THEN 'nan' END"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def positive_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} END"


def with_metrics(source_sql: str, sanitized: bool = False) -> str:
    """Extend ``source_sql`` with the ``payload``, raw value and metric columns parsed from ``info_json``."""

    def primary_value_sql(key: str) -> str:
        if not sanitized:
            return number(key)
        trimmed_expr = trim_sql(f"(payload ->> '{key}')")
        return f"""CASE WHEN regexp_full_match(lower({trimmed_expr}), 'nan|[+-]?inf(inity)?') THEN NULL
            WHEN json_type(payload, '{key}') = 'DOUBLE' THEN {finite_or_null(number(key))} ELSE {number(key)} END"""

    return f"""
    SELECT *, coalesce(trailing_pe, forward_pe) AS raw_pe, coalesce(trailing_eps, forward_eps) AS raw_eps,
        {positive_or_null("raw_pe")} AS pe, {", ".join(f"{finite_or_null(f'raw_{m}')} AS {m}" for m in METRIC_NAMES[1:])}
    FROM (
        SELECT *, {primary_value_sql("trailingPE")} AS trailing_pe, {number("forwardPE")} AS forward_pe,
            {primary_value_sql("trailingEps")} AS trailing_eps, {number("forwardEps")} AS forward_eps,
            {number("marketCap")} AS raw_market_cap, {number("priceToBook")} AS raw_price_to_book,
            {number("dividendYield")} AS raw_dividend_yield
        FROM (SELECT *, {PAYLOAD_EXPR} AS payload FROM ({source_sql}))
    )"""


def company_metrics_sql(companies_sql: str, ticker_metrics_sql: str) -> str:
    return f"""SELECT c.row_ord, c.ticker, company_name, asx_code, industry, {METRIC_COLUMNS_SQL}
    FROM ({companies_sql}) c LEFT JOIN ({ticker_metrics_sql}) p ON p.ticker = c.ticker"""


def latest(lookups_sql: str) -> str:
    return f"""SELECT * FROM ({lookups_sql})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


SNAPSHOT_DEDUP = """SELECT ticker, row_ord, info_json FROM payload_cache WHERE ticker IS NOT NULL
QUALIFY row_ord = max(row_ord) OVER (PARTITION BY ticker)"""

METRICS_BUILD = company_metrics_sql(TICKER_NORMALIZE, with_metrics(SNAPSHOT_DEDUP))

LOOKUP_METRICS = f"""
SELECT fetch_id, ticker, fetched_at, received_at,
    CASE WHEN info_json IS NULL THEN 'failed' WHEN payload IS NULL THEN 'unreadable'
        WHEN coalesce({METRIC_COLUMNS_SQL}) IS NULL THEN 'empty' ELSE 'good' END AS outcome,
    {METRIC_COLUMNS_SQL}, {positive_or_null(number("currentPrice"))} AS price,
    CASE WHEN trailing_pe IS NOT NULL THEN 'trailingPE' WHEN forward_pe IS NOT NULL THEN 'forwardPE' END AS pe_key,
    CASE WHEN trailing_eps IS NOT NULL THEN 'trailingEps' WHEN forward_eps IS NOT NULL THEN 'forwardEps' END AS eps_key
FROM ({with_metrics("SELECT DISTINCT * FROM payload_feed")})"""

GOOD_LOOKUPS = f"SELECT * FROM ({LOOKUP_METRICS}) WHERE outcome = 'good'"

FETCH_DATE_EXPR = "make_timestamp(epoch_us(fetched_at))::DATE"
