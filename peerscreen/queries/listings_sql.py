"""DuckDB SQL for the listing queries, run against views named after the input tables."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""
_NULL_TOKENS = """'', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


_TICKER_EXPR = f"{trim_sql('asx_code')} || CASE WHEN contains(asx_code, '.') THEN '' ELSE '.AX' END"

TICKER_NORMALIZE = f"SELECT row_ord, company_name, asx_code, industry, {_TICKER_EXPR} AS ticker FROM listings"

LISTING_HEAD = f"{TICKER_NORMALIZE} ORDER BY row_ord LIMIT 500"

_PARSED_LISTING_CTES = rf"""
WITH texts AS (
    SELECT *, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS text FROM listing_lines
), lines AS (
    SELECT *, regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') AS well_quoted,
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS cells
    FROM texts
), headers AS (
    SELECT edition, file_name, min(line_no) FILTER (is_header) AS header_line,
        arg_min(cells, line_no) FILTER (is_header) AS header
    FROM (SELECT *, regexp_matches(text, '^"?Company name') AS is_header FROM lines) GROUP BY ALL
), files AS (
    SELECT *, coalesce(list_contains(header, 'GICS industry group'), false) AS has_industry,
        CASE WHEN header IS NULL THEN 'no_header'
            WHEN NOT list_contains(header, 'ASX code') THEN 'no_code_column' ELSE 'ok' END AS status
    FROM headers
), records AS (
    SELECT *, [CASE WHEN cell NOT IN ({_NULL_TOKENS}) THEN cell END FOR cell IN cells] AS present,
        CASE WHEN NOT well_quoted THEN 'bad_quoting' WHEN len(cells) > len(header) THEN 'too_many_cells' END AS reason
    FROM lines JOIN files USING (edition, file_name)
    WHERE status = 'ok' AND line_no > header_line AND regexp_matches(text, '[^ \t]')
)"""

LISTING_FILE_CHECK = f"""{_PARSED_LISTING_CTES}
SELECT edition, file_name, f.status, f.header_line, f.has_industry,
    count(line_no) - count(reason) AS n_rows, count(reason) AS n_malformed
FROM files f LEFT JOIN records USING (edition, file_name) GROUP BY ALL"""

LISTING_REJECTS = f"""{_PARSED_LISTING_CTES}
SELECT edition, file_name, line_no, reason, line_text FROM records WHERE reason IS NOT NULL
UNION ALL SELECT edition, file_name, header_line, status, NULL FROM files WHERE status != 'ok'"""

LISTING_INGEST = f"""{_PARSED_LISTING_CTES}
SELECT edition, file_name, line_no, present[1] AS company_name,
    present[list_position(header, 'ASX code')] AS asx_code,
    CASE WHEN has_industry THEN present[list_position(header, 'GICS industry group')] ELSE 'Unknown' END AS industry,
    {_TICKER_EXPR} AS ticker
FROM records WHERE reason IS NULL"""

LISTING_SCAN = LISTING_INGEST

LISTING_CONFORM = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_ord, company_name, asx_code, industry, ticker
FROM ({LISTING_INGEST}) WHERE edition = (SELECT max(edition) FROM listing_lines)"""

_ROSTER_CTES = f"""
WITH roster AS (
    SELECT *, dense_rank() OVER (ORDER BY edition) AS edition_no FROM ({LISTING_INGEST}) WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, ticker ORDER BY file_name, line_no) = 1
), editions AS (SELECT DISTINCT edition, edition_no FROM roster)"""

LISTING_CHANGES = f"""{_ROSTER_CTES}, compared AS (
    SELECT coalesce(n.edition_no, o.edition_no + 1) AS edition_no, coalesce(n.ticker, o.ticker) AS ticker,
        CASE WHEN o.ticker IS NULL THEN 'listed' WHEN n.ticker IS NULL THEN 'delisted'
            ELSE concat_ws('_', CASE WHEN o.company_name IS DISTINCT FROM n.company_name THEN 'renamed' END,
                CASE WHEN o.industry IS DISTINCT FROM n.industry THEN 'reclassified' END) END AS change,
        o.company_name AS old_name, n.company_name AS new_name, o.industry AS old_industry, n.industry AS new_industry
    FROM roster o FULL JOIN roster n ON n.ticker = o.ticker AND n.edition_no = o.edition_no + 1
)
SELECT * EXCLUDE (edition_no) FROM editions JOIN compared USING (edition_no) WHERE edition_no > 1 AND change != ''"""

LISTING_HISTORY = f"""{_ROSTER_CTES}, islands AS (
    SELECT *, edition_no - row_number() OVER (PARTITION BY ticker, company_name, industry ORDER BY edition) AS island
    FROM roster
), versions AS (
    SELECT ticker, company_name, industry, min(edition) AS valid_from, max(edition_no) + 1 AS edition_no
    FROM islands GROUP BY ticker, company_name, industry, island
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY valid_from) AS version_no,
    company_name, industry, valid_from, edition AS valid_to
FROM versions LEFT JOIN editions USING (edition_no)"""

COMPANY_LINEAGE = f"""
WITH RECURSIVE seen AS (SELECT * FROM ({LISTING_INGEST}) WHERE ticker != '.AX'),
links AS (SELECT DISTINCT a.ticker AS here, b.ticker AS there FROM seen a JOIN seen b USING (company_name)),
reached(ticker, here) AS (
    SELECT ticker, ticker FROM seen UNION SELECT ticker, there FROM reached JOIN links USING (here)
),
members AS (SELECT ticker, min(here) AS lineage_id FROM reached GROUP BY ticker)
SELECT ticker, lineage_id, count(*) OVER (PARTITION BY lineage_id) AS n_tickers,
    first_value(ticker) OVER (PARTITION BY lineage_id ORDER BY edition DESC, ticker) AS current_ticker
FROM members JOIN (SELECT ticker, max(edition) AS edition FROM seen GROUP BY ticker) USING (ticker)"""
