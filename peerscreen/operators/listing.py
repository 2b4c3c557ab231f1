"""Parse raw listing file lines into a table of companies with provider tickers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_if,
    lit,
    nullif,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from peerscreen.functions import csv_text
from peerscreen.functions.text import EXCHANGE_SUFFIX, to_provider_ticker
from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup, materialize_and_measure
from peerscreen.scaling.ordering import first_row_per_group, top_k
from peerscreen.scaling.projection import with_column_once

# Listing file column headers. The name column is always first and identifies the header line.
NAME_HEADER = "Company name"
CODE_HEADER = "ASX code"
INDUSTRY_HEADER = "GICS industry group"

# Default industry for files that have no industry column.
UNKNOWN_INDUSTRY = "Unknown"

# Placeholders that spreadsheets and data tools write for missing values.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FILE_KEY = ("edition", "file_name")
COMPANY_SCHEMA = (
    "edition date, file_name string, line_no bigint, "
    "company_name string, asx_code string, industry string, ticker string"
)
REJECT_SCHEMA = (
    "edition date, file_name string, line_no bigint, reason string, line_text string"
)


class ListingError(ValueError):
    """Raised when an entire listing is unusable."""


def normalize_listing(listing: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Normalize a company table to ``row_ord``, name, code, industry and ticker columns.

    Input columns may use the raw header names. Only ``row_ord`` and the code are required.
    """
    column_mapping = {
        NAME_HEADER: "company_name",
        CODE_HEADER: "asx_code",
        INDUSTRY_HEADER: "industry",
    }
    listing = listing.withColumnsRenamed(column_mapping)
    if "asx_code" not in listing.columns:
        raise ListingError(f"The listing has no {CODE_HEADER!r} column")
    defaults = {"company_name": None, "industry": UNKNOWN_INDUSTRY}
    missing_columns = {
        c: lit(value).cast("string")
        for c, value in defaults.items()
        if c not in listing.columns
    }
    ticker = to_provider_ticker(col("asx_code"), suffix)
    return listing.withColumns(missing_columns).select(
        "row_ord", *column_mapping.values(), ticker.alias("ticker")
    )


def limit_companies(companies: DataFrame, max_tickers: int | None) -> DataFrame:
    """Return the first ``max_tickers`` companies in listing order, or all companies if it is ``None``."""
    if max_tickers is None:
        return companies
    if max_tickers < 0:
        raise ValueError(f"max_tickers must not be negative: {max_tickers}")
    return top_k(companies, [], ["row_ord"], max_tickers).drop("rank")


def filter_latest_edition(lines: DataFrame) -> DataFrame:
    """Filter lines to the latest edition. Its date is collected first to enable predicate pushdown."""
    return lines.filter(col("edition") == lit(lines.agg(F.max("edition")).first()[0]))


def with_row_order(companies: DataFrame) -> DataFrame:
    """Add the ``row_ord`` tiebreaker (file name, then line number) to companies read from files."""
    return companies.withColumn("row_ord", struct("file_name", "line_no"))


@dataclass(frozen=True)
class ParsedListing:
    """Parsed listing files: one ``files`` row per file and one ``records`` row per record in a usable file."""

    files: DataFrame
    records: DataFrame

    def materialized(self) -> ParsedListing:
        """Return a copy with ``records`` materialized, for callers that read it more than once."""
        return ParsedListing(self.files, materialize(self.records))

    def companies(self) -> DataFrame:
        """Return the well-formed records in ``COMPANY_SCHEMA``."""
        return self.records.filter(col("reason").isNull()).drop("reason", "line_text")

    def rejects(self) -> DataFrame:
        """Return malformed lines and unusable files with their rejection reasons, in ``REJECT_SCHEMA``."""
        rejected_lines = self.records.filter(col("reason").isNotNull())
        rejected_files = self.files.filter(col("status") != "ok").select(
            *FILE_KEY,
            col("header_line").alias("line_no"),
            col("status").alias("reason"),
        )
        return rejected_lines.select(*rejected_files.columns, "line_text").unionByName(
            rejected_files, allowMissingColumns=True
        )

    def file_report(self) -> DataFrame:
        """Return each file's status, header metadata and counts of valid and malformed records."""
        counts = self.records.groupBy(*FILE_KEY).agg(
            count_if(col("reason").isNull()).alias("n_rows"),
            count("reason").alias("n_malformed"),
        )
        files = self.files.select(
            *FILE_KEY,
            "status",
            "header_line",
            col("industry_at").isNotNull().alias("has_industry"),
        )
        return files.join(counts, list(FILE_KEY), "left").fillna(
            0, ["n_rows", "n_malformed"]
        )


def parse_lines(
    lines: DataFrame,
    null_values: Sequence[str] = NULL_VALUES,
    suffix: str = EXCHANGE_SUFFIX,
) -> ParsedListing:
    """Parse numbered lines from any number of files, each with its own preamble and column order.

    The first pass finds the headers, and the second parses each line using its file's header. Lines are
    never grouped by file, so a very large file can be parsed by many tasks in parallel.
    """
    lines = lines.withColumn("text", csv_text.strip_bom_and_cr(col("line_text")))
    files = materialize_and_measure(_find_headers(lines))
    text = col("text")
    is_record = (col("line_no") > col("header_line")) & text.rlike(r"[^ \t]")
    data_lines = join_lookup(lines, files, FILE_KEY).filter(
        (col("status") == "ok") & is_record
    )
    data_lines = with_column_once(
        data_lines,
        "cells",
        when(csv_text.has_valid_quoting(text), csv_text.split_cells(text)),
    )

    def parse_cell(position: Column) -> Column:
        raw = try_element_at("cells", position)
        is_missing = raw.isin(
            *null_values, *[f'"{null_value}"' for null_value in null_values]
        )
        return when(~is_missing, csv_text.unquote(raw))

    has_extra_cells = size("cells") > col("n_cells")
    reason = when(col("cells").isNull(), "bad_quoting").when(
        has_extra_cells, "too_many_cells"
    )
    industry = when(col("industry_at").isNull(), UNKNOWN_INDUSTRY).otherwise(
        parse_cell(col("industry_at"))
    )
    records = data_lines.select(
        *FILE_KEY,
        "line_no",
        reason.alias("reason"),
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
        parse_cell(lit(1)).alias("company_name"),
        parse_cell(col("code_at")).alias("asx_code"),
        industry.alias("industry"),
    )
    return ParsedListing(
        files, records.withColumn("ticker", to_provider_ticker(col("asx_code"), suffix))
    )


def _find_headers(lines: DataFrame) -> DataFrame:
    """Return each file's status, header line number, column count and column positions."""
    text = col("text")
    header = when(
        text.startswith(NAME_HEADER) | text.startswith(f'"{NAME_HEADER}'), text
    )
    candidates = lines.groupBy(*FILE_KEY, header.alias("header")).agg(
        F.min("line_no").alias("line_no")
    )
    candidates = candidates.withColumn("no_header", col("header").isNull())
    cells = transform(
        csv_text.split_cells(col("header")), lambda cell: replace(cell, lit('"'))
    )

    def find_position(column_name: str) -> Column:
        return nullif(array_position(cells, column_name), lit(0)).cast("int")

    status = when(col("no_header"), "no_header").when(
        find_position(CODE_HEADER).isNull(), "no_code_column"
    )
    return first_row_per_group(candidates, FILE_KEY, ["no_header", "line_no"]).select(
        *FILE_KEY,
        status.otherwise("ok").alias("status"),
        when(~col("no_header"), col("line_no")).alias("header_line"),
        array_size(cells).alias("n_cells"),
        find_position(CODE_HEADER).alias("code_at"),
        find_position(INDUSTRY_HEADER).alias("industry_at"),
    )
