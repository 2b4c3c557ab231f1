"""Change tracking for the company listing across editions.

``companies`` holds the listing file records returned by ``ParsedListing.companies``. After
deduplication by edition and ticker, the row count per ticker is bounded by the number of editions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    size,
    stack,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from peerscreen.functions.dates import Editions
from peerscreen.functions.text import EXCHANGE_SUFFIX
from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.components import find_connected_components
from peerscreen.scaling.joins import join_lookup, reduce_per_key
from peerscreen.scaling.ordering import first_row_per_group

HISTORY_SCHEMA = "ticker string, version_no bigint, company_name string, industry string, valid_from date, valid_to date"
MASTER_SCHEMA = (
    "ticker string, company_name string, industry string, "
    "edition date, file_name string, line_no bigint, editions array<date>"
)


def materialize_with_editions(df: DataFrame) -> tuple[DataFrame, Editions]:
    """Materialize ``df`` and return it with its distinct editions."""
    df, edition_dates = materialize_with_aggregate(df, collect_set("edition"))
    return df, Editions(edition_dates)


def build_roster(companies: DataFrame, ticker_first: bool = False) -> DataFrame:
    """Deduplicate by edition and non-null ticker, keeping the first record's name and industry.

    ``ticker_first`` sorts by ticker and then edition, so a downstream window by ticker avoids another sort.
    """
    listed = companies.filter(col("ticker").isNotNull()).drop("asx_code")
    keys = ["ticker", "edition"] if ticker_first else ["edition", "ticker"]
    return first_row_per_group(listed, keys, ["file_name", "line_no"]).drop(
        "file_name", "line_no"
    )


def detect_listing_changes(companies: DataFrame) -> DataFrame:
    """Detect listings, delistings, renames and industry reclassifications between consecutive editions.

    A single shuffle by ticker covers both deduplication and the comparison between editions.
    """
    records = companies.select(
        "ticker", "edition", "file_name", "line_no", "company_name", "industry"
    )
    listed, editions = materialize_with_editions(
        records.filter(col("ticker").isNotNull())
    )
    compared = reduce_per_key(
        listed,
        "ticker",
        lambda df: _pair_with_previous_edition(
            build_roster(df, ticker_first=True), editions
        ),
    )
    is_after_first_edition = col("edition") > editions.at(lit(0))
    name_changed = ~col("old.company_name").eqNullSafe(col("new.company_name"))
    industry_changed = ~col("old.industry").eqNullSafe(col("new.industry"))
    change = (
        when(col("old").isNull(), "listed")
        .when(col("new").isNull(), "delisted")
        .when(name_changed & industry_changed, "renamed_reclassified")
        .when(name_changed, "renamed")
        .when(industry_changed, "reclassified")
    )
    return compared.filter(is_after_first_edition & change.isNotNull()).select(
        "edition",
        "ticker",
        change.alias("change"),
        col("old.company_name").alias("old_name"),
        col("new.company_name").alias("new_name"),
        col("old.industry").alias("old_industry"),
        col("new.industry").alias("new_industry"),
    )


def _pair_with_previous_edition(entries: DataFrame, editions: Editions) -> DataFrame:
    """Pair each roster ticker's attributes in an edition (``new``) with those in the previous one (``old``).

    Each entry emits a row for the next edition, and one for its own unless the ticker was in the previous edition.
    Rows that do not apply have a null ``edition``.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("edition")
    edition = col("edition")
    details = struct("company_name", "industry")
    was_listed = editions.after(lag(edition).over(ticker_window)).eqNullSafe(edition)
    stays_listed = lead(edition).over(ticker_window) == editions.after(edition)
    transitions = entries.select(
        "ticker",
        details.alias("details"),
        when(~was_listed, edition).alias("listed_in"),
        editions.after(edition).alias("next_edition"),
        when(stays_listed, lead(details).over(ticker_window)).alias("next_details"),
    )
    current_row = ("listed_in", lit(None), "details")
    next_row = ("next_edition", "details", "next_details")
    return transitions.select(
        "ticker", stack(lit(2), *current_row, *next_row).alias("edition", "old", "new")
    )


def history(entries: DataFrame, editions: Editions) -> DataFrame:
    """Build a roster's SCD Type 2 history: one version per ticker and run of consecutive unchanged editions."""
    ticker_window = Window.partitionBy("ticker").orderBy("edition")
    expected_next = struct(
        editions.after(col("edition")).alias("edition"), "company_name", "industry"
    )
    is_unchanged = (
        lag(expected_next)
        .over(ticker_window)
        .eqNullSafe(struct("edition", "company_name", "industry"))
    )
    return (
        entries.withColumn("opens", ~is_unchanged)
        .withColumn("version_no", count_if("opens").over(ticker_window))
        .groupBy("ticker", "version_no", "company_name", "industry")
        .agg(
            F.min("edition").alias("valid_from"),
            editions.after(F.max("edition")).alias("valid_to"),
        )
    )


def reconstruct_roster(versions: DataFrame, editions: Editions) -> DataFrame:
    """Reconstruct the original roster from its ``history`` over the given ``editions``."""

    def is_valid_on(edition_date: Column) -> Column:
        return (edition_date >= col("valid_from")) & coalesce(
            edition_date < col("valid_to"), lit(True)
        )

    edition = explode(F.filter(editions.array, is_valid_on))
    return versions.select(
        edition.alias("edition"), "ticker", "company_name", "industry"
    )


def compute_edition_checksums(entries: DataFrame) -> dict[date, int]:
    """Compute an order-independent checksum of the roster entries in each edition."""
    row_hash = xxhash64(to_json(struct("ticker", "company_name", "industry")))
    return dict(entries.groupBy("edition").agg(bit_xor(row_hash)).collect())


def merge_edition(versions: DataFrame, entries: DataFrame, edition: date) -> DataFrame:
    """Merge one roster ``edition`` into an SCD Type 2 ``history``, closing outdated versions and inserting new ones."""
    incoming = entries.filter(col("edition") == edition)
    incoming = incoming.select(
        "ticker", struct("company_name", "industry").alias("now")
    )
    max_version_no = F.max("version_no").over(Window.partitionBy("ticker"))
    joined = versions.withColumn("is_last", col("version_no") == max_version_no).join(
        incoming, "ticker", "full"
    )

    is_existing = col("version_no").isNotNull()
    is_open = is_existing & col("valid_to").isNull()
    is_unchanged = is_open & struct("company_name", "industry").eqNullSafe(col("now"))
    valid_to = coalesce("valid_to", when(~is_unchanged, lit(edition)))
    existing_version = struct(
        "version_no",
        "company_name",
        "industry",
        "valid_from",
        valid_to.alias("valid_to"),
    )
    new_version = struct(
        (coalesce("version_no", lit(0)) + 1).alias("version_no"),
        "now.company_name",
        "now.industry",
        lit(edition).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )
    needs_new_version = (
        col("now").isNotNull() & ~is_unchanged & (~is_existing | col("is_last"))
    )
    merged_versions = array_compact(
        array(when(is_existing, existing_version), when(needs_new_version, new_version))
    )
    return joined.select("ticker", inline(merged_versions))


def build_ticker_lineage(
    companies: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Group tickers that ever shared a company name, directly or transitively, into lineages.

    A blank code produces a ticker equal to ``suffix``, which identifies no company and is excluded.
    """
    ticker_names = materialize(
        companies.filter(col("ticker") != suffix)
        .groupBy("ticker", "company_name")
        .agg(F.min(-unix_date("edition")).alias("staleness"))
    )
    named = ticker_names.filter(col("company_name").isNotNull())
    # Link each ticker to the minimum ticker with the same name to avoid generating all pairs.
    name_groups = named.groupBy("company_name").agg(
        F.min("ticker").alias("least"), count("*").alias("n")
    )
    edges = join_lookup(named, name_groups.filter("n > 1"), ["company_name"]).select(
        "ticker", "least"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "ticker")

    tickers = ticker_names.groupBy("ticker").agg(F.min("staleness").alias("staleness"))
    members = tickers.join(components, "ticker", "left")
    members = materialize(
        members.select(
            "ticker", coalesce("root", "ticker").alias("lineage_id"), "staleness"
        )
    )
    current = first_row_per_group(
        members, ["lineage_id"], ["staleness", "ticker"], count("*").alias("n_tickers")
    )
    lineages = current.select(
        "lineage_id", "n_tickers", col("ticker").alias("current_ticker")
    )
    return join_lookup(members.drop("staleness"), lineages, ["lineage_id"])


def build_master_entries(companies: DataFrame) -> DataFrame:
    """Build one ``MASTER_SCHEMA`` row per ticker in ``companies``."""
    listed = companies.filter(col("ticker").isNotNull()).drop("asx_code")
    return _get_latest_records(listed, collect_set("edition"))


def merge_master(entries: DataFrame) -> DataFrame:
    """Merge ``MASTER_SCHEMA`` rows into one per ticker, regardless of the order in which they were built."""
    exploded = entries.withColumn("seen", explode("editions")).drop("editions")
    return _get_latest_records(exploded, collect_set("seen")).drop("seen")


def _get_latest_records(records: DataFrame, editions_agg: Column) -> DataFrame:
    with_sort_key = records.withColumn("staleness", -unix_date("edition"))
    order_by = ["staleness", "file_name", "line_no"]
    return first_row_per_group(
        with_sort_key, ["ticker"], order_by, editions_agg.alias("editions")
    ).drop("staleness")


def build_master_view(master: DataFrame) -> DataFrame:
    """Return every ticker ever listed, with its latest attributes and edition range."""
    master, latest_edition = materialize_with_aggregate(master, F.max("edition"))
    return master.select(
        "ticker",
        "company_name",
        "industry",
        array_min("editions").alias("first_edition"),
        col("edition").alias("last_edition"),
        size("editions").cast("long").alias("n_editions"),
        (col("edition") == lit(latest_edition)).alias("still_listed"),
    )
