"""Queries over the company listing and its editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import editions, listing
from peerscreen.plans.listing_loads import ListingArchive, ListingHistory
from peerscreen.queries.market import MarketDataset
from peerscreen.runtime import materialize, new_workspace_path
from peerscreen.scaling.ordering import number_rows

# The number of companies in a trial run.
TRIAL_ROW_LIMIT = 500


def ticker_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company listing with each exchange code normalized to the provider's ticker."""
    return MarketDataset(spark, data_dir).companies()


def listing_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 companies in the listing, as used by a trial run."""
    return listing.limit_companies(
        MarketDataset(spark, data_dir).companies(), TRIAL_ROW_LIMIT
    )


def listing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing file's header, validation status and malformed record count."""
    return MarketDataset(spark, data_dir).past_listings().file_report()


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from all listing files, skipping preambles, without persisting them."""
    return MarketDataset(spark, data_dir).past_listings().companies()


def listing_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the latest edition's files into one company listing, numbered in file order."""
    companies = listing.parse_lines(
        listing.filter_latest_edition(
            MarketDataset(spark, data_dir).read("listing_lines")
        )
    ).companies()
    numbered = number_rows(
        materialize(companies), [], ["file_name", "line_no"], "row_ord"
    )
    return numbered.select("row_ord", "company_name", "asx_code", "industry", "ticker")


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected listing files and lines with their rejection reasons."""
    return MarketDataset(spark, data_dir).past_listings().rejects()


def listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listing files into a company table partitioned by edition, quarantining invalid input."""
    archive = ListingArchive(spark, new_workspace_path(spark, "listings"))
    archive.load(
        MarketDataset(spark, data_dir).path("listing_lines"), listing_format="lines"
    )
    return archive.companies.read()


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new listings, delistings, renames and industry changes between consecutive editions."""
    return editions.detect_listing_changes(
        MarketDataset(spark, data_dir).past_listings().companies()
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 ticker history up to the second-to-last edition, then merge in the latest."""
    roster, roster_editions = editions.materialize_with_editions(
        editions.build_roster(
            MarketDataset(spark, data_dir).past_listings().companies()
        )
    )
    history = ListingHistory(spark, new_workspace_path(spark, "history"))
    for edition in roster_editions.days[-2:]:
        history.merge(roster, up_to=edition)
    return history.read()


def company_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tickers that belong to the same company across code and name changes."""
    return editions.build_ticker_lineage(
        MarketDataset(spark, data_dir).past_listings().companies()
    )
