"""Jobs that load listing files into the company table and into the versioned company history."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerscreen.functions.dates import Editions
from peerscreen.functions.text import EXCHANGE_SUFFIX
from peerscreen.operators import editions, listing
from peerscreen.runtime import run_concurrently, materialize
from peerscreen.sources.inputs import read_input
from peerscreen.sources.listing_files import read_listing_files
from peerscreen.sources.stored import EditionPartitionedTable, OverwriteTable


def read_listing_lines(
    spark: SparkSession,
    path: str,
    listing_format: str = "csv",
    latest_only: bool = False,
) -> DataFrame:
    """Read numbered lines from ``csv`` files or a ``lines`` table, optionally for the latest edition only."""
    if listing_format == "csv":
        return read_listing_files(spark, path, latest_only=latest_only)
    if listing_format == "lines":
        lines = read_input(spark, "listing_lines", path)
        return listing.filter_latest_edition(lines) if latest_only else lines
    raise ValueError(
        f"Listing files come as 'csv' or 'lines', not as {listing_format!r}"
    )


def read_companies(
    spark: SparkSession,
    path: str,
    listing_format: str = "csv",
    suffix: str = EXCHANGE_SUFFIX,
    on_rejects: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read the current companies from a Parquet ``table`` or the latest edition of the listing files.

    Rejected files and lines are passed to ``on_rejects``. Raises ``ListingError`` if no file is valid.
    """
    if listing_format == "table":
        return listing.normalize_listing(spark.read.parquet(path), suffix)
    lines = read_listing_lines(spark, path, listing_format, latest_only=True)
    parsed = listing.parse_lines(lines, suffix=suffix).materialized()
    if on_rejects:
        on_rejects(parsed.rejects())
    if parsed.files.filter(col("status") == "ok").isEmpty():
        required_headers = f"{listing.NAME_HEADER!r} and {listing.CODE_HEADER!r}"
        raise listing.ListingError(
            f"No file in {path} has a header with {required_headers}"
        )
    return listing.with_row_order(parsed.companies()).drop(
        "edition", "file_name", "line_no"
    )


class ListingArchive:
    """Edition-partitioned tables of companies and of quarantined files and lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.companies = EditionPartitionedTable(
            spark, f"{folder}/companies", listing.COMPANY_SCHEMA
        )
        self.quarantine = EditionPartitionedTable(
            spark, f"{folder}/quarantine", listing.REJECT_SCHEMA
        )

    def load(self, path: str, listing_format: str = "csv") -> list[date]:
        """Load the editions at ``path``, overwriting their existing partitions, and return their dates."""
        parsed = listing.parse_lines(
            read_listing_lines(self._spark, path, listing_format)
        ).materialized()
        _, source_editions = editions.materialize_with_editions(parsed.files)
        run_concurrently(
            self._spark,
            lambda: self.quarantine.replace(
                parsed.rejects().hint("rebalance"), source_editions.days
            ),
            lambda: self.companies.replace(parsed.companies(), source_editions.days),
        )
        return source_editions.days


class ListingHistory(OverwriteTable):
    """SCD Type 2 history of each ticker's company name and industry."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, editions.HISTORY_SCHEMA)

    def merged(self) -> dict[date, int]:
        """Map each merged edition to the checksum of its rows at merge time."""
        notes = [json.loads(self.note(version)) for version in self.versions()[-1:]]
        return {
            date.fromisoformat(edition): checksum
            for note in notes
            for edition, checksum in note.items()
        }

    def merge(
        self, roster: DataFrame, up_to: date = date.max, loaded: Iterable[date] = ()
    ) -> list[date]:
        """Merge new or changed editions from ``roster`` and return their dates.

        Editions may arrive out of order. A single newer edition is merged incrementally. Late, corrected or
        multiple editions trigger a full rebuild. Editions in ``loaded`` that have no rows are removed.
        """
        roster = materialize(roster).filter(col("edition") <= up_to)
        old_checksums = self.merged()
        loaded_dates = {d for d in loaded if d <= up_to}
        new_checksums = {
            d: old_checksums[d] for d in old_checksums.keys() - loaded_dates
        } | editions.compute_edition_checksums(roster)
        changed_dates = sorted(
            d
            for d in old_checksums | new_checksums
            if old_checksums.get(d) != new_checksums.get(d)
        )
        if not changed_dates:
            return []
        if (
            len(changed_dates) == 1
            and old_checksums
            and changed_dates[0] > max(old_checksums)
        ):
            history = editions.merge_edition(self.read(), roster, changed_dates[0])
        else:
            is_changed = col("edition").isin(changed_dates)
            unchanged = editions.reconstruct_roster(
                self.read(), Editions(old_checksums)
            ).filter(~is_changed)
            history = editions.history(
                unchanged.unionByName(roster.filter(is_changed)),
                Editions(new_checksums),
            )
        self.replace(
            history,
            note=json.dumps(
                {str(d): checksum for d, checksum in new_checksums.items()}
            ),
        )
        return changed_dates
