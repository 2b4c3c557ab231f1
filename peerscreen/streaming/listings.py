"""Streaming job that ingests listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.operators import editions, listing
from peerscreen.runtime import run_concurrently
from peerscreen.sources.listing_files import number_lines
from peerscreen.sources.stored import AppendOnlyTable, MergeOnReadTable
from peerscreen.streaming.job import StreamJob


class ListingMaster(StreamJob):
    """Maintains a master table of every ticker ever listed, regardless of file arrival order.

    The input must come from ``stream_listing_files`` or contain numbered lines of complete files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._master = MergeOnReadTable(
            spark, f"{folder}/master", editions.MASTER_SCHEMA, editions.merge_master
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", listing.REJECT_SCHEMA
        )

    def read(self) -> DataFrame:
        return editions.build_master_view(self._master.read())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        parsed = listing.parse_lines(lines_df).materialized()
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                parsed.rejects().hint("rebalance"), batch_id
            ),
            lambda: self._master.upsert(
                editions.build_master_entries(parsed.companies()), batch_id
            ),
        )
