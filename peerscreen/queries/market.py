"""Base DataFrames shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerscreen.operators import listing
from peerscreen.operators.metrics import METRICS, join_company_metrics
from peerscreen.operators.screens import run_screens
from peerscreen.operators.snapshot import extract_stored_metrics
from peerscreen.operators.strategies import BUILT_IN, DEFAULT_SCREENS, ScreenSpec
from peerscreen.sources.inputs import DataFolder
from peerscreen.sources.snapshots import read_snapshot


class MarketDataset(DataFolder):
    """Exposes a data directory as company, payload, metric and pick DataFrames."""

    def companies(self) -> DataFrame:
        """Return the current company listing with normalized tickers."""
        return listing.normalize_listing(self.read("listings"))

    def past_listings(self) -> listing.ParsedListing:
        """Parse the files of all historical listing editions."""
        return listing.parse_lines(self.read("listing_lines"))

    def feed(self) -> DataFrame:
        return self.read("payload_feed")

    def stored(self) -> DataFrame:
        """Read the snapshot of cached payloads."""
        return read_snapshot(self.spark, self.path("payload_cache"))

    def metrics(self, *metric_names: str) -> DataFrame:
        """Join each company to the requested metrics from its cached payload (all five by default)."""
        return join_company_metrics(
            self.companies(),
            extract_stored_metrics(self.stored(), metric_names or METRICS),
        )

    def picks(self, specs: Sequence[ScreenSpec] = DEFAULT_SCREENS) -> DataFrame:
        """Run the given built-in screens, reading only the metrics they require."""
        required_metrics = dict.fromkeys(
            BUILT_IN[spec.strategy].expression for spec in specs
        )
        return run_screens(self.metrics(*required_metrics), specs)
