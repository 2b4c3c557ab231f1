"""Backfill screen results for historical editions using point-in-time data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerscreen.functions.dates import Editions
from peerscreen.operators import hindsight
from peerscreen.operators.editions import materialize_with_editions
from peerscreen.operators.lookups import get_usable_lookups
from peerscreen.operators.reports import LONG_SCHEMA
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
)
from peerscreen.runtime import materialize
from peerscreen.sources.stored import EditionPartitionedTable

EDITIONS_PER_COMMIT = 12


class BackfillStore(EditionPartitionedTable):
    """Table of long-format report rows, partitioned by edition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"edition date, {LONG_SCHEMA}")

    def backfill(
        self,
        companies: DataFrame,
        feed: DataFrame,
        redo: Collection[date] = (),
        specs: Sequence[ScreenSpec] = DEFAULT_SCREENS,
        registry: Strategies = BUILT_IN,
        editions_per_commit: int = EDITIONS_PER_COMMIT,
    ) -> list[date]:
        """Screen all unprocessed editions, plus those in ``redo``, and return their dates.

        Editions are processed and committed in batches, so an interrupted backfill loses only the
        batch in progress.
        """
        registry.check(specs)
        companies, editions = materialize_with_editions(companies)
        completed = self.editions()
        pending = [
            edition
            for edition in editions.days
            if edition not in completed or edition in redo
        ]
        lookups = get_usable_lookups(feed)
        if len(pending) > editions_per_commit:
            lookups = materialize(lookups)
        for start in range(0, len(pending), editions_per_commit):
            batch = pending[start : start + editions_per_commit]
            as_of = hindsight.join_metrics_as_of(
                companies.filter(col("edition").isin(batch)), lookups, Editions(batch)
            )
            self.replace(
                hindsight.compute_historical_picks(as_of, specs, registry), batch
            )
        return pending
