"""Snapshot maintenance jobs. Readers see the previous version until the new one is committed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from peerscreen.functions.json_text import EMPTY_OBJECT
from peerscreen.operators import snapshot
from peerscreen.operators.leaves import LEAF_SCHEMA, flatten_payloads
from peerscreen.operators.metrics import extract_payload_metrics
from peerscreen.runtime import run_concurrently, materialize
from peerscreen.scaling.joins import materialize_and_measure, n_rows
from peerscreen.sources.snapshots import SnapshotStore
from peerscreen.sources.stored import OverwriteTable


@dataclass(frozen=True)
class SnapshotRefresh:
    """Result of a refresh: the previously stored and newly fetched payloads, both before sanitization.

    ``number`` is the version of ``store`` that the fetched payloads were written to.
    """

    stored: DataFrame
    fetched: DataFrame
    n_misses: int
    store: SnapshotStore
    number: int

    def saved(self) -> DataFrame:
        """Read the saved snapshot with each payload's ``origin``. Only empty fetched payloads need a join."""
        added = self.store.read_version(self.number)
        empty_json = lit(EMPTY_OBJECT)
        empty_tickers = added.filter(col("info_json") == empty_json).select("ticker")
        return (
            self.store.read(before=self.number)
            .withColumn("origin", lit("stored"))
            .unionByName(
                added.filter(col("info_json") != empty_json).withColumn(
                    "origin", lit("fetched")
                )
            )
            .unionByName(
                empty_tickers.join(
                    self.fetched.select("ticker", "origin"), "ticker"
                ).withColumn("info_json", empty_json)
            )
        )

    def metrics(self) -> DataFrame:
        """Extract each ticker's metrics from its raw payload."""
        return snapshot.extract_stored_metrics(self.stored).unionByName(
            extract_payload_metrics(self.fetched, "ticker")
        )


def compact_snapshot(store: SnapshotStore) -> None:
    """Rewrite the snapshot with one sanitized payload per ticker."""
    store.replace(
        snapshot.sanitize_payloads(snapshot.deduplicate_by_ticker(store.load()))
    )


def refresh_snapshot(
    store: SnapshotStore, companies: DataFrame, feed: DataFrame
) -> SnapshotRefresh:
    """Add listed tickers that are missing from the snapshot. Cached payloads never expire.

    Existing data is rewritten only when it comes from a seed. New tickers are written incrementally,
    and the feed is not scanned if there are no cache misses.
    """
    stored = store.load()
    cache_misses = materialize_and_measure(
        snapshot.find_cache_misses(companies, stored).select("ticker")
    )
    n_misses = n_rows(cache_misses)
    fetched, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            snapshot.resolve_cache_misses(
                cache_misses, feed if n_misses else feed.limit(0)
            )
        ),
        lambda: store.versions() or compact_snapshot(store),
    )
    version = store.next_number()
    if n_misses:
        store.upsert(snapshot.sanitize_payloads(fetched), version)
    return SnapshotRefresh(stored, fetched, n_misses, store, version)


def upsert_snapshot(
    store: SnapshotStore, companies: DataFrame, feed: DataFrame
) -> DataFrame:
    """Update stale payloads, insert new tickers and delete delisted ones. Return each ticker's action."""
    actions = materialize(snapshot.plan_upserts(companies, store.load(), feed))
    store.replace(
        snapshot.sanitize_payloads(actions.filter(col("action") != "deleted"))
    )
    return actions.drop("info_json")


def migrate_snapshot(store: SnapshotStore, legacy_snapshot: DataFrame) -> DataFrame:
    """Migrate ``legacy_snapshot`` into ``store`` and return the number of values set to null per ticker."""
    payloads = materialize(
        snapshot.sanitize_payloads_with_count(
            snapshot.deduplicate_by_ticker(legacy_snapshot)
        )
    )
    store.replace(payloads)
    return payloads.select("ticker", "n_nulled")


def flatten_snapshot(stored: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the leaf values of each ticker's sanitized payload, and read it back."""
    table = OverwriteTable(stored.sparkSession, path, LEAF_SCHEMA)
    table.replace(
        flatten_payloads(
            snapshot.sanitize_payloads(snapshot.deduplicate_by_ticker(stored))
        )
    )
    return table.read()
