"""Streaming jobs that ingest provider payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from peerscreen.functions.dates import MICROS_PER_HOUR, to_utc_date
from peerscreen.operators import snapshot
from peerscreen.operators.lookups import ARRIVAL_ORDER, parse_feed
from peerscreen.operators.metrics import METRICS_SCHEMA
from peerscreen.runtime import run_concurrently, materialize, materialize_with_aggregate
from peerscreen.scaling.joins import anti_join_stored
from peerscreen.scaling.ordering import first_row_per_group
from peerscreen.sources.stored import (
    DatePartitionedTable,
    OverwriteTable,
    MergeOnReadTable,
)
from peerscreen.streaming.job import StreamJob

_LOOKUP_SCHEMA = "fetch_id bigint, ticker string, fetched_at timestamp, received_at timestamp, fetch_date date"
_VALID_LOOKUP_SCHEMA = f"{_LOOKUP_SCHEMA}, price double, {METRICS_SCHEMA}"
_QUARANTINE_SCHEMA = (
    f"{_LOOKUP_SCHEMA}, outcome string, error_type string, info_json string"
)
_SNAPSHOT_SCHEMA = "ticker string, fetch_id bigint, info_json string"
_COUNTED_FETCHES_SCHEMA = "fetch_id bigint, arrival_date date"
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp, n_lookups bigint, n_failed bigint, n_throttled bigint, n_late bigint"


class PayloadIngest(StreamJob):
    """Deduplicates lookups, stores the metrics of valid ones partitioned by day, and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.metrics = DatePartitionedTable(
            spark, f"{folder}/metrics", _VALID_LOOKUP_SCHEMA, "day"
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, "month"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("outcome") == "good"
        lookups_df = (
            parse_feed(batch_df)
            .drop("pe_key", "eps_key")
            .withColumn("fetch_date", to_utc_date(col("fetched_at")))
            .withColumn("info_json", when(~is_valid, col("info_json")))
        )
        lookups_df, batch_dates = materialize_with_aggregate(
            lookups_df.distinct(), collect_set("fetch_date")
        )

        def append_new_rows(table: DatePartitionedTable, df: DataFrame) -> None:
            # Duplicates share a fetch date, so only the dates in this batch need to be checked.
            table.append(
                anti_join_stored(
                    df, table.read(batch_dates, before=batch_id), "fetch_id"
                ),
                batch_id,
            )

        run_concurrently(
            self.spark,
            lambda: append_new_rows(self.metrics, lookups_df.filter(is_valid)),
            lambda: append_new_rows(self.quarantine, lookups_df.filter(~is_valid)),
        )


class SnapshotFill(StreamJob):
    """Inserts the first response received for each new ticker into a snapshot, even if it is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seed = OverwriteTable(spark, f"{folder}/seed", _SNAPSHOT_SCHEMA)
        self._inserts = MergeOnReadTable(spark, f"{folder}/inserts", _SNAPSHOT_SCHEMA)

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialise from an existing snapshot. This is a no-op once the job has been seeded or has run."""
        if not self._inserts.versions():
            payloads_df = snapshot.sanitize_payloads(
                snapshot.deduplicate_by_ticker(snapshot_df)
            )
            self._seed.replace(
                payloads_df.withColumn("fetch_id", lit(None).cast("long")), number=0
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return each stored ticker with its sanitised payload and source ``fetch_id`` (null for seed rows)."""
        return self._seed.read().unionByName(self._inserts.read(before))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        responses_df = first_row_per_group(
            batch_df.select("ticker", *ARRIVAL_ORDER, "info_json"),
            ["ticker"],
            ARRIVAL_ORDER,
        )
        self._inserts.upsert(
            snapshot.sanitize_payloads(
                anti_join_stored(responses_df, self.read(batch_id), "ticker")
            ),
            batch_id,
        )


class ProviderHealthMonitor(StreamJob):
    """Maintains lookup counts by arrival hour so that outages and throttling are visible immediately.

    A run treats a failed lookup as an empty payload, so provider issues otherwise appear only as missing
    report rows. Each batch adds its new lookups to the hourly counts, including the current hour, so
    out-of-order and arbitrarily late files are supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counted = DatePartitionedTable(
            spark,
            f"{folder}/counted",
            _COUNTED_FETCHES_SCHEMA,
            "month",
            dated_by="arrival_date",
        )
        self.hours = MergeOnReadTable(
            spark, f"{folder}/hours", _HOURLY_COUNTS_SCHEMA, merge=_sum_counts_by_hour
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_micros = unix_micros("received_at")
        count_conditions = {
            "n_lookups": lit(True),
            "n_failed": col("info_json").isNull(),
            "n_throttled": col("error_type").eqNullSafe("rate_limited"),
            "n_late": arrival_micros - unix_micros("fetched_at") > MICROS_PER_HOUR,
        }
        lookups_df = batch_df.select(
            "fetch_id",
            to_utc_date(col("received_at")).alias("arrival_date"),
            timestamp_micros(
                arrival_micros - pmod(arrival_micros, lit(MICROS_PER_HOUR))
            ).alias("hour_start"),
            *[
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        lookups_df, batch_dates = materialize_with_aggregate(
            lookups_df.distinct(), collect_set("arrival_date")
        )
        new_df = materialize(
            anti_join_stored(
                lookups_df, self._counted.read(batch_dates, before=batch_id), "fetch_id"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._counted.append(new_df, batch_id),
            lambda: self.hours.upsert(
                _sum_counts_by_hour(new_df.select("hour_start", *count_conditions)),
                batch_id,
            ),
        )


def _sum_counts_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
