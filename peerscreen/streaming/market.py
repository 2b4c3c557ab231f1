"""Streaming jobs for market data: latest metrics, live screens, daily aggregates and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, lit, unix_micros

from peerscreen.functions.dates import MICROS_PER_HOUR, to_utc_date
from peerscreen.operators.lookups import (
    FETCH_ORDER,
    get_usable_lookups,
    latest_per_ticker,
    parse_feed,
)
from peerscreen.operators.metrics import METRICS_SCHEMA, join_company_metrics
from peerscreen.operators.reports import LONG_SCHEMA
from peerscreen.operators.screens import run_screens
from peerscreen.operators.strategies import (
    BUILT_IN,
    DEFAULT_SCREENS,
    ScreenSpec,
    Strategies,
)
from peerscreen.operators.timelines import (
    last_accepted,
    detect_pe_crossings,
    get_pe_readings,
)
from peerscreen.runtime import run_concurrently, materialize, materialize_with_aggregate
from peerscreen.scaling.joins import (
    join_lookup,
    materialize_and_measure,
    prefilter_by_keys,
    anti_join_stored,
)
from peerscreen.scaling.ordering import first_row_per_group, last_row_per_group
from peerscreen.sources.inputs import SCHEMAS
from peerscreen.sources.stored import (
    AppendOnlyTable,
    DatePartitionedTable,
    OverwriteTable,
    MergeOnReadTable,
)
from peerscreen.streaming.job import StreamJob

_READING_SCHEMA = "ticker string, fetch_id bigint, fetched_at timestamp"
_ACCEPTED_READING_SCHEMA = f"{_READING_SCHEMA}, received_at timestamp, pe double"
_ALERT_SCHEMA = "fetch_id bigint, ticker string, fetched_at timestamp, direction string, previous_pe double, pe double"
_DAILY_READING_SCHEMA = (
    f"fetch_date date, industry string, {_READING_SCHEMA}, pe double, market_cap double"
)
_DAILY_STATS_SCHEMA = "fetch_date date, industry string, n_tickers bigint, n_pe bigint, avg_pe double, total_cap double, batch bigint"


class LatestMetrics(StreamJob):
    """Maintains the latest usable metrics for each ticker, regardless of lookup arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_READING_SCHEMA}, price double, {METRICS_SCHEMA}"
        self.latest = MergeOnReadTable(
            spark, f"{folder}/latest", schema, merge=latest_per_ticker
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(
            latest_per_ticker(get_usable_lookups(batch_df).drop("received_at")),
            batch_id,
        )


class LiveScreen(LatestMetrics):
    """Republishes the long-format report after every batch.

    A single P/E change affects the industry mean and therefore every relative rank, so screens are
    recomputed from the latest metrics table rather than updated incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        companies_df: DataFrame,
        specs: tuple[ScreenSpec, ...] = DEFAULT_SCREENS,
        registry: Strategies = BUILT_IN,
    ):
        super().__init__(spark, folder)
        registry.check(specs)
        self._companies = companies_df
        self._specs = specs
        self._registry = registry
        self.report = OverwriteTable(spark, f"{folder}/report", LONG_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        metrics_df = join_company_metrics(self._companies, self.latest.read())
        self.report.replace(
            run_screens(metrics_df, self._specs, self._registry), batch_id
        )


class IndustryDaily(StreamJob):
    """Maintains daily P/E and market cap aggregates by industry, routing late lookups to a separate table.

    Only the latest reading per ticker and day is counted. Each batch appends its readings and then
    recomputes the aggregates for the affected dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        companies_df: DataFrame,
        max_delay_hours: int = 24,
    ):
        super().__init__(spark, folder)
        listings_df = companies_df.select("row_ord", "ticker", "industry")
        self._industries = materialize_and_measure(
            first_row_per_group(listings_df, ["ticker"], ["row_ord"]).drop("row_ord")
        )
        self._max_delay = max_delay_hours * MICROS_PER_HOUR
        self._readings = DatePartitionedTable(
            spark, f"{folder}/readings", _DAILY_READING_SCHEMA, "month"
        )
        self._figures = MergeOnReadTable(
            spark,
            f"{folder}/figures",
            _DAILY_STATS_SCHEMA,
            merge=_get_latest_daily_stats,
        )
        self.late = DatePartitionedTable(
            spark,
            f"{folder}/late",
            f"{SCHEMAS['payload_feed']}, fetch_date date",
            "month",
        )

    def read(self) -> DataFrame:
        """Return the aggregates for all days so far, including incomplete days."""
        return self._figures.read().drop("batch")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("fetch_date", to_utc_date(col("fetched_at")))
        is_late = (
            unix_micros("received_at") - unix_micros("fetched_at") > self._max_delay
        )
        run_concurrently(
            self.spark,
            lambda: self._set_aside(dated_df.filter(is_late), batch_id),
            lambda: self._count(dated_df.filter(~is_late), batch_id),
        )

    def _set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        late_df, batch_dates = materialize_with_aggregate(
            late_df.distinct(), collect_set("fetch_date")
        )
        self.late.append(
            anti_join_stored(
                late_df, self.late.read(batch_dates, before=batch_id), "fetch_id"
            ),
            batch_id,
        )

    def _count(self, on_time_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["fetch_date", "ticker"]
        valid_df = parse_feed(on_time_df, amounts={}).filter(col("outcome") == "good")
        readings_df = last_row_per_group(
            valid_df.select(*dedup_keys, *FETCH_ORDER, "pe", "market_cap"),
            dedup_keys,
            FETCH_ORDER,
        )
        readings_df, batch_dates = materialize_with_aggregate(
            readings_df, collect_set("fetch_date")
        )
        self._readings.append(
            join_lookup(readings_df, self._industries, ["ticker"]), batch_id
        )

        latest_df = last_row_per_group(
            self._readings.read(batch_dates), dedup_keys, FETCH_ORDER
        )
        stats_df = latest_df.groupBy("fetch_date", "industry").agg(
            count("*").alias("n_tickers"),
            count("pe").alias("n_pe"),
            avg("pe").alias("avg_pe"),
            F.sum("market_cap").alias("total_cap"),
        )
        self._figures.upsert(
            stats_df.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )


def _get_latest_daily_stats(figures: DataFrame) -> DataFrame:
    return last_row_per_group(figures, ["fetch_date", "industry"], ["batch"])


class PeAlerts(StreamJob):
    """Appends an alert whenever a ticker's P/E crosses the threshold in either direction."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 10.0):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._accepted = MergeOnReadTable(
            spark, f"{folder}/accepted", _ACCEPTED_READING_SCHEMA, merge=last_accepted
        )
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = materialize(get_pe_readings(batch_df))
        latest_df = materialize(last_accepted(readings_df))
        previous_state_df = prefilter_by_keys(
            self._accepted.read(before=batch_id), latest_df.select("ticker")
        )
        self.alerts.append(
            detect_pe_crossings(readings_df, previous_state_df, self._threshold),
            batch_id,
        )
        self._accepted.upsert(latest_df, batch_id)
