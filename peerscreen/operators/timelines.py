"""Per-ticker time series: validity periods, failure streaks, rolling statistics and threshold crossings.

The feed can be heavily skewed toward one ticker, so none of these uses a window partitioned by ticker alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    struct,
    unix_micros,
    when,
)

from peerscreen.functions.dates import MICROS_PER_HOUR
from peerscreen.operators.lookups import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    get_usable_lookups,
    parse_feed,
)
from peerscreen.operators.metrics import METRICS, extract_payload_metrics
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.ordering import last_row_per_group
from peerscreen.scaling.sequences import RunningAggregate, running, run_length_encode
from peerscreen.scaling.trailing import add_rolling_stats

_TICKER_KEY = ("ticker",)


def get_pe_readings(feed: DataFrame) -> DataFrame:
    """Return the deduplicated lookups with a non-null P/E."""
    lookups = extract_payload_metrics(
        feed, "fetch_id", "ticker", "fetched_at", "received_at", metrics=["pe"]
    )
    return lookups.filter(col("pe").isNotNull()).distinct()


def find_failure_streaks(feed: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive unusable lookups per ticker, with the fetch time of the next usable one.

    Lookups belong to the same streak exactly when they share the next usable lookup, so it is the grouping key.
    """
    lookups = parse_feed(feed).select("ticker", *FETCH_ORDER, "outcome").distinct()
    is_usable = col("outcome") == "good"
    recovery = {"recovery": RunningAggregate.min(when(is_usable, struct(*FETCH_ORDER)))}
    unusable = running(
        lookups, _TICKER_KEY, FETCH_ORDER, recovery, backwards=True
    ).filter(~is_usable)
    streaks = unusable.groupBy("ticker", "recovery").agg(
        F.min(struct(*FETCH_ORDER)).alias("first"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("n_lookups"),
        count_if(col("outcome") == "failed").alias("n_failed"),
    )
    return streaks.filter(col("n_lookups") >= min_length).select(
        col("first.fetch_id").alias("first_fetch_id"),
        "ticker",
        col("first.fetched_at").alias("started_at"),
        "ended_at",
        "n_lookups",
        "n_failed",
        col("recovery.fetched_at").alias("recovered_at"),
    )


def build_metric_periods(feed: DataFrame) -> DataFrame:
    """Build validity periods (SCD Type 2) from each ticker's consecutive usable lookups with identical metrics."""
    lookups = (
        get_usable_lookups(feed).select("ticker", *FETCH_ORDER, *METRICS).distinct()
    )
    periods = run_length_encode(lookups, _TICKER_KEY, FETCH_ORDER, METRICS)
    return periods.select(
        "fetch_id",
        "ticker",
        col("fetched_at").alias("valid_from"),
        col("next_start.fetched_at").alias("valid_to"),
        *METRICS,
        col("run_length").alias("n_lookups"),
    )


def trailing_pe(feed: DataFrame, window_hours: int = 720) -> DataFrame:
    """Return each P/E reading with its ticker's rolling count, min, max and mean over ``window_hours``."""
    readings = (
        get_pe_readings(feed)
        .drop("received_at")
        .withColumn("micros", unix_micros("fetched_at"))
    )
    rolling_stats = add_rolling_stats(
        readings, "ticker", "micros", "pe", window_hours * MICROS_PER_HOUR
    )
    avg_pe = col("total") / col("n")
    return rolling_stats.select(
        "fetch_id",
        "ticker",
        "fetched_at",
        "pe",
        col("n").alias("n_readings"),
        col("low").alias("low_pe"),
        col("high").alias("high_pe"),
        avg_pe.alias("avg_pe"),
        (col("pe") / avg_pe).alias("pe_to_avg"),
    )


def last_accepted(readings: DataFrame) -> DataFrame:
    """Return the last reading that ``detect_pe_crossings`` would accept for each ticker."""
    return last_row_per_group(
        readings.withColumn("standing", _acceptance_order()), _TICKER_KEY, ["standing"]
    ).drop("standing")


def detect_pe_crossings(
    readings: DataFrame, prior_state: DataFrame, threshold: float
) -> DataFrame:
    """Return the accepted readings whose P/E crossed ``threshold`` since the previous accepted reading.

    Readings are processed in arrival order and accepted only if fetched later than all preceding
    ones, so duplicates and out-of-order readings are ignored.
    ``prior_state`` holds each ticker's ``last_accepted`` reading from earlier batches.
    """
    df = running(
        readings,
        _TICKER_KEY,
        ARRIVAL_ORDER,
        {"accepted": RunningAggregate.max(_acceptance_order())},
    )
    df = join_lookup(
        df,
        prior_state.select("ticker", _acceptance_order().alias("remembered")),
        _TICKER_KEY,
        "left",
    )
    df = df.withColumn("accepted", greatest("accepted", "remembered"))
    is_below = col("pe") < threshold
    was_below = col("accepted.pe") < threshold
    return df.filter(
        (col("fetched_at") > col("accepted.fetched_at")) & (is_below != was_below)
    ).select(
        "fetch_id",
        "ticker",
        "fetched_at",
        when(is_below, "below").otherwise("back").alias("direction"),
        col("accepted.pe").alias("previous_pe"),
        "pe",
    )


def _acceptance_order() -> Column:
    """Return a sort key whose maximum is the last accepted reading: latest fetch, then earliest arrival."""
    tiebreakers = [bitwise_not(unix_micros("received_at")), bitwise_not("fetch_id")]
    return struct("fetched_at", *tiebreakers, "pe")
