"""Read, extend and update a snapshot.

``snapshot`` is always the raw snapshot as read from storage: ``row_ord``, ``ticker`` and ``info_json``.
It may contain duplicate tickers and malformed payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from peerscreen.functions import json_text, sanitizing
from peerscreen.operators.lookups import (
    FETCH_ORDER,
    get_latest_payloads,
    latest_per_ticker,
    parse_feed,
)
from peerscreen.operators.metrics import (
    METRICS,
    has_no_metric,
    extract_payload_metrics,
    with_parsed_info,
)
from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_aggregated, prefilter_by_keys
from peerscreen.scaling.ordering import last_row_per_group, number_rows
from peerscreen.scaling.projection import with_column_once


def deduplicate_by_ticker(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the last row written for each non-null ticker, even if its payload is malformed."""
    return last_row_per_group(
        df.filter(col("ticker").isNotNull()), ["ticker"], ["row_ord"], *aggregates
    )


def scan_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return each ticker's payload (``{}`` if unreadable), key count and stored row count."""
    deduplicated = deduplicate_by_ticker(snapshot, count("*").alias("n_rows"))
    payload = col("info_json")
    return (
        with_column_once(deduplicated, "readable", json_text.is_valid_object(payload))
        .withColumn(
            "info_json",
            when(col("readable"), payload).otherwise(json_text.EMPTY_OBJECT),
        )
        .select(
            "ticker",
            "info_json",
            "readable",
            json_text.count_keys(payload).alias("n_keys"),
            "n_rows",
        )
    )


def extract_stored_metrics(
    snapshot: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Extract each ticker's metrics, parsing before deduplication to avoid shuffling payloads."""
    return deduplicate_by_ticker(
        extract_payload_metrics(snapshot, "row_ord", "ticker", metrics=metrics)
    ).drop("row_ord")


def with_key_count_and_metrics(
    payloads: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add the top-level key count, ``n_keys``, and the given metrics to each readable payload."""
    n_keys = json_text.count_keys(col("info_json")).alias("n_keys")
    return extract_payload_metrics(payloads, *payloads.columns, n_keys, metrics=metrics)


def sanitize_payloads(payloads: DataFrame) -> DataFrame:
    """Convert ``info_json`` to strict JSON: unreadable payloads become ``{}`` and non-finite values null."""
    return payloads.withColumn("info_json", sanitizing.sanitize(col("info_json")))


def sanitize_payloads_with_count(payloads: DataFrame) -> DataFrame:
    """Like ``sanitize_payloads``, but also add ``n_nulled``, the number of values replaced with null."""
    fragments = sanitizing.split_on_non_finite(col("info_json"))
    output_cols = {
        "info_json": sanitizing.join_json_fragments(col("_pieces")),
        "n_nulled": sanitizing.count_nulled(col("_pieces")),
    }
    return (
        with_column_once(payloads, "_pieces", fragments)
        .withColumns(output_cols)
        .drop("_pieces")
    )


def enrich_companies(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add a ``cached`` flag and the full payload (``{}`` if missing) to each company."""
    payload = json_text.object_or_empty(col("info_json")).alias("_payload")
    joined = join_aggregated(
        companies,
        snapshot,
        lambda df: deduplicate_by_ticker(df).select("ticker", payload),
        "ticker",
    )
    return joined.select(
        *companies.columns,
        col("_payload").isNotNull().alias("cached"),
        coalesce("_payload", lit(json_text.EMPTY_OBJECT)).alias("info_json"),
    )


def find_cache_misses(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return listed tickers missing from the snapshot. A stored ``{}`` is a cache hit and is not refetched."""
    listed = (
        companies.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min("row_ord").alias("first_row_ord"), count("*").alias("n_listed"))
    )
    hits = snapshot.select("ticker", lit(True).alias("hit")).distinct()
    return listed.join(hits, "ticker", "left").filter(col("hit").isNull()).drop("hit")


def build_refetch_queue(
    companies: DataFrame, snapshot: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return listed tickers with no stored metrics, numbered by refetch priority.

    A stored ``{}`` never expires, so one failed lookup would permanently exclude a company from the
    screens. ``reason`` is ``not_cached``, ``unreadable`` or ``empty``. Tickers never requested come
    first, then the least recently requested, and finally those the provider reported as ``not_found``.
    """
    reason = (
        when(~col("info.readable"), "unreadable")
        .when(has_no_metric(), "empty")
        .otherwise("usable")
    )
    cache_status = deduplicate_by_ticker(
        with_parsed_info(snapshot).select("row_ord", "ticker", reason.alias("reason"))
    )
    listed = companies.select("ticker").dropna().distinct()
    to_refetch = (
        listed.join(cache_status, "ticker", "left")
        .fillna({"reason": "not_cached"})
        .filter("reason != 'usable'")
    )
    to_refetch = materialize(to_refetch.select("ticker", "reason"))

    attempts = prefilter_by_keys(
        feed.select("ticker", *FETCH_ORDER, "error_type"), to_refetch.select("ticker")
    )
    queue = to_refetch.join(latest_per_ticker(attempts), "ticker", "left").select(
        "ticker",
        "reason",
        col("fetched_at").alias("last_asked_at"),
        col("error_type").alias("last_error"),
        col("error_type").eqNullSafe("not_found").alias("is_unknown"),
    )
    return number_rows(
        queue, [], ["is_unknown", "last_asked_at", "ticker"], "queue_pos"
    ).drop("is_unknown")


def resolve_cache_misses(cache_misses: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest raw response per missing ticker; ``origin`` is ``fetched``, or ``empty`` if unreadable."""
    origin = when(json_text.is_valid_object(col("info_json")), "fetched").otherwise(
        "empty"
    )
    return get_latest_payloads(feed, cache_misses).withColumn("origin", origin)


def plan_upserts(
    companies: DataFrame, snapshot: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each ticker's merge action and resulting payload for a snapshot refresh.

    A listed ticker is upserted with its latest usable response (``updated`` or ``inserted``); without
    one, its stored payload is ``kept``. A stored ticker that is no longer listed is ``deleted``.
    """
    usable = parse_feed(feed).filter(col("outcome") == "good")
    responses = latest_per_ticker(
        usable.select("ticker", *FETCH_ORDER, col("info_json").alias("answer"))
    )
    listed = (
        companies.select("ticker").dropna().distinct().withColumn("listed", lit(True))
    )
    joined = listed.join(responses, "ticker", "left").join(
        deduplicate_by_ticker(snapshot), "ticker", "full"
    )
    is_stored = col("row_ord").isNotNull()
    has_response = col("fetch_id").isNotNull()
    action = (
        when(col("listed").isNull(), "deleted")
        .when(~is_stored, "inserted")
        .when(has_response, "updated")
        .otherwise("kept")
    )
    return joined.filter(is_stored | has_response).select(
        "ticker",
        action.alias("action"),
        "fetch_id",
        coalesce("answer", "info_json").alias("info_json"),
    )


def detect_metric_drift(cached: DataFrame, live: DataFrame) -> DataFrame:
    """Return the metrics that differ between each ticker's ``cached`` and ``live`` rows, with the change type."""
    joined = cached.withColumnsRenamed(
        {metric: f"cached_{metric}" for metric in METRICS}
    ).join(live, "ticker")
    pairs = [
        struct(
            lit(metric).alias("metric_name"),
            col(f"cached_{metric}").alias("cached_value"),
            col(metric).alias("live_value"),
        )
        for metric in METRICS
    ]
    before = col("cached_value")
    after = col("live_value")
    change = (
        when(before.isNull(), "gained")
        .when(after.isNull(), "lost")
        .when(after > before, "up")
    )
    return (
        joined.select("ticker", "fetched_at", inline(array(*pairs)))
        .filter(~before.eqNullSafe(after))
        .select(
            "ticker",
            "metric_name",
            before,
            after,
            change.otherwise("down").alias("change"),
            "fetched_at",
        )
    )
