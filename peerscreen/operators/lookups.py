"""Process the provider's feed of lookup responses, which includes duplicates, failures and late arrivals.

When all lookups are needed, payloads are parsed map-side so only numbers are shuffled. When only the latest per
ticker is needed, it is selected first, so one payload per ticker and partition is shuffled and fewer are parsed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from peerscreen.functions.numbers import positive_or_null
from peerscreen.operators.metrics import (
    METRICS,
    PAYLOAD_KEYS,
    has_no_metric,
    metric_value,
    source_key,
    with_parsed_info,
)
from peerscreen.scaling.joins import materialize_and_measure, prefilter_by_keys
from peerscreen.scaling.ordering import last_row_per_group

FETCH_ORDER = ("fetched_at", "fetch_id")
ARRIVAL_ORDER = ("received_at", "fetch_id")

# Mappings from output column name to payload key for per-share amounts.
PRICE = {"price": "currentPrice"}
DIVIDEND_RATE = {"dividend_rate": "dividendRate"}


def parse_feed(feed: DataFrame, amounts: Mapping[str, str] = PRICE) -> DataFrame:
    """Add the metrics, their source keys, ``amounts`` and an ``outcome`` to each feed row.

    The outcome is ``failed`` for a null payload, ``unreadable`` for a malformed one, ``empty`` if it
    has no metrics, and ``good`` otherwise. Non-positive amounts are set to null.
    """
    outcome = (
        when(col("info_json").isNull(), "failed")
        .when(~col("info.readable"), "unreadable")
        .when(has_no_metric(), "empty")
        .otherwise("good")
    )
    return with_parsed_info(feed, [*PAYLOAD_KEYS, *amounts.values()]).select(
        *feed.columns,
        outcome.alias("outcome"),
        *map(metric_value, METRICS),
        *[
            positive_or_null(col(f"info.{key}")).alias(name)
            for name, key in amounts.items()
        ],
        source_key("pe").alias("pe_key"),
        source_key("eps").alias("eps_key"),
    )


def get_usable_lookups(
    feed: DataFrame, amounts: Mapping[str, str] = PRICE
) -> DataFrame:
    """Return the usable lookups with their metrics and ``amounts``. Duplicates are not removed."""
    usable_lookups = parse_feed(feed, amounts).filter(col("outcome") == "good")
    return usable_lookups.select(
        "fetch_id", "ticker", "fetched_at", "received_at", *amounts, *METRICS
    )


def latest_per_ticker(lookups: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each ticker."""
    return last_row_per_group(lookups, ["ticker"], FETCH_ORDER)


def get_latest_payloads(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return ``ticker`` and ``info_json`` from the latest lookup for each of the distinct ``tickers``.

    Failed lookups are included, matching the behavior of a live provider request. Tickers with no
    lookups get a null payload.
    """
    tickers = materialize_and_measure(tickers)
    lookups = prefilter_by_keys(
        feed.select("ticker", *FETCH_ORDER, "info_json"), tickers
    )
    return tickers.join(
        latest_per_ticker(lookups).select("ticker", "info_json"), "ticker", "left"
    )
