"""Extract the five typed metrics from payloads.

Payloads are first parsed into an ``info`` struct of doubles, where null means a key is missing and
NaN means it is present but non-numeric. Each metric is taken from its first present key before
cleaning, so an invalid trailing value does not fall back to the forward value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, struct, when

from peerscreen.functions import json_text
from peerscreen.functions.numbers import finite_or_null, positive_or_null
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.projection import with_column_once

# The payload keys of each metric, in order of preference.
METRIC_KEYS: Mapping[str, tuple[str, ...]] = {
    "pe": ("trailingPE", "forwardPE"),
    "market_cap": ("marketCap",),
    "eps": ("trailingEps", "forwardEps"),
    "price_to_book": ("priceToBook",),
    "dividend_yield": ("dividendYield",),
}
METRICS = tuple(METRIC_KEYS)
PAYLOAD_KEYS = tuple(key for keys in METRIC_KEYS.values() for key in keys)
METRICS_SCHEMA = ", ".join(f"{metric} double" for metric in METRICS)


def with_parsed_info(
    payloads: DataFrame, keys: Sequence[str] = PAYLOAD_KEYS
) -> DataFrame:
    """Parse ``info_json`` into an ``info`` struct with a ``readable`` flag and the given keys as doubles."""
    numbers, info = _info_expressions(tuple(keys))
    return with_column_once(payloads, "info", numbers).withColumn("info", info)


@cache
def _info_expressions(keys: tuple[str, ...]) -> tuple[Column, Column]:
    fields = [get("info", i).alias(key) for i, key in enumerate(keys)]
    info = struct(col("info").isNotNull().alias("readable"), *fields)
    return json_text.extract_numbers(col("info_json"), keys), info


@cache
def raw_value(metric: str) -> Column:
    """Return the value of the metric's first key present in ``info``."""
    return coalesce(*[col(f"info.{key}").cast("double") for key in METRIC_KEYS[metric]])


@cache
def source_key(metric: str) -> Column:
    """Return the name of the payload key selected by ``raw_value``."""
    return coalesce(
        *[when(col(f"info.{key}").isNotNull(), key) for key in METRIC_KEYS[metric]]
    )


def clean_metric(metric: str, value: Column) -> Column:
    """Null out NaN and infinite values, as well as non-positive P/Es, which are meaningless for valuation."""
    return positive_or_null(value) if metric == "pe" else finite_or_null(value)


@cache
def metric_value(metric: str) -> Column:
    """Return the cleaned metric from ``info``, aliased to the metric name."""
    return clean_metric(metric, raw_value(metric)).alias(metric)


def has_no_metric() -> Column:
    """Return whether all metrics in ``info`` are null after cleaning."""
    return coalesce(*map(metric_value, METRICS)).isNull()


def extract_payload_metrics(
    payloads: DataFrame, *keep_columns: Column | str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return ``keep_columns`` and the metrics extracted from each row's ``info_json``."""
    keys = [key for metric in metrics for key in METRIC_KEYS[metric]]
    return with_parsed_info(payloads, keys).select(
        *keep_columns, *map(metric_value, metrics)
    )


def explode_metric_keys(payloads: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per metric ``payload_key`` present in each payload, with null for non-numeric values."""
    parsed = with_parsed_info(payloads).select(*keep_columns, "info.*")
    unpivoted = parsed.unpivot(
        list(keep_columns), list(PAYLOAD_KEYS), "payload_key", "raw"
    ).filter("raw IS NOT NULL")
    return unpivoted.select(
        *keep_columns, "payload_key", finite_or_null(col("raw")).alias("metric_value")
    )


def extract_typed_metrics(payloads: DataFrame, *keep_columns: str) -> DataFrame:
    """Extract metrics from an already typed ``info`` struct and count the values nulled by cleaning."""
    nulled_flags = [
        (raw_value(m).isNotNull() & metric_value(m).isNull()).cast("long")
        for m in METRICS
    ]
    return payloads.select(
        *keep_columns, *map(metric_value, METRICS), sum(nulled_flags).alias("n_cleaned")
    )


def join_company_metrics(companies: DataFrame, ticker_metrics: DataFrame) -> DataFrame:
    """Left join companies to their metrics on ticker, leaving nulls for unmatched companies."""
    metric_columns = [metric for metric in METRICS if metric in ticker_metrics.columns]
    metrics_lookup = ticker_metrics.filter(col("ticker").isNotNull()).select(
        "ticker", *metric_columns
    )
    return join_lookup(companies, metrics_lookup, ["ticker"], "left")


def unpivot_metrics(df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Unpivot metrics into ``metric_name`` and ``metric_value``, with one row per non-null metric."""
    unpivoted = df.unpivot(
        list(keep_columns), list(METRICS), "metric_name", "metric_value"
    )
    return unpivoted.filter(col("metric_value").isNotNull())
