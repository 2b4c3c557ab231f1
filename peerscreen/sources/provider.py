"""Fetch provider payloads on the executors and append the responses to the feed."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from peerscreen.runtime import ship_module_with_tasks
from peerscreen.sources.folders import HadoopPath
from peerscreen.sources.inputs import read_input

# A provider client: takes a ticker and returns its payload, or raises.
Provider = Callable[[str], Mapping[str, Any] | None]

_RESPONSE_SCHEMA = "ticker string, fetched_at timestamp, received_at timestamp, error_type string, info_json string"

ship_module_with_tasks(__name__)


def fetch_into_feed(
    tickers: DataFrame, provider: Provider, feed_path: str, max_connections: int
) -> None:
    """Fetch each distinct ticker into the feed, with at most ``max_connections`` concurrent requests.

    A failed request is recorded with its exception type and no payload. Rows are appended only when
    the whole job commits, so a retried task repeats its requests but writes no duplicates.
    """
    spark, first_id = tickers.sparkSession, 0
    if HadoopPath(spark, feed_path).exists():
        first_id = (
            read_input(spark, "payload_feed", feed_path)
            .agg(F.max("fetch_id"))
            .first()[0]
            or 0
        ) + 1

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_type = pa.string()
        timestamp_type = pa.timestamp("us", "UTC")
        schema = pa.schema(
            dict(
                ticker=string_type,
                fetched_at=timestamp_type,
                received_at=timestamp_type,
                error_type=string_type,
                info_json=string_type,
            )
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _fetch_ticker(provider, ticker)
                    for ticker in batch["ticker"].to_pylist()
                ],
                schema,
            )

    distinct_tickers = (
        tickers.select("ticker")
        .dropna()
        .distinct()
        .repartition(max_connections, "ticker")
    )
    fetch_id = (monotonically_increasing_id() + first_id).alias("fetch_id")
    distinct_tickers.mapInArrow(fetch_batches, _RESPONSE_SCHEMA).select(
        fetch_id, "*"
    ).write.mode("append").parquet(feed_path)


def _fetch_ticker(provider: Provider, ticker: str) -> dict[str, Any]:
    response: dict[str, Any] = {
        "ticker": ticker,
        "fetched_at": datetime.now(timezone.utc),
    }
    try:
        response["info_json"] = json.dumps(
            dict(provider(ticker) or {}), ensure_ascii=False, default=_json_default
        )
    except Exception as exc:
        response["error_type"] = type(exc).__name__
    return response | {"received_at": datetime.now(timezone.utc)}


def _json_default(value: Any) -> Any:
    """Convert a value that is not JSON-serializable, such as a date or a NumPy value."""
    for method_name in ("isoformat", "tolist"):
        if hasattr(value, method_name):
            return getattr(value, method_name)()
    return str(value)
