"""Parse JSON run records into a typed DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    from_json,
    json_array_length,
    lit,
    struct,
    when,
)

from peerscreen.functions import json_text
from peerscreen.functions.dates import parse_iso_timestamp
from peerscreen.runtime import materialize
from peerscreen.scaling.projection import with_column_once
from peerscreen.scaling.sequences import RunningAggregate, running

# Maps each output column to its JSON path and expected type.
RECORD_SCHEMA: Mapping[str, tuple[str, str]] = {
    "status": ("status", "string"),
    "start_utc": ("start_utc", "timestamp"),
    "duration_seconds": ("duration_seconds", "double"),
    "profile_id": ("config.profile_id", "bigint"),
    "cache_enabled": ("config.cache_enabled", "boolean"),
    "tickers_loaded": ("counts.tickers_loaded", "bigint"),
    "selected_rows": ("counts.selected_rows", "bigint"),
    "error_type": ("error.type", "string"),
    "error_message": ("error.message", "string"),
    "n_outputs": ("output_files", "length"),
}

_TOP_LEVEL_KEYS = list(
    dict.fromkeys(path.partition(".")[0] for path, _ in RECORD_SCHEMA.values())
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record_json`` into the ``RECORD_SCHEMA`` columns, keeping ``run_id``.

    A value of the wrong JSON type nulls only its own column. A malformed record gets the status
    ``unreadable`` and nulls in all other parsed columns.
    """
    members = json_text.extract_raw_values(col("record_json"), _TOP_LEVEL_KEYS)
    raw = struct(
        *[_extract_field(path).alias(name) for name, (path, _) in RECORD_SCHEMA.items()]
    )
    parsed = with_column_once(with_column_once(records, "members", members), "raw", raw)
    columns = {
        name: _cast_raw_value(col("raw")[name], field_type)
        for name, (_, field_type) in RECORD_SCHEMA.items()
    }
    columns["status"] = when(col("members").isNull(), "unreadable").otherwise(
        columns["status"]
    )
    return parsed.withColumns(columns).select("run_id", *columns)


def _extract_field(path: str) -> Column:
    outer, _, inner = path.partition(".")
    raw = col("members")[_TOP_LEVEL_KEYS.index(outer)]
    return (
        when(raw.startswith("{"), from_json(raw, f"{inner} string")[inner])
        if inner
        else raw
    )


def _cast_raw_value(raw: Column, field_type: str) -> Column:
    if field_type == "string":
        return json_text.string_value(raw)
    if field_type == "timestamp":
        return parse_iso_timestamp(json_text.string_value(raw))
    if field_type == "boolean":
        return when(raw.isin("true", "false"), raw == "true")
    if field_type == "length":
        return when(raw.startswith("["), json_array_length(raw).cast("long"))
    if field_type == "double":
        # Bare NaN and Infinity literals are extracted as quoted strings.
        return btrim(raw, lit('"')).try_cast("double")
    return raw.try_cast(field_type)


def with_last_success(runs: DataFrame) -> DataFrame:
    """Add ``last_success_at``: the latest start time of a successful run strictly before each run's start.

    Each successful run emits a marker row that sorts after all runs with the same timestamp. The
    result is the running maximum of these markers.
    """
    runs = materialize(runs)
    successes = runs.filter((col("status") == "success") & col("start_utc").isNotNull())
    markers = successes.select("run_id", "start_utc", col("start_utc").alias("marker"))
    events = runs.unionByName(markers, allowMissingColumns=True)
    with_running_max = running(
        events,
        [],
        ["start_utc", "marker", "run_id"],
        {"last_success_at": RunningAggregate.max(col("marker"))},
    )
    return with_running_max.filter(col("marker").isNull()).select(
        *runs.columns, "last_success_at"
    )
