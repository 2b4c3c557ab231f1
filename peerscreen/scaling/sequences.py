"""Running aggregates and run-length encoding for groups that are too large for one task.

The data is range-partitioned into evenly sized slices, so a large group spans many. Each slice is
processed independently, and only results that cross a slice boundary are merged afterwards. See
``ordering`` for the meaning of ``keys`` and ``order_by``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import join_null_safe
from peerscreen.scaling.ordering import SLICE_COLUMN

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with their range partition ID in ``SLICE_COLUMN``, and the number of slices.

    Spark samples to choose the range boundaries, so the result is materialized to keep them stable across reads.
    """
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    sliced, last_slice = materialize_with_aggregate(sliced, F.max(SLICE_COLUMN))
    return sliced, (last_slice or 0) + 1


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        return cls(value, F.sum, lambda a, b: coalesce(a + b, a, b))

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, greatest)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add running aggregates over the group's preceding rows, or its following rows if ``backwards``.

    The current row is excluded, and an empty frame yields null. Each slice is aggregated in its own
    window, then combined with the aggregate carried over from the preceding slices.
    """
    sliced, n_slices = slice_groups(df, keys, order_by)
    direction = desc if backwards else asc
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*map(direction, order_by))
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    carry_cols = {name: f"_carried_{name}" for name in aggregates}

    carry_df = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .withColumns(
            {
                carry_cols[name]: agg.aggregate(col(name)).over(preceding_slices)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_continues", count("*").over(preceding_slices) > 0)
        .filter("_continues")
        .select(*keys, SLICE_COLUMN, *carry_cols.values())
    )
    local_df = sliced.repartitionById(n_slices, SLICE_COLUMN).withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
    )
    # Only one group can cross each slice boundary, so `carry_df` has fewer rows than there are slices.
    return (
        join_null_safe(local_df, broadcast(carry_df), [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: agg.combine(col(name), col(carry_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        .drop(SLICE_COLUMN, *carry_cols.values())
    )


def run_length_encode(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of equal ``value_cols``, with ``run_length`` and ``next_start``.

    ``next_start`` holds the ``order_by`` columns of the next run's first row. Runs are detected within
    each slice. Only a slice's first and last runs can cross a boundary, so the per-group merge
    processes at most two rows per slice.
    """
    next_start = lit(None).cast(df.select(*order_by).schema)
    sliced, n_slices = slice_groups(df, keys, order_by)
    unit_runs = sliced.repartitionById(n_slices, SLICE_COLUMN).withColumns(
        {"run_length": lit(1), "next_start": next_start}
    )
    local_runs = materialize(
        _merge_runs(unit_runs, [*keys, SLICE_COLUMN], order_by, value_cols)
    )
    boundary_runs = _merge_runs(
        local_runs.filter("_at_edge"), keys, order_by, value_cols
    )
    return (
        local_runs.filter(~col("_at_edge"))
        .unionByName(boundary_runs)
        .drop(SLICE_COLUMN, "_at_edge")
    )


def _merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge consecutive runs with equal values. A run with a non-null ``next_start`` is known to end there."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    run_value = struct(*value_cols)
    is_continuation = (
        lag(run_value).over(window).eqNullSafe(run_value)
        & lag("next_start").over(window).isNull()
    )
    flagged = runs.withColumns(
        {
            "_starts": ~is_continuation,
            "_before": F.sum("run_length").over(window) - col("run_length"),
            "_all": F.sum("run_length").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            "_previous_ends": coalesce(
                lag("next_start").over(window), struct(*order_by)
            ),
        }
    )
    merged = flagged.filter("_starts").withColumns(
        {
            "run_length": coalesce(lead("_before").over(window), "_all")
            - col("_before"),
            "next_start": lead("_previous_ends").over(window),
        }
    )
    is_boundary_run = (col("_before") == 0) | col("next_start").isNull()
    return merged.withColumn("_at_edge", is_boundary_run).drop(
        "_starts", "_before", "_all", "_previous_ends"
    )
