"""Rolling count, sum, min and max over a trailing time window, in linear time for a key of any size.

Spark recomputes a sliding frame for every row, which is quadratic, and uses one task per key. That
is the cheapest approach for keys with few rows, and is used only for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, pmod, struct, when

from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup, materialize_and_measure
from peerscreen.scaling.sequences import RunningAggregate, running

MAX_SLIDING_ROWS = 256

_AGGREGATES = {
    "n": RunningAggregate.sum,
    "total": RunningAggregate.sum,
    "low": RunningAggregate.min,
    "high": RunningAggregate.max,
}


def add_rolling_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    span: int,
    max_sliding_rows: int = MAX_SLIDING_ROWS,
) -> DataFrame:
    """Add ``n``, ``total``, ``low`` and ``high`` of the key's values from ``time_col - span`` to ``time_col``.

    ``time_col`` must be an integer column. Both window bounds are inclusive.
    """
    df = materialize(df)
    hot_keys = materialize_and_measure(
        df.groupBy(key).count().filter(col("count") > max_sliding_rows).select(key)
    )
    aggregates = {
        "n": count(value_col),
        "total": F.sum(value_col),
        "low": F.min(value_col),
        "high": F.max(value_col),
    }

    window = Window.partitionBy(key).orderBy(time_col).rangeBetween(-span, 0)
    small_key_rows = join_lookup(df, hot_keys, [key], "left_anti")
    small_key_rows = small_key_rows.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )

    hot_key_rows = join_lookup(df, hot_keys, [key], "left_semi")
    timestamp_stats = hot_key_rows.groupBy(key, time_col).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return small_key_rows.unionByName(
        join_lookup(
            hot_key_rows,
            _compute_rolling_stats_by_block(timestamp_stats, key, time_col, span),
            [key, time_col],
        )
    )


def _compute_rolling_stats_by_block(
    timestamp_stats: DataFrame, key: str, time_col: str, span: int
) -> DataFrame:
    """Compute each timestamp's rolling statistics from running aggregates, without subtraction.

    Time is split into blocks of length ``span``, so every window covers one block boundary. Its two
    parts are running aggregates that start at that boundary, one forward and one backward. Each
    timestamp contributes its values to an aggregate in each direction, and queries the backward
    aggregate at the start of its window.
    """
    offset = pmod(col(time_col), lit(span))
    boundary = col(time_col) - offset

    def build_event(
        start: Column, forward: bool, distance: Column, is_update: bool
    ) -> Column:
        return struct(
            start.alias("_start"),
            lit(forward).alias("_ahead"),
            distance.alias("_distance"),
            lit(not is_update).alias("_only_asks"),
            *[when(lit(is_update), col(name)).alias(name) for name in _AGGREGATES],
        )

    events = array(
        build_event(boundary, forward=True, distance=offset, is_update=True),
        build_event(
            boundary + span, forward=False, distance=span - offset, is_update=True
        ),
        build_event(boundary, forward=False, distance=span - offset, is_update=False),
    )
    keys = [key, "_start", "_ahead"]
    order_by = ["_distance", "_only_asks"]
    aggregates = {name: factory(col(name)) for name, factory in _AGGREGATES.items()}
    preceding_aggregates = {f"_earlier_{name}": agg for name, agg in aggregates.items()}
    running_stats = running(
        timestamp_stats.select(key, time_col, inline(events)),
        keys,
        order_by,
        preceding_aggregates,
    )
    partial_stats = running_stats.filter(col("_ahead") | col("_only_asks"))
    return partial_stats.groupBy(key, time_col).agg(
        *[
            agg.aggregate(agg.combine(agg.value, col(f"_earlier_{name}"))).alias(name)
            for name, agg in aggregates.items()
        ]
    )
