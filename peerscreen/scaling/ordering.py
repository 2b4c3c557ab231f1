"""First row, last row, top-k and row numbering per group, without sending a whole group to one task.

``keys`` lists the grouping columns and may be empty. ``order_by`` lists the sort columns (ascending,
nulls first), which together must uniquely identify a row within its group.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup

SLICE_COLUMN = "_slice"
MAX_MERGED_TOP_K = 50_000

_SEQUENCE_COLUMN = "_sequence"
_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
_group_limit_lock = threading.Lock()


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's first row plus any group ``aggregates``. Partially aggregates before the shuffle."""
    return _select_row_per_group(df, keys, order_by, min_by, aggregates)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's last row plus any group ``aggregates``. Partially aggregates before the shuffle."""
    return _select_row_per_group(df, keys, order_by, max_by, aggregates)


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = selector(struct(*value_cols), struct(*order_by)).alias("_chosen")
    aggregated = df.groupBy(*keys).agg(selected_row, *aggregates)
    return aggregated.select(*keys, "_chosen.*", *aggregated.columns[len(keys) + 1 :])


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in a ``rank`` column.

    Each input partition is limited to ``k`` rows per group before the shuffle. Falls back to numbering
    all rows and filtering only when ``k`` is too large for one task to merge.
    """
    if k > MAX_MERGED_TOP_K:
        return number_rows(df, keys, order_by).filter(col("rank") <= k)
    if not keys:
        # Each partition keeps a heap of k rows, so the window below sees no more than k.
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("long")
    )
    return _with_group_limit(top_rows, k) if keys else top_rows


def _with_group_limit(top_rows: DataFrame, k: int) -> DataFrame:
    """Ensure window group limit pushdown, materializing under a raised threshold if ``k`` exceeds the configured one."""
    conf = top_rows.sparkSession.conf
    with _group_limit_lock:
        original_threshold = conf.get(_GROUP_LIMIT_THRESHOLD_KEY)
        if k <= int(original_threshold):
            return top_rows
        conf.set(_GROUP_LIMIT_THRESHOLD_KEY, k)
        try:
            return materialize(top_rows)
        finally:
            conf.set(_GROUP_LIMIT_THRESHOLD_KEY, original_threshold)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in one range shuffle. ``size`` names an optional group size column."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_sliced_rows(
        sorted_df.withColumn(SLICE_COLUMN, spark_partition_id()),
        keys,
        row_number_col,
        size,
    )


def number_sliced_rows(
    df: DataFrame, keys: Sequence[str], row_number_col: str, size: str | None = None
) -> DataFrame:
    """Number presorted rows. Each slice (``SLICE_COLUMN``) of a group must be contiguous in one partition.

    A row's number is its position in its slice plus the row counts of the preceding slices. Only those
    counts are shuffled.
    """
    df = materialize(df.withColumn(_SEQUENCE_COLUMN, monotonically_increasing_id()))
    slice_stats = df.groupBy(*keys, SLICE_COLUMN).agg(
        count("*").alias("_n"), F.max(_SEQUENCE_COLUMN).alias("_last")
    )
    # This window sees one row per slice, even without any keys.
    group_window = Window.partitionBy(*keys)
    offsets = slice_stats.select(
        *keys,
        SLICE_COLUMN,
        (F.sum("_n").over(group_window.orderBy(SLICE_COLUMN)) - col("_last")).alias(
            row_number_col
        ),
        *([F.sum("_n").over(group_window).alias(size)] if size else []),
    )
    numbered = join_lookup(df, offsets, [*keys, SLICE_COLUMN]).withColumn(
        row_number_col, col(row_number_col) + col(_SEQUENCE_COLUMN)
    )
    return numbered.drop(SLICE_COLUMN, _SEQUENCE_COLUMN)
