"""Exact medians for groups of any size.

Spark's ``median`` keeps a count for every distinct value of a group in one task. Clamping values to
a range that contains the middle values preserves the median but collapses everything outside the
range to its two bounds. The range is therefore narrowed with quantile sketches until few distinct
values remain, and only then is ``median`` computed. No pass shuffles the input rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    raise_error,
    struct,
    try_divide,
    when,
)

from peerscreen.scaling.joins import join_lookup

MAX_DISTINCT_VALUES = 100_000

_NUM_QUANTILES = 1000
_SKETCH_ACCURACY = 5 * _NUM_QUANTILES
# A new range spans four quantile steps, plus the sketch's error at both ends.
_NARROWING_FACTOR = _NUM_QUANTILES // 5


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_columns: Mapping[str, str],
    *extra_aggs: Column,
    max_distinct: int = MAX_DISTINCT_VALUES,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with its exact medians and any ``extra_aggs``.

    ``median_columns`` maps output names to columns of finite doubles. ``df`` is rescanned for each 200-fold
    narrowing, so it should be cheap to read. Group sizes are not counted if ``n_rows``, the total row count,
    is known to be at most ``max_distinct``.
    """
    if not keys:
        single_group_df = df.withColumn("_all", lit(True))
        return compute_exact_medians(
            single_group_df,
            ["_all"],
            median_columns,
            *extra_aggs,
            max_distinct=max_distinct,
        ).drop("_all")

    columns = list(median_columns.values())
    max_rows_in_range = n_rows
    if max_rows_in_range is None or max_rows_in_range > max_distinct:
        max_rows_in_range = (
            df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
    if max_rows_in_range <= max_distinct:
        return df.groupBy(*keys).agg(
            *[median(c).alias(name) for name, c in median_columns.items()], *extra_aggs
        )

    unbounded_range = struct(lit(-math.inf).alias("low"), lit(math.inf).alias("high"))
    with_ranges_df = df.withColumns(
        {_range_column_name(column): unbounded_range for column in columns}
    )
    while max_rows_in_range > max_distinct:
        ranges_df = with_ranges_df.groupBy(*keys).agg(
            *[_narrow_median_range(c).alias(_range_column_name(c)) for c in columns]
        )
        with_ranges_df = join_lookup(df, ranges_df, keys)
        max_rows_in_range //= _NARROWING_FACTOR
    return with_ranges_df.groupBy(*keys).agg(
        *[_clamped_median(c).alias(name) for name, c in median_columns.items()],
        *extra_aggs,
    )


def _range_column_name(column: str) -> str:
    return f"_range_{column}"


def _narrow_median_range(column: str) -> Column:
    """Return an aggregate expression for a narrower range that still contains both middle values."""
    value = col(column)
    low = col(_range_column_name(column))["low"]
    high = col(_range_column_name(column))["high"]
    in_range_value = when((value > low) & (value < high), value)
    probabilities = from_json(
        lit(str([i / _NUM_QUANTILES for i in range(_NUM_QUANTILES + 1)])),
        "array<double>",
    )
    quantiles = percentile_approx(in_range_value, probabilities, _SKETCH_ACCURACY)
    median_rank = count(value) / 2 - count_if(value <= low)
    low_index = (
        floor(try_divide((median_rank - 2) * _NUM_QUANTILES, count(in_range_value))) - 1
    )
    high_index = (
        ceil(try_divide((median_rank + 2) * _NUM_QUANTILES, count(in_range_value))) + 1
    )
    new_low = when(
        low_index >= 0,
        get(quantiles, least(low_index, lit(_NUM_QUANTILES)).cast("int")),
    )
    new_high = when(
        high_index <= _NUM_QUANTILES,
        get(quantiles, greatest(high_index, lit(0)).cast("int")),
    )
    return struct(
        coalesce(new_low, F.max(low)).alias("low"),
        coalesce(new_high, F.max(high)).alias("high"),
    )


def _clamped_median(column: str) -> Column:
    """Return an aggregate expression for the median that raises an error if clamping changed a middle value."""
    value = col(column)
    low = col(_range_column_name(column))["low"]
    high = col(_range_column_name(column))["high"]
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    max_tail_count = greatest(count_if(value < low), count_if(value > high))
    median_out_of_range = (max_tail_count > 0) & (max_tail_count * 2 >= count(value))
    error_expr = raise_error(lit(f"The quantile sketch missed the middle of {column}"))
    return when(median_out_of_range, error_expr).otherwise(median(clamped))
