"""Three-dimensional skyline (Pareto frontier) per group, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    length,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.ordering import number_rows
from peerscreen.scaling.sequences import RunningAggregate, running


def compute_skyline(
    df: DataFrame, key: str, cost_cols: tuple[str, str, str], scores: Sequence[Column]
) -> DataFrame:
    """Drop dominated rows: those where another in the group is no higher in all ``cost_cols`` and lower in one.

    The rows with the lowest ``scores`` serve as pivots that prune most dominated rows up front. Scores
    affect only performance.
    """
    df = materialize(df)
    point = struct(*cost_cols)
    pivots = df.groupBy(key).agg(
        array(*[min_by(point, score) for score in scores]).alias("_champions")
    )

    def dominates(pivot: Column) -> Column:
        x, y, z = (pivot[name] <= col(name) for name in cost_cols)
        return x & y & z & (pivot != point)

    candidates = (
        join_lookup(df, pivots, [key])
        .filter(~exists("_champions", dominates))
        .drop("_champions")
    )
    candidates = materialize(candidates)
    dominated = _find_dominated_points(
        candidates.select(key, *cost_cols).distinct(), key, cost_cols
    )
    return join_lookup(candidates, dominated, [key, *cost_cols], "left_anti")


def _find_dominated_points(
    points: DataFrame, key: str, cost_cols: tuple[str, str, str]
) -> DataFrame:
    """Find which distinct points are dominated by divide and conquer, with all recursion levels in one DataFrame.

    In lexicographic order, a point can only be dominated by an earlier one. Recursively bisecting that
    order separates any two points at exactly one level, into the first and second halves of a block.
    The halves are already ordered by the first cost, so a sweep by the second cost only has to track
    the minimum third cost in the first half. This produces ``n log n`` rows for ``n`` points.
    """
    _, y, z = cost_cols
    levels = sequence(lit(0), length(F.bin(col("_n") - 1)) - 1)
    half_index = expr("shiftright(_place - 1, _level)")
    blocks = (
        number_rows(points, [key], cost_cols, "_place", "_n")
        .withColumn("_level", explode(levels))
        .withColumns(
            {"_block": shiftright(half_index, 1), "_front": half_index % 2 == 0}
        )
    )
    keys = [key, "_level", "_block"]
    order_by = [y, "_place"]
    first_half_min = {"_least": RunningAggregate.min(when(col("_front"), col(z)))}
    with_running_min = running(blocks, keys, order_by, first_half_min)
    return (
        with_running_min.filter(~col("_front") & (col("_least") <= col(z)))
        .select(key, *cost_cols)
        .distinct()
    )
