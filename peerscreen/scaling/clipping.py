"""Iterative sigma clipping in a few passes over the data, regardless of the number of iterations.

Spark aggregates each group into a histogram with the count, mean, standard deviation, min and max of
every bin, and clipping runs on that histogram. The result is exact as long as no clipping bound
falls inside a bin. If one does, the bounds found so far become *anchors* and the histogram is
rebuilt. Bins widen geometrically with their distance from the nearest anchor, so each pass resolves
the bounds roughly a hundred times more finely, and the bin count does not grow with the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    signum,
    stddev_pop,
    transform,
)

from peerscreen.runtime import (
    materialize,
    materialize_with_aggregate,
    ship_module_with_tasks,
)
from peerscreen.scaling.joins import join_lookup

BINS_PER_DOUBLING = 256

_DOUBLINGS_PER_UNIT = 250
_RESULT_SCHEMA = "n bigint, mean double, n_kept bigint, kept_mean double, max_kept double, n_steps bigint"

ship_module_with_tasks(__name__)


def compute_sigma_clipped_means(
    df: DataFrame,
    key: str,
    column: str,
    n_sigma: float,
    bins_per_doubling: int = BINS_PER_DOUBLING,
) -> DataFrame:
    """Drop values more than ``n_sigma`` standard deviations from their group's mean, until convergence.

    Returns the key, the count and mean before clipping, the count, mean and maximum after clipping, and
    the number of iterations that removed values.
    """
    values_df = materialize(df.select(key, col(column).alias("value")))
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {_RESULT_SCHEMA}, limits array<double>, exact boolean"

    def clip_group(group_key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*group_key, *_clip_histogram(bins, n_sigma))])

    pending_df = values_df.withColumn("anchor", lit(0.0))
    result_df = None
    while True:
        clipped_df = (
            _build_histogram(pending_df, key, bins_per_doubling)
            .groupBy(key)
            .applyInPandas(clip_group, schema)
        )
        clipped_df, n_inexact = materialize_with_aggregate(
            clipped_df, count_if(~col("exact"))
        )
        exact_df = clipped_df.where("exact").drop("limits", "exact")
        result_df = exact_df if result_df is None else result_df.unionByName(exact_df)
        if not n_inexact:
            return result_df
        distance_bound_pairs = transform(
            "limits", lambda bound: array(F.abs(bound - col("value")), bound)
        )
        pending_df = join_lookup(
            values_df, clipped_df.where(~col("exact")).select(key, "limits"), [key]
        )
        pending_df = pending_df.withColumn("anchor", array_min(distance_bound_pairs)[1])


def _build_histogram(df: DataFrame, key: str, bins_per_doubling: int) -> DataFrame:
    offset = col("value") - col("anchor")
    bin_index = floor(log2(F.abs(offset)) * bins_per_doubling)
    # Rescale extreme values by a power of two to keep sums and squares in range. All other values use a scale of 1.
    exponent = (
        coalesce((log2(F.abs("value")) / _DOUBLINGS_PER_UNIT).cast("int"), lit(0))
        * _DOUBLINGS_PER_UNIT
    )
    scale = col("unit")
    scaled_value = col("value") / col("unit")
    df = df.withColumn("unit", F.pow(lit(2.0), exponent))
    return df.groupBy(
        key, "anchor", signum(offset).alias("side"), bin_index.alias("ring"), scale
    ).agg(
        count("*").alias("n"),
        (avg(scaled_value) * scale).alias("centre"),
        (stddev_pop(scaled_value) * scale).alias("deviation"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _clip_histogram(bins: pd.DataFrame, n_sigma: float) -> tuple:
    """Sigma-clip whole bins. Return the statistics, the bounds used, and whether no bound fell inside a bin."""
    counts, means, stddevs, mins, maxs = (
        bins[c].to_numpy() for c in ("n", "centre", "deviation", "low", "high")
    )
    means = np.clip(means, mins, maxs)
    initial_stats = (counts.sum(), _compute_mean_and_stddev(counts, means, stddevs)[0])
    bounds, is_exact, n_steps = [], True, 0
    while mins.min() < maxs.max():
        group_mean, group_stddev = _compute_mean_and_stddev(counts, means, stddevs)
        threshold = n_sigma * group_stddev
        for bound in (group_mean - threshold, group_mean + threshold):
            if mins.min() < bound < maxs.max():
                bounds.append(bound)
                is_exact = is_exact and not np.any((mins < bound) & (bound < maxs))
        is_outlier = np.abs(means - group_mean) > threshold
        if is_outlier.all() or not is_outlier.any():
            break
        counts, means, stddevs, mins, maxs = (
            stat[~is_outlier] for stat in (counts, means, stddevs, mins, maxs)
        )
        n_steps += 1
    return (
        *initial_stats,
        counts.sum(),
        _compute_mean_and_stddev(counts, means, stddevs)[0],
        maxs.max(),
        n_steps,
        bounds,
        is_exact,
    )


def _compute_mean_and_stddev(
    counts: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> tuple[float, float]:
    """Combine bins into one mean and standard deviation, rescaling by the largest magnitude to avoid overflow."""
    _, exponent = np.frexp(max(np.abs(means).max(), stddevs.max()))
    means = np.ldexp(means, -exponent)
    stddevs = np.ldexp(stddevs, -exponent)
    group_mean = np.average(means, weights=counts)
    group_stddev = np.sqrt(
        np.average(stddevs**2 + (means - group_mean) ** 2, weights=counts)
    )
    return float(np.ldexp(group_mean, exponent)), float(
        np.ldexp(group_stddev, exponent)
    )
