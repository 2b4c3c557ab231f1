"""Compare the scaling primitives with brute-force implementations, using groups that span partitions."""

import itertools
import math
import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, lit, when

from peerscreen.runtime import materialize_with_aggregate
from peerscreen.scaling.clipping import compute_sigma_clipped_means
from peerscreen.scaling.components import find_connected_components
from peerscreen.scaling.joins import join_lookup, reduce_per_key
from peerscreen.scaling.medians import compute_exact_medians
from peerscreen.scaling.neighbours import (
    find_nearest_neighbours_nd,
    find_nearest_neighbours_1d,
)
from peerscreen.scaling.ordering import number_rows, top_k
from peerscreen.scaling.sequences import RunningAggregate, running, run_length_encode
from peerscreen.scaling.skyline import compute_skyline
from peerscreen.scaling.trailing import add_rolling_stats
from tests import plain
from tests.helpers import (
    assert_rows_equal,
    before_storing,
    get_largest_partition_fraction,
    plan,
    count_shuffled_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, row_ord bigint, value double"


def generate_skewed_rows(n_rows, draw_value, seed=0):
    """Generate skewed data with a hot key on about half the rows, some null keys and one single-row key."""
    rng = random.Random(seed)
    keys = [
        "solo",
        *rng.choices(["hot", None, *"abcdefgh"], [10, 2, *[1] * 8], k=n_rows - 1),
    ]
    return [
        (key, row_ord, draw_value(rng))
        for key, row_ord in zip(keys, rng.sample(range(-n_rows, 2 * n_rows), n_rows))
    ]


def group_rows_by_key(rows):
    keys = {row[0] for row in rows}
    return {
        key: sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        for key in keys
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_returns_same_rows_for_broadcast_and_salted_joins(
    spark, how, broadcast_bytes
):
    rows = generate_skewed_rows(300, random.Random.random)
    labels = {"hot": 1, None: 2, "a": 3, "unused": 4}
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label int")
    expected = {
        "inner": [(*row, labels[row[0]]) for row in rows if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in labels],
        "left_anti": [row for row in rows if row[0] not in labels],
    }
    assert_rows_equal(
        join_lookup(
            spark.createDataFrame(rows, SCHEMA),
            lookup_df,
            ["key"],
            how,
            broadcast_bytes,
        ),
        expected[how],
    )


def test_join_lookup_salts_hot_key_when_broadcast_is_disabled(spark):
    df = spark.range(40_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(
        df, spark.range(40_000).toDF("key"), ["key"], broadcast_bytes=0
    )
    assert get_largest_partition_fraction(joined_df) < 0.3


def test_join_lookup_salts_hot_key_with_identical_rows(spark):
    df = spark.range(40_000, numPartitions=32).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(
        df.toDF("key"), spark.range(40_000).toDF("key"), ["key"], broadcast_bytes=0
    )
    assert get_largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("hot", [0, None])
@pytest.mark.parametrize("n_hot_values", [1, 20_000])
def test_chained_aggregations_shuffle_once_and_split_hot_key_across_tasks(
    spark, hot, n_hot_values
):
    uniform_df = spark.range(20_000).selectExpr("1 + id div 2 AS key", "id AS value")
    skewed_df = uniform_df.union(
        spark.range(20_000).select(lit(hot).cast("long"), col("id") % n_hot_values)
    )

    def count_distinct_per_key():
        return reduce_per_key(
            skewed_df, "key", lambda df: df.distinct().groupBy("key").count()
        )

    assert_rows_equal(
        count_distinct_per_key(),
        [(hot, n_hot_values), *((key, 2) for key in range(1, 10_001))],
    )
    assert count_shuffled_rows(count_distinct_per_key) == pytest.approx(
        20_000 + n_hot_values, rel=0.1
    )
    assert (
        get_largest_partition_fraction(
            reduce_per_key(skewed_df, "key", lambda df: df.distinct())
        )
        < 0.2
    )


def test_partitions_are_balanced_with_skewed_keys_and_values(spark):
    df = spark.range(40_000).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key", "if(id % 7 = 0, id, 0) AS value"
    )
    assert (
        get_largest_partition_fraction(number_rows(df, ["key"], ["value", "id"])) < 0.2
    )
    totals_df = running(
        df, ["key"], ["value", "id"], {"sum": RunningAggregate.sum(col("id"))}
    )
    assert get_largest_partition_fraction(totals_df.checkpoint()) < 0.2


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, keys):
    rows = generate_skewed_rows(
        500, lambda rng: rng.choice([0.0, -0.0, 1.0, 1.0, rng.random()])
    )
    expected = [
        (*row, row_number, len(group_rows))
        for group_rows in (group_rows_by_key(rows).values() if keys else [rows])
        for row_number, row in enumerate(
            sorted(group_rows, key=lambda row: (row[2], row[1])), 1
        )
    ]
    assert_rows_equal(
        number_rows(
            spark.createDataFrame(rows, SCHEMA), keys, ["value", "row_ord"], size="n"
        ),
        expected,
    )


def test_retried_tasks_count_and_number_each_row_once(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=4).mapInArrow(fail_first_attempt, "id bigint")
    assert materialize_with_aggregate(df, count("*"))[1] == 1000
    assert_rows_equal(number_rows(df, [], ["id"]), [(i, i + 1) for i in range(1000)])


@pytest.mark.parametrize("k", [0, 3, 1100, 10**6])
@pytest.mark.parametrize("keys", [["key"], []])
def test_top_k_for_small_and_large_k(spark, keys, k):
    rows = generate_skewed_rows(2500, lambda rng: float(rng.randrange(20)))
    expected = [
        (*row, rank)
        for group_rows in (group_rows_by_key(rows).values() if keys else [rows])
        for rank, row in enumerate(
            sorted(group_rows, key=lambda row: (row[2], row[1]))[:k], 1
        )
    ]
    assert_rows_equal(
        top_k(spark.createDataFrame(rows, SCHEMA), keys, ["value", "row_ord"], k),
        expected,
    )


def test_large_top_k_applies_partial_limit_before_single_shuffle(spark):
    plans = []
    input_df = spark.range(30_000, numPartitions=2).selectExpr("id", "id % 2 AS key")
    with before_storing(lambda df: plans.append(plan(df))):
        assert top_k(input_df, ["key"], ["id"], 5000).count() == 10_000
    assert [
        (plan_text.count("Exchange"), "5000, Partial" in plan_text)
        for plan_text in plans
    ] == [(1, True)]
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == "1000"


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_accumulate_across_partitions(spark, backwards):
    rows = generate_skewed_rows(
        400, lambda rng: rng.random() if rng.random() < 0.1 else None
    )
    aggregates = {
        "sum": RunningAggregate.sum(col("value")),
        "min": RunningAggregate.min(col("value")),
        "max": RunningAggregate.max(col("value")),
    }
    expected = []
    for group_rows in group_rows_by_key(rows).values():
        prior_values = []
        for row in group_rows[:: -1 if backwards else 1]:
            expected.append(
                (
                    *row,
                    *[
                        agg_fn(prior_values) if prior_values else None
                        for agg_fn in (sum, min, max)
                    ],
                )
            )
            prior_values += [] if row[2] is None else [row[2]]
    assert_rows_equal(
        running(
            spark.createDataFrame(rows, SCHEMA),
            ["key"],
            ["row_ord"],
            aggregates,
            backwards,
        ),
        expected,
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.2, 0.9])
def test_run_length_encode_merges_runs_across_partitions(spark, change_rate):
    rows = generate_skewed_rows(
        500,
        lambda rng: rng.choice(
            [1.0, None] if rng.random() < change_rate else [0.0, -0.0]
        ),
    )
    expected = []
    for group_rows in group_rows_by_key(rows).values():
        runs = [
            list(run)
            for _, run in itertools.groupby(group_rows, key=lambda row: row[2])
        ]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
        ]
    actual_df = run_length_encode(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["row_ord"], ["value"]
    )
    assert_rows_equal(
        actual_df.withColumn("next_start", col("next_start.row_ord")), expected
    )


@pytest.mark.parametrize("max_distinct", [1, 500, 10**6])
@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.lognormvariate(0, 8) * rng.choice([1, 1, -1]),
        lambda rng: rng.choice([None, 0.0, -0.0, 1.0, 2.0]),
        lambda rng: 5.0 if rng.random() < 0.5 else rng.uniform(5, 6),
    ],
    ids=["far apart", "few values", "ties up to the middle"],
)
def test_medians_are_exact_for_any_number_of_refinement_passes(
    spark, draw, max_distinct
):
    rows = generate_skewed_rows(20_000, draw) + [
        ("pair", 0, 1.0),
        ("pair", 1, 4.0),
        ("nulls", 0, None),
    ]
    values_by_key = {
        key: [row[2] for row in group_rows if row[2] is not None]
        for key, group_rows in group_rows_by_key(rows).items()
    }
    actual_df = compute_exact_medians(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        {"median": "value"},
        count("value"),
        max_distinct=max_distinct,
    )
    assert_rows_equal(
        actual_df,
        [
            (key, statistics.median(v) if v else None, len(v))
            for key, v in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("max_sliding", [0, 30, 10**6])
def test_rolling_stats_window_bounds_are_inclusive(spark, max_sliding):
    rows = generate_skewed_rows(
        400, lambda rng: rng.choice([1e18] + [rng.random()] * 50)
    )
    rows = [(key, row_ord // 6, value) for key, row_ord, value in rows]
    expected = []
    for key, time, value in rows:
        window = [v for k, t, v in rows if k == key and time - 10 <= t <= time]
        expected.append(
            (key, time, value, len(window), sum(window), min(window), max(window))
        )
    actual_df = add_rolling_stats(
        spark.createDataFrame(rows, SCHEMA), "key", "row_ord", "value", 10, max_sliding
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("trade_off", [False, True])
def test_skyline_with_few_and_many_non_dominated_points(spark, trade_off):
    def draw_point(rng):
        x, y = rng.randrange(12), rng.randrange(12)
        return x, y, rng.randrange(3) - x - y if trade_off else rng.randrange(12)

    rows = [
        (key, row_ord, *coords)
        for key, row_ord, coords in generate_skewed_rows(600, draw_point)
    ]
    expected = [
        row
        for row in rows
        if not any(
            other[0] == row[0]
            and other[2:] != row[2:]
            and all(map(int.__le__, other[2:], row[2:]))
            for other in rows
        )
    ]
    df = spark.createDataFrame(rows, "key string, row_ord bigint, x int, y int, z int")
    assert_rows_equal(
        compute_skyline(df, "key", ("x", "y", "z"), [col("row_ord")]), expected
    )


@pytest.mark.parametrize("block", [2, 16, 4096])
def test_nearest_neighbours_1d_handles_duplicate_values_and_ties(spark, block):
    rows = generate_skewed_rows(
        300, lambda rng: rng.choice([50.0, float(rng.randrange(100))])
    )
    expected = [
        (
            row[1],
            [
                other[1]
                for other in sorted(
                    group_rows, key=lambda candidate: abs(candidate[2] - row[2])
                )
                if other != row
            ][:5],
        )
        for group_rows in group_rows_by_key(rows).values()
        for row in group_rows
    ]
    actual_df = find_nearest_neighbours_1d(
        spark.createDataFrame(rows, SCHEMA), "key", "value", [], 5, block
    )
    assert_rows_equal(
        actual_df.select("row_ord", col("neighbours.row_ord").alias("found")), expected
    )


@pytest.mark.parametrize(
    ("n", "box_size", "sampled_depth"),
    [
        (1, 10, 16),
        (4, 1, 16),
        (600, 3, 16),
        (600, 100, 16),
        (600, 10**6, 16),
        (600, 20, 2),
    ],
)
def test_nearest_neighbours_nd_is_exact(spark, n, box_size, sampled_depth):
    def draw_point(rng):
        grid_point = tuple(float(rng.randrange(4)) for _ in "xyz")
        return rng.choice(
            [(1.0, 1.0, 1.0), grid_point, tuple(rng.gauss(0, 3) ** 3 for _ in "xyz")]
        )

    points = {
        row_ord: coords for _, row_ord, coords in generate_skewed_rows(n, draw_point)
    }
    expected = [
        (
            row_ord,
            sorted(
                points.keys() - {row_ord},
                key=lambda other: (math.dist(coords, points[other]), other),
            )[:5],
        )
        for row_ord, coords in points.items()
    ]
    df = spark.createDataFrame(
        [(k, *v) for k, v in points.items()],
        "row_ord bigint, x double, y double, z double",
    )
    actual_df = find_nearest_neighbours_nd(
        df, ["x", "y", "z"], 5, box_size, sampled_depth
    )
    assert_rows_equal(
        actual_df.select("row_ord", col("neighbours.row_ord").alias("found")), expected
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:300]
    cycle = nodes[300:]
    sorted_chain = list(range(2000, 2100))
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(cycle + cycle[:2]),
        *itertools.pairwise(sorted_chain),
    ]
    edges += [(max(star), node) for node in star] + [(5000, 5000)]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, sorted_chain)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize("bins_per_doubling", [1, 256])
def test_histogram_sigma_clipping_matches_clipping_raw_values(spark, bins_per_doubling):
    rows = generate_skewed_rows(6000, lambda rng: rng.lognormvariate(2, 1.2))
    rows += [("equal", i, 0.1) for i in range(30)] + [
        ("low outlier", i, 100 + i / 7) for i in range(30)
    ]
    rows += [("low outlier", 30, 1.0)]
    extreme_values = [1e200, 1.001e200, 1e300, 1.7e308, 1.7e308, 1e-300]
    rows += [
        ("absurd", i, value)
        for i, value in enumerate([12 + i / 50 for i in range(40)] + extreme_values)
    ]
    expected = [
        (key, *plain.compute_sigma_clipped_stats([row[2] for row in group_rows]))
        for key, group_rows in group_rows_by_key(rows).items()
    ]
    actual_df = compute_sigma_clipped_means(
        spark.createDataFrame(rows, SCHEMA), "key", "value", 3.0, bins_per_doubling
    )
    assert_rows_equal(actual_df, expected)
    assert max(row[-1] for row in collect_sorted_tuples(actual_df)) > 10
