"""Tests that block search prunes blocks and still matches brute-force k-NN exactly."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from peerscreen.llm.block_search import BlockIndex, Shard, quantize
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"
# These need one, two and three passes over the shards. In the last, the first pass finds fewer than k results.
BLOCK_CONFIGS = [(1, 10**6, 10**6, 5), (4, 50, 7, 20), (4, 12, 30, 120)]


def brute_force_knn(vectors, queries, k, skip_own=True):
    rows = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (skip_own and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("block_size", "shard_size", "batch_size", "k"), BLOCK_CONFIGS)
@pytest.mark.parametrize("reach", [1, 10**9], ids=["many ties", "beyond doubles"])
def test_search_is_exact_with_duplicate_and_variable_length_vectors(
    spark, block_size, shard_size, batch_size, k, reach
):
    rng = random.Random(reach)

    def generate_vector():
        return rng.choice(
            [
                [reach] * 4,
                *[[rng.randint(-reach, reach) for _ in range(rng.choice([0, 3, 4, 4]))]]
                * 2,
            ]
        )

    vectors = [
        (vec_id, generate_vector()) for vec_id in rng.sample(range(-500, 5000), 900)
    ]
    index = BlockIndex.build(
        spark.createDataFrame(vectors, SCHEMA), block_size, shard_size
    )
    result_df = index.search(
        spark.createDataFrame(vectors[:30], SCHEMA), k, batch_size=batch_size
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, vectors[:30], k))


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-40, 40, (12, 16))[
        rng.integers(12, size=12_000)
    ] + rng.integers(-3, 4, (12_000, 16))
    index = BlockIndex.build(
        spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA), block_size=8
    )
    shard = Shard.of(index.blocks.filter("shard = 0").toArrow())
    _, scores, n_scored = shard.best(points[:50], 10)
    assert np.array_equal(
        scores, -np.sort(-points[:50] @ np.vstack(shard.forward).T)[:, :10]
    )
    assert n_scored < 0.25 * 50 * len(shard.ids)


def test_threshold_from_other_shards_prunes_blocks_and_admits_only_better_hits():
    forward = [np.array([[2 * block + 1], [2 * block]]) for block in range(50)]
    shard = Shard(
        [block.ravel() for block in forward],
        forward,
        np.array([[block.max(), 0] for block in forward]),
    )
    queries = np.ones((2, 1), np.int64)
    ids, scores, n_scored = shard.best(
        queries, 10, np.array([[-1], [500]]), np.full((2, 1), 97)
    )
    assert ids.tolist() == [[99, 98] + [-1] * 8, [99, 98, 97] + [500] * 7]
    assert scores.tolist() == [[99, 98] + [97] * 8] * 2
    assert n_scored == 3 < shard.best(queries, 10)[2]


def test_shard_count_grows_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr("peerscreen.llm.block_search.TILE_COMPONENTS", 2000)
    n_cores = spark.sparkContext.defaultParallelism
    vectors = spark.range(4 * n_cores).selectExpr(
        "id AS vec_id", "array_repeat(id, 1000) AS vector"
    )
    assert BlockIndex.build(vectors).n_shards == 2 * n_cores


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1, 2]), (2, [2, -1]), (3, [])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (2, [9, 9]),
        (None, [5, 5]),
        (4, None),
        (5, [1, None]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    index = BlockIndex.build(vectors)
    assert_rows_equal(
        index.search(vectors, 20), brute_force_knn(valid_rows, valid_rows, 20)
    )
    assert_rows_equal(
        index.search(vectors, 2, skip_own=False),
        brute_force_knn(valid_rows, valid_rows, 2, skip_own=False),
    )
    assert index.search(vectors.limit(0), 3).collect() == []
    assert BlockIndex.build(vectors.limit(0)).search(vectors, 3).collect() == []


def test_clamps_scores_only_on_int64_overflow(spark):
    vectors = [(1, [2**40, -(2**40)]), (2, [2**40 + 3, 2**40]), (3, [1, 0])]
    df = spark.createDataFrame(vectors, SCHEMA)
    expected = [
        (*row[:3], min(row[3], 2**63 - 1))
        for row in brute_force_knn(vectors, vectors, 3, skip_own=False)
    ]
    assert_rows_equal(BlockIndex.build(df).search(df, 3, skip_own=False), expected)


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    inputs = [
        [0.5, -0.001, 0.0, -0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    vectors = spark.createDataFrame(list(enumerate(inputs)), "id int, x array<float>")
    assert_rows_equal(
        vectors.select("id", quantize(col("x"))),
        enumerate([[32, -1, 0, 0], [], None, None, None, None]),
    )
