"""Tests that shards are balanced, stay stable across layout changes and round-trip through storage."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from peerscreen.llm.queries import document_shards
from peerscreen.llm.sharding import (
    ShardLayout,
    assign_shards,
    repartition_by_shard,
    write_shards,
)
from tests.helpers import assert_rows_equal, read_table, settings, collect_sorted_tuples
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("n_shards", "n_slots"), [(1, 2), (7, 7), (64, 65_537)])
def test_slots_are_balanced_across_shards(n_shards, n_slots):
    slot_counts = Counter(ShardLayout(range(n_shards), n_slots).lookup_table())
    assert (
        len(slot_counts) == n_shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = ShardLayout(range(64)).lookup_table()
    after = ShardLayout([shard for shard in range(64) if shard != 17]).lookup_table()
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 1), ([1], 2**31 - 1)],
)
def test_rejects_invalid_layouts(shards, n_slots):
    with pytest.raises(ValueError):
        ShardLayout(shards, n_slots)


def test_assignment_is_balanced_shuffle_free_and_independent_of_other_rows(spark):
    docs = spark.range(80_000).selectExpr("id * 1024 AS doc_id", "'' AS text")
    layout = ShardLayout(range(8), 1009)
    assigned_df = assign_shards(docs, layout)
    assert (
        "Exchange hashpartitioning"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        row["count"] for row in assigned_df.groupBy("shard").count().collect()
    ] == pytest.approx([10_000] * 8, rel=0.05)
    subset_df = assign_shards(
        docs.filter("doc_id < 100000").withColumn("doc_id", col("doc_id").cast("int")),
        layout,
    )
    assert collect_sorted_tuples(subset_df) == collect_sorted_tuples(
        assigned_df.filter("doc_id < 100000")
    )


def test_skewed_shard_is_split_across_partitions(spark):
    docs = spark.range(50_000, numPartitions=8).selectExpr(
        "1L AS doc_id", "sha2(string(id), 256) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        repartitioned_df = repartition_by_shard(
            docs, ShardLayout(range(4), 101)
        ).checkpoint()
    assert repartitioned_df.select(spark_partition_id()).distinct().count() >= 4


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, ""),
        (4, "long " * 10**6),
        (None, None),
    ]
    rows += [(None, f"text {n}") for n in range(40)]
    docs = with_conflicting_columns(documents(spark, rows))
    layout = ShardLayout([3, 5, 8], 101)
    written_df = write_shards(docs, layout, str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert_columns_pass_through(written_df, but=["shard"])
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "shard"
    ) == collect_sorted_tuples(assign_shards(docs, layout), "doc_id", "text", "shard")
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=3",
        "shard=5",
        "shard=8",
    }
    assert write_shards(docs.limit(0), layout, str(tmp_path / "none")).collect() == []


def test_each_sample_document_is_in_exactly_one_shard(spark, sample_dir):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in read_table(sample_dir, "documents")
    ]
    assert_rows_equal(
        document_shards(spark, sample_dir).select("doc_id", "n_bytes"), expected
    )
