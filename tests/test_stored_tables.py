"""Tests for versioned commits, idempotent appends, compaction and the shared checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from peerscreen.runtime import new_workspace_path, get_checkpoint_dir
from peerscreen.scaling.ordering import last_row_per_group
from peerscreen.sources.stored import (
    AppendOnlyTable,
    DatePartitionedTable,
    OverwriteTable,
    MergeOnReadTable,
)
from tests.helpers import collect_sorted_tuples

SCHEMA = "key int, value int"


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), SCHEMA)
    assert table.read().dtypes == [("key", "int"), ("value", "int")]
    table.replace(spark.createDataFrame([(1, 1)], SCHEMA), note="first")

    def write_then_fail(path):
        spark.createDataFrame([(2, 2)], SCHEMA).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError):
        table.publish(write_then_fail)
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.replace(spark.createDataFrame([(3, 3)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(3, 3)]
    assert [table.note(version) for version in table.versions()] == ["first", ""]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(spark.createDataFrame([(batch_id, 0)], SCHEMA), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 0), (1, 0)]
    assert collect_sorted_tuples(table.read(before=1)) == [(0, 0)]


@pytest.mark.parametrize("period", ["day", "month"])
def test_date_partitioned_table_prunes_partitions(spark, tmp_path, period):
    schema = "fetch_date date, value int"
    days = [date(2025, 1, 31), date(2025, 2, 1), date(2025, 2, 2)]
    table = DatePartitionedTable(spark, str(tmp_path), schema, period)
    for batch_id in range(2):
        table.append(
            spark.createDataFrame(
                [(day, batch_id) for day in days[batch_id:][:2]], schema
            ),
            batch_id,
        )
    assert table.read().count() == 4
    assert collect_sorted_tuples(table.read([days[1], date(2030, 1, 1)])) == [
        (days[1], 0),
        (days[1], 1),
    ]
    assert len(table.read(days[1:], before=1).inputFiles()) == 1


def test_upserts_are_merged_on_read_and_compacted_periodically(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: last_row_per_group(df, ["key"], ["value"]),
        compact_every=3,
    )
    for batch_id in range(8):
        table.upsert(
            spark.createDataFrame([(-1, batch_id), (batch_id, 0)], SCHEMA).coalesce(1),
            batch_id,
        )
        assert len(table.read().inputFiles()) <= 3
    assert collect_sorted_tuples(table.read()) == [
        (-1, 7),
        *[(batch_id, 0) for batch_id in range(8)],
    ]
    assert collect_sorted_tuples(table.read(before=2)) == [(-1, 1), (0, 0), (1, 0)]


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
