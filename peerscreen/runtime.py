"""Spark session setup, the shared scratch directory, and checkpoints that survive executor loss."""

from __future__ import annotations

import json
import sys
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. None of the default settings affects results."""
    builder = SparkSession.builder.appName("peerscreen").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Parsing costs far more than reading, so even a file of a few megabytes is worth splitting.
            "spark.sql.files.openCostInBytes": "512k",
            # A run consists of many short stages, so keep planning and codegen overhead low.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where the setting is unset, only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="peerscreen-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/peerscreen/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, unless it is already materialized."""
    if df not in _materialized:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select and materialize ``columns``, skipping the checkpoint if ``df`` is already materialized."""
    return (
        df.select(*columns) if df in _materialized else materialize(df.select(*columns))
    )


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute a global aggregate in the same pass."""
    if df in _materialized:
        return df, df.agg(agg_expr).first()[0]
    # Use a named metric: an `Observation` object makes the session unserialisable, which breaks MLlib models.
    metric_name = temp_column_name("total")
    observed_df = df.observe(metric_name, agg_expr.alias("total"))
    materialized_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    if not metrics.contains(metric_name):
        return materialized_df, materialized_df.agg(agg_expr).first()[0]
    spark = df.sparkSession
    row = metrics.apply(metric_name)
    return (
        materialized_df,
        DataFrame(
            spark._jsparkSession.createDataFrame([row], row.schema()), spark
        ).collect()[0][0],
    )


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows without starting Python workers."""
    rows_json = lit(json.dumps(list(rows), default=str))
    return spark.sql("SELECT 1").select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
