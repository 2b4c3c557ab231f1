"""Audit logging: an output folder and a JSON record for every run, whether it succeeds or fails."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split

from peerscreen.runtime import create_literal_df
from peerscreen.sources.folders import HadoopPath
from peerscreen.sources.inputs import SCHEMAS

RUN_RECORD_FILE = "run_record.json"


@dataclass
class Run:
    """A run's ID and folder, with the counts and outputs recorded so far."""

    run_id: str
    folder: str
    counts: dict[str, int] = field(
        default_factory=lambda: {"tickers_loaded": 0, "selected_rows": 0}
    )
    outputs: list[str] = field(default_factory=list)


def new_run_id() -> str:
    """Generate a time-sortable run ID: a UTC timestamp plus eight random hex digits to avoid collisions."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{secrets.token_hex(4)}"


@contextmanager
def recorded_run(
    spark: SparkSession, out_dir: str, config: Mapping[str, Any]
) -> Iterator[Run]:
    """Create ``<out_dir>/runs/<start time>_<random id>`` and record the outcome of the ``with`` block.

    Exceptions are recorded and re-raised. A killed run keeps the status ``running``.
    """
    start = datetime.now(timezone.utc)
    run_id = new_run_id()
    run = Run(run_id, f"{out_dir.rstrip('/')}/runs/{run_id}")

    def write_record(**outcome: Any) -> None:
        record = {
            "run_id": run_id,
            "start_utc": start.isoformat(),
            "start_local": start.astimezone().isoformat(),
            "spark": {
                "version": spark.version,
                "application_id": spark.sparkContext.applicationId,
            },
            "config": config,
            "counts": run.counts,
            "output_files": sorted(run.outputs),
            **outcome,
        }
        HadoopPath(spark, f"{run.folder}/{RUN_RECORD_FILE}").write_text(
            json.dumps(record, indent=2, default=_get_import_path)
        )

    def finalize_record(**outcome: Any) -> None:
        end = datetime.now(timezone.utc)
        write_record(
            **outcome,
            end_utc=end.isoformat(),
            duration_seconds=(end - start).total_seconds(),
        )

    write_record(status="running")
    try:
        yield run
    except Exception as exc:
        finalize_record(
            status="error", error={"type": type(exc).__name__, "message": str(exc)}
        )
        raise
    finalize_record(status="success")


def _get_import_path(function: Callable) -> str:
    """Serialize a callable in the config as ``module:qualname`` so that a later run can import it."""
    return f"{function.__module__}:{getattr(function, '__qualname__', type(function).__qualname__)}"


def read_run_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``run_id`` and ``record_json`` of every run under ``out_dir``."""
    if not HadoopPath(spark, f"{out_dir}/runs").exists():
        return create_literal_df(spark, [], SCHEMAS["run_records"])
    files = spark.read.text(
        f"{out_dir}/runs",
        wholetext=True,
        pathGlobFilter=RUN_RECORD_FILE,
        recursiveFileLookup=True,
    )
    run_id = element_at(split("_metadata.file_path", "/"), -2)
    return files.select(run_id.alias("run_id"), col("value").alias("record_json"))
