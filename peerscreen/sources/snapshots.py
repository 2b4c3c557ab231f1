"""Snapshots of provider payloads, persisted between runs as Parquet rows of ticker and JSON string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, MapType, StringType, StructType

from peerscreen.functions import json_text
from peerscreen.runtime import create_literal_df
from peerscreen.sources.folders import HadoopPath
from peerscreen.sources.inputs import SCHEMAS
from peerscreen.sources.stored import MergeOnReadTable

SNAPSHOT_SCHEMA = "ticker string, info_json string"

# Accepted payload column names: current first, then legacy.
PAYLOAD_COLUMNS = ("info_json", "info")


class SnapshotError(ValueError):
    """Raised when a stored snapshot is unusable and must not be treated as empty."""


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_ord``, ``ticker`` and ``info_json`` from a Parquet snapshot, without deduplicating tickers.

    A missing snapshot reads as empty, but a corrupt one raises because its payloads cannot be refetched.
    Nested payloads are serialized to JSON. Without a ``row_ord`` column, file path and row index are
    used as the write order. Also accepts a ``SnapshotStore`` directory.
    """
    children = HadoopPath(spark, path).children()
    if any(name.startswith("version=") for name in children):
        return SnapshotStore(spark, path).load()
    if not children:
        return create_literal_df(spark, [], SCHEMAS["payload_cache"])
    reader = spark.read.option("ignoreCorruptFiles", False)
    try:
        column_types = {
            field.name: field.dataType for field in reader.parquet(path).schema
        }
    except Exception as exc:
        raise SnapshotError(f"Not a readable Parquet snapshot: {path}") from exc

    payload_cols = [
        c
        for c in PAYLOAD_COLUMNS
        if isinstance(column_types.get(c), (StringType, StructType, MapType))
    ]
    if "ticker" not in column_types or not payload_cols:
        raise SnapshotError(f"A snapshot needs a ticker and a payload column: {path}")
    payload_col = payload_cols[0]
    has_row_ord = "row_ord" in column_types

    schema = (
        StructType()
        .add("row_ord", LongType())
        .add("ticker", StringType())
        .add(payload_col, column_types[payload_col])
    )
    row_ord = (
        col("row_ord")
        if has_row_ord
        else struct("_metadata.file_path", "_metadata.row_index")
    )
    payload_json = (
        col(payload_col)
        if isinstance(column_types[payload_col], StringType)
        else json_text.encode(col(payload_col))
    )
    return (
        reader.schema(schema)
        .parquet(path)
        .select(row_ord.alias("row_ord"), "ticker", payload_json.alias("info_json"))
    )


class SnapshotStore(MergeOnReadTable):
    """A snapshot with one sanitised payload per ticker that supports adding tickers without a full rewrite.

    ``seed_path`` points to a plain Parquet snapshot to bootstrap from. It is read until the store has
    its first version, and is never modified.
    """

    def __init__(self, spark: SparkSession, path: str, seed_path: str | None = None):
        super().__init__(spark, path, SNAPSHOT_SCHEMA)
        if any(
            name.endswith(".parquet") for name in HadoopPath(spark, path).children()
        ):
            raise SnapshotError(
                f"{path} is a plain snapshot; name it as the seed of a new folder"
            )
        self._seed_path = seed_path

    def load(self) -> DataFrame:
        """Return the current rows with the same columns as ``read_snapshot``."""
        if self._seed_path and not self.versions():
            return read_snapshot(self.spark, self._seed_path)
        return self.read().select(lit(0).cast("long").alias("row_ord"), "*")
