"""Shared streaming infrastructure: file sources and exactly-once micro-batch processing.

Each job keeps its state in its own tables and uses the batch ID as the commit version. On restart,
Spark replays the last batch with the same rows. The job reads its state from before that batch,
and tables that have already committed the batch ID skip the write.

Per-ticker and per-lookup state is not kept in Spark's state store. It must be retained indefinitely, so no
watermark could expire it, and a stateful operator would send all rows for a hot ticker to a single task.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from peerscreen.sources.folders import HadoopPath
from peerscreen.sources.inputs import SCHEMAS
from peerscreen.sources.listing_files import FILE_OPTIONS, add_file_metadata


def stream_input(
    spark: SparkSession, table_name: str, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, using the declared schema for ``table_name``.

    Each batch reads whole files up to ``batch_bytes``, and at least one. By default it reads all available files.
    """
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or glob, so express the single file as a glob.
        folder, _, file_name = HadoopPath(spark, path).uri().rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def stream_listing_files(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from the CSV files in ``folder``. A file is never split across batches."""
    return add_file_metadata(
        _create_stream_reader(spark, batch_bytes).options(**FILE_OPTIONS).text(folder),
        folder,
    )


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoint in one folder and resume from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()
