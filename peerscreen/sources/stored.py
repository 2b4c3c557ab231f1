"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=<number>-<random>`` folder and is committed by adding a marker file
for that version to ``_commits``. Readers see only committed versions. Nothing is overwritten or deleted,
so a table can be rebuilt from its own latest version, and failed writes are ignored.

Streaming jobs pass their batch ID as the version number. Writing an already committed number is a
no-op, which makes batch replays idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from peerscreen.runtime import create_literal_df
from peerscreen.sources.folders import HadoopPath


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


class VersionedFolder:
    """A folder of numbered versions of arbitrary content, such as a set of reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self, before: int | None = None) -> list[str]:
        """Return committed versions, oldest first, optionally only those numbered below ``before``."""
        names = HadoopPath(self.spark, f"{self.path}/_commits").children()
        committed = [name for name in names if name[0].isdigit()]
        return [
            version
            for version in committed
            if before is None or _parse_version_number(version) < before
        ]

    def next_number(self) -> int:
        return max(map(_parse_version_number, self.versions()), default=-1) + 1

    def folder(self, version: str) -> str:
        return f"{self.path}/version={version}"

    def current_folder(self) -> str | None:
        """Return the folder of the latest committed version, or None if there are no commits."""
        versions = self.versions()
        return self.folder(versions[-1]) if versions else None

    def note(self, version: str) -> str:
        """Return the note stored in a version's commit marker."""
        return HadoopPath(self.spark, f"{self.path}/_commits/{version}").read_text()

    def publish(
        self,
        write_fn: Callable[[str], object],
        number: int | None = None,
        note: str = "",
    ) -> None:
        """Call ``write_fn`` with a new folder path, then commit that folder as the current version."""
        self._commit(lambda version: write_fn(self.folder(version)), number, note)

    def _commit(
        self, write_fn: Callable[[str], object], number: int | None, note: str = ""
    ) -> None:
        committed_numbers = {
            _parse_version_number(version) for version in self.versions()
        }
        if number in committed_numbers:
            return
        if number is None:
            number = max(committed_numbers, default=-1) + 1
        version = f"{number:010d}-{uuid.uuid4().hex[:8]}"
        write_fn(version)
        temp_marker = HadoopPath(self.spark, f"{self.path}/_commits/draft-{version}")
        temp_marker.write_text(note)
        temp_marker.rename(HadoopPath(self.spark, f"{self.path}/_commits/{version}"))


class _Table(VersionedFolder):
    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._empty = create_literal_df(spark, [], schema)

    def read_version(self, number: int) -> DataFrame:
        """Return the rows written under a version number, or an empty DataFrame if it was never committed."""
        return self._read(
            [
                self.folder(version)
                for version in self.versions()
                if _parse_version_number(version) == number
            ]
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._empty.columns)

    def _write(self, df: DataFrame, number: int | None, note: str = "") -> None:
        self.publish(self._conformed(df).write.parquet, number, note)

    def _write_by(
        self, df: DataFrame, partition_col: str, number: int | None, note: str = ""
    ) -> None:
        def write_version(version: str) -> None:
            versioned_df = df.withColumn("version", lit(version))
            versioned_df.write.mode("append").partitionBy(
                partition_col, "version"
            ).parquet(self.path)

        self._commit(write_version, number, note)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return self._conformed(
            reader.option("ignoreCorruptFiles", False).parquet(*folders)
        )


class OverwriteTable(_Table):
    """A table that is fully replaced by each write."""

    def replace(self, df: DataFrame, number: int | None = None, note: str = "") -> None:
        self._write(df, number, note)

    def read(self) -> DataFrame:
        return self._read([self.folder(version) for version in self.versions()[-1:]])


class AppendOnlyTable(_Table):
    """A table where each write appends rows."""

    def append(self, df: DataFrame, number: int | None = None) -> None:
        self._write(df, number)

    def read(self, before: int | None = None) -> DataFrame:
        return self._read([self.folder(version) for version in self.versions(before)])


class DatePartitionedTable(_Table):
    """An append-only table partitioned by the ``day`` or ``month`` of the ``dated_by`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Literal["day", "month"],
        dated_by: str = "fetch_date",
    ):
        super().__init__(spark, path, schema)
        self._period, self._day = period, col(dated_by)
        self._label_length = len("2025-01-31" if period == "day" else "2025-01")

    def append(self, df: DataFrame, number: int | None = None) -> None:
        partition_value = substring(self._day.cast("string"), 1, self._label_length)
        output_df = self._conformed(df).withColumn(self._period, partition_value)
        # Rebalance to write one file per small partition and split large partitions across tasks.
        self._write_by(output_df.hint("rebalance", self._period), self._period, number)

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows for the given days (default: all). Other partitions are pruned before file listing."""
        committed = {f"version={version}" for version in self.versions(before)}
        partitions = (
            set(HadoopPath(self.spark, self.path).children()) if committed else set()
        )
        if days is not None:
            partitions &= {
                f"{self._period}={str(day)[: self._label_length]}" for day in days
            }
        folders = [
            f"{self.path}/{partition}/{version}"
            for partition in sorted(partitions)
            for version in committed.intersection(
                HadoopPath(self.spark, f"{self.path}/{partition}").children()
            )
        ]
        df = self._read(folders)
        return df.filter(self._day.isin(*days)) if days and folders else df


class EditionPartitionedTable(_Table):
    """A table partitioned by ``edition``, where each write replaces only the specified partitions."""

    def replace(self, df: DataFrame, editions: Iterable[date]) -> None:
        """Overwrite ``editions`` with ``df``. A listed edition with no rows in ``df`` becomes empty."""
        # Each commit maps every edition to its version (null means this commit), so readers need only the latest manifest.
        manifest = {
            str(day): version
            for day, version in (self.editions() | dict.fromkeys(editions)).items()
        }
        self._write_by(self._conformed(df), "edition", None, note=json.dumps(manifest))

    def editions(self) -> dict[date, str]:
        """Return a mapping from each committed edition to the version that contains it."""
        return {
            date.fromisoformat(day): version or latest_version
            for latest_version in self.versions()[-1:]
            for day, version in json.loads(self.note(latest_version)).items()
        }

    def read(self) -> DataFrame:
        folders = [
            f"{self.path}/edition={day}/version={v}"
            for day, v in self.editions().items()
        ]
        return self._read(
            [folder for folder in folders if HadoopPath(self.spark, folder).exists()]
        )


class MergeOnReadTable(_Table):
    """A keyed table that stores each write as a delta and merges the deltas on read.

    ``merge`` reduces stored rows to one per key; it can be omitted if writes only insert new keys.
    Every ``compact_every``-th write compacts the table, which caps the number of versions a reader opens.
    """

    _WHOLE = "whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._compact_every = compact_every

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        self._write(df, number, self._WHOLE)

    def upsert(self, updates_df: DataFrame, number: int | None = None) -> None:
        """Upsert ``updates_df``, which must contain at most one row per key."""
        active_folders = self._live_folders(number)
        if len(active_folders) < self._compact_every:
            self._write(updates_df, number)
        else:
            self.replace(
                self._merge(
                    self._read(active_folders).unionByName(self._conformed(updates_df))
                ),
                number,
            )

    def read(self, before: int | None = None) -> DataFrame:
        active_folders = self._live_folders(before)
        df = self._read(active_folders)
        return self._conformed(self._merge(df)) if len(active_folders) > 1 else df

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the folders of the latest full snapshot and all subsequent deltas, newest first."""
        active_folders = []
        for version in reversed(self.versions(before)):
            active_folders.append(self.folder(version))
            if self.note(version) == self._WHOLE:
                break
        return active_folders
