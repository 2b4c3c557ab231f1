"""Read listing CSV files as numbered lines.

A file in a directory named like ``2025-06-30`` belongs to the edition for that date. Large files are
read in splits like any other text source, and their lines are numbered without being shuffled.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from peerscreen.scaling.ordering import SLICE_COLUMN, number_sliced_rows
from peerscreen.sources.folders import HadoopPath

FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}

_EDITION_FOLDER_PATTERN = r"(?<![^/])(?:edition=)?(\d{4}-\d\d-\d\d)/(?=[^/]*\z)"


def read_listing_files(
    spark: SparkSession,
    path: str,
    edition: date | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as ``edition``, ``file_name``, ``line_no`` and ``line_text``.

    Files outside a dated directory belong to ``edition``, which defaults to today in UTC. With ``latest_only``,
    the latest edition is determined from the paths, and files from other editions are not opened.
    """
    edition = edition or datetime.now(timezone.utc).date()
    options = {} if HadoopPath(spark, path).is_file() else FILE_OPTIONS
    lines = add_file_metadata(spark.read.options(**options).text(path), path, edition)
    if latest_only:
        files = (
            spark.read.options(**options)
            .format("binaryFile")
            .load(path)
            .withColumn("value", lit(""))
        )
        latest_edition = (
            add_file_metadata(files, path, edition).agg(F.max("edition")).first()[0]
        )
        lines = lines.filter(col("edition") == lit(latest_edition))
    return number_lines(lines)


def add_file_metadata(
    lines: DataFrame, root: str, edition: date | None = None
) -> DataFrame:
    """Add the edition, file name and split offset to each line of a batch or streaming text source."""
    root_length = len(
        urlparse(HadoopPath(lines.sparkSession, root).uri(), allow_fragments=False).path
    )
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_path = nullif(substr(path, lit(root_length + 2)), lit(""))
    file_name = coalesce(
        regexp_replace(relative_path, _EDITION_FOLDER_PATTERN, ""),
        substring_index(path, "/", -1),
    )
    path_edition = regexp_extract(path, _EDITION_FOLDER_PATTERN, 1).try_cast("date")
    return lines.select(
        coalesce(path_edition, lit(edition or datetime.now(timezone.utc).date())).alias(
            "edition"
        ),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias(SLICE_COLUMN),
        make_valid_utf8("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata``, which must retain their original order and partitioning."""
    numbered = number_sliced_rows(lines, ["edition", "file_name"], "line_no")
    return numbered.select("edition", "file_name", "line_no", "line_text")
