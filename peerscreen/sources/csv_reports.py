"""Read and write reports as directories of UTF-8 CSV files, sorted when read in file name order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerscreen.sources.folders import HadoopPath

# RFC 4180 quoting, with whitespace preserved. Spark's defaults escape with backslashes and trim.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str], columns: Sequence[str]
) -> str:
    """Write ``columns`` sorted by ``order_by`` to a new directory. Nulls and empty strings become empty fields."""
    df.orderBy(*order_by).select(*columns).write.options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)
    return path


def write_partitioned_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    partition_col: str,
    expected_values: Iterable[object],
) -> list[str]:
    """Write one report per partition value in a single job, each to ``<path>/<partition_col>=<value>``.

    Any of the ``expected_values`` with no rows gets a header-only report.
    """
    sorted_df = df.orderBy(partition_col, *order_by).select(partition_col, *columns)
    sorted_df.write.options(**_CSV_OPTIONS, emptyValue="").partitionBy(
        partition_col
    ).csv(path)
    partition_dirs = list(
        dict.fromkeys(f"{partition_col}={value}" for value in expected_values)
    )
    for name in set(partition_dirs).difference(
        HadoopPath(df.sparkSession, path).children()
    ):
        HadoopPath(df.sparkSession, f"{path}/{name}/part-00000.csv").write_text(
            ",".join(columns) + "\n"
        )
    return [f"{path}/{name}" for name in partition_dirs]


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report, validating its header against ``schema``. Empty fields become null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
