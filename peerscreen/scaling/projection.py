"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot do that with the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
