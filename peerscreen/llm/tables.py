"""Helpers for reading corpus tables and joining annotations back to documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from peerscreen.llm.sieve import MAX_KEYS, split_by_bloom_filter
from peerscreen.runtime import temp_column_name
from peerscreen.scaling.joins import (
    join_lookup,
    fits_broadcast,
    materialize_and_measure,
    n_rows,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> dict[str, Column]:
    """Return the join key that identifies a document in narrow tables. The hash distinguishes texts sharing an id."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def select_aliased(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select(*[column.alias(name) for name, column in columns.items()])


def join_annotations(
    df: DataFrame, annotations: DataFrame, key: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``annotations`` (one row per key) to ``df``, evaluating the ``key`` expressions on ``df``.

    Wide rows are not shuffled if the annotations can be broadcast. Otherwise hot keys are split, and a filtering join
    uses a Bloom filter to shuffle only rows that may match, provided there are at most ``MAX_KEYS`` keys.
    Non-key columns of ``annotations`` replace columns of the same name in ``df``.
    """
    temp_names = {name: temp_column_name(name) for name in key}
    keyed = df.withColumns({temp_names[name]: column for name, column in key.items()})
    keyed = keyed.drop(*(name for name in annotations.columns if name not in key))
    annotations, join_keys = materialize_and_measure(
        annotations.withColumnsRenamed(temp_names)
    ), list(temp_names.values())
    if how == "left" or fits_broadcast(annotations) or n_rows(annotations) > MAX_KEYS:
        return join_lookup(keyed, annotations, join_keys, how).drop(*join_keys)
    candidates, unmatched = split_by_bloom_filter(
        keyed, annotations.select(*join_keys), n_rows(annotations)
    )
    joined = join_lookup(candidates, annotations, join_keys, how)
    return (joined.union(unmatched) if how == "left_anti" else joined).drop(*join_keys)
