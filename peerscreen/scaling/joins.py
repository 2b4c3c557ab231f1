"""Lookup joins and aggregations for tables whose keys may be heavily skewed."""

from __future__ import annotations

import re
import weakref
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from peerscreen.runtime import materialize, materialize_with_aggregate, temp_column_name

BROADCAST_THRESHOLD_KEY = "spark.peerscreen.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.002

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")

_size_cache: weakref.WeakKeyDictionary[DataFrame, Row] = weakref.WeakKeyDictionary()


def materialize_and_measure(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and cache its row count and estimated size for reuse across joins."""
    if df not in _size_cache:
        n_bytes = coalesce(F.sum(_estimate_row_bytes(df)), lit(0))
        df, size_stats = materialize_with_aggregate(
            df, struct(count("*").alias("rows"), n_bytes.alias("bytes"))
        )
        _size_cache[df] = size_stats
    return df


def n_rows(df: DataFrame) -> int:
    """Return the cached row count of a DataFrame from ``materialize_and_measure``."""
    return _size_cache[df]["rows"]


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and, if small enough to broadcast, coalesce it to one partition to sort without a shuffle."""
    df = materialize_and_measure(df)
    return df.coalesce(1) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a DataFrame from ``materialize_and_measure`` fits within ``max_bytes``.

    The threshold defaults to the session's value for ``BROADCAST_THRESHOLD_KEY``.
    """
    if max_bytes is None:
        max_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
    return _size_cache[df]["bytes"] <= max_bytes


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    The lookup is materialized and measured. If it fits within ``broadcast_bytes``, it is broadcast and
    ``df`` is not shuffled. Otherwise both sides are shuffled, with the hot keys of ``df`` salted.
    ``how`` is one of ``inner``, ``left``, ``left_semi`` and ``left_anti``.
    """
    lookup_df = materialize_and_measure(lookup_df)
    if fits_broadcast(lookup_df, broadcast_bytes):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def join_aggregated(
    df: DataFrame,
    source_df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    key: str,
) -> DataFrame:
    """Left-join ``df`` to ``reduce_fn(source_df)``, which groups wide rows by ``key``, shuffling them only once.

    Non-skewed keys reuse the aggregation's partitioning. The few hot keys of ``df`` are aggregated and joined separately.
    """
    key_counts = (
        df.groupBy(when(_may_be_hot(df, [key]), xxhash64(key))).count().collect()
    )
    hot_threshold = max(
        HOT_KEY_SHARE * sum(n for _, n in key_counts), 1 / HOT_KEY_SHARE
    )
    hot_key_hashes = [
        key_hash
        for key_hash, n in key_counts
        if key_hash is not None and n > hot_threshold
    ]
    if not hot_key_hashes:
        return df.join(reduce_fn(source_df), key, "left")
    is_hot = xxhash64(key).isin(hot_key_hashes)
    non_skewed_df = df.filter(~is_hot).join(
        reduce_fn(source_df.filter(~is_hot)), key, "left"
    )
    skewed_df = join_lookup(
        df.filter(is_hot),
        reduce_fn(source_df.filter(is_hot).dropna(subset=key)),
        [key],
        "left",
    )
    return non_skewed_df.unionByName(skewed_df)


def reduce_per_key(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    min_partitions: int = 1,
) -> DataFrame:
    """Apply ``reduce_fn``, a chain of aggregations and windows whose keys all include ``key``, with one shuffle.

    Non-skewed keys are repartitioned once, and every step reuses that partitioning. The few hot keys are reduced
    separately, step by step, so no task receives all rows of a hot key. ``df`` is scanned three times, so
    materialize it first.
    """
    is_hot = _may_be_hot(df, [key])
    # Without an explicit count, AQE would coalesce partitions by size, regardless of how many steps each task runs.
    n_partitions = max(
        min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return reduce_fn(df.filter(~is_hot).repartition(n_partitions, key)).unionByName(
        reduce_fn(df.filter(is_hot))
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a broadcast semi-join on ``keys_df`` to reduce the size of a later shuffle.

    If ``keys_df`` is too large to broadcast, ``df`` is returned unfiltered, so the caller still needs its own join.
    """
    keys_df = materialize_and_measure(keys_df)
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def anti_join_stored(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return rows of ``df`` missing from the possibly much larger ``stored_df``. ``key`` must be unique in both."""
    if not stored_df.inputFiles():
        return df
    df = materialize(df)
    return df.join(
        prefilter_by_keys(stored_df.select(key), df.select(key)), key, "left_anti"
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in key_aliases.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row in a hash table, in bytes."""
    terms = [f"{32 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(" + ".join(terms))


def _may_be_hot(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key with over ``HOT_KEY_SHARE`` of the rows, plus a few false positives.

    A single pass with no shuffle finds at most ``1 / HOT_KEY_SHARE`` candidates.
    """
    key_hash = xxhash64(*keys)
    candidate_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return key_hash.isin(candidate_hashes)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions, replicating only their lookup rows.

    The salt is a hash of the row's values and its input partition ID. Duplicate rows are therefore no
    more skewed than in the input, and a retried task assigns the same salts as the first attempt.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(_may_be_hot(df, keys), 2 * n_partitions).otherwise(1)
    hashable_columns = [
        _quote_identifier(field.name)
        for field in df.schema
        if not _UNHASHABLE_TYPE_PATTERN.search(field.dataType.simpleString())
    ]
    salt_column = temp_column_name("salt")
    salted_df = df.withColumn(
        salt_column,
        pmod(xxhash64(spark_partition_id(), *hashable_columns), n_salts).cast("int"),
    )
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), n_salts - 1))
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, salt_column], how
    ).drop(salt_column)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
