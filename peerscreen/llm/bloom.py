"""Duplicate key detection using two Bloom filters: one for keys seen once and one for keys seen twice.

Both are blocked Bloom filters: a key sets four bits within one 64-bit word. A bit is set in the second filter when
it was already set in the first, so filter pairs can be merged in any order and there are no false negatives. With 16
bits per key, the false positive rate is about 1 in 200.

Only the second filter is needed to test keys, and it is sparse. It is therefore folded (OR-ed into fewer words) before
being broadcast, so its size scales with the number of duplicate keys rather than the total number of keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from peerscreen.runtime import materialize_with_aggregate, temp_column_name
from peerscreen.scaling.joins import join_lookup

BITS_PER_KEY = 16
BROADCAST_BYTES = 128 * 2**20

_NUM_HASHES = 4
_QUARTER_WORD_MASK = 2**16 - 1
# Set bits per word of a folded filter: the target, and the maximum that keeps false positives to about 5%.
_FOLDED_BITS, _MOST_FOLDED_BITS = 4, 32
_SEGMENT_WORDS = 2**14
_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"


def find_duplicate_candidates(
    df: DataFrame,
    key: str,
    n_rows: int,
    bits_per_key: float = BITS_PER_KEY,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus a few false positives. ``df`` is scanned at least twice.

    The filters are sized for ``n_rows`` and merged by segment, so no task holds a full filter during the
    build. If the seen-twice filter can be folded into ``broadcast_bytes``, it is broadcast and ``df`` is
    filtered without a shuffle. If folding would saturate it, ``df`` is joined to a table of its words instead.
    """
    n_words = max(math.ceil(n_rows * bits_per_key / 64), 1)
    word_idx = pmod(xxhash64(key), lit(n_words))
    mask = _build_bit_mask(F.hash(key))
    duplicate_filter = _build_duplicate_filter(
        df.select(word_idx.alias("word"), mask.alias("once")), n_words
    )
    duplicate_filter, n_set_bits = materialize_with_aggregate(
        duplicate_filter, coalesce(F.sum(bit_count("twice")), lit(0))
    )
    n_folded_words = min(n_set_bits // _FOLDED_BITS + 1, n_words, broadcast_bytes // 8)
    if n_folded_words == n_words or n_set_bits < n_folded_words * _MOST_FOLDED_BITS:
        return df.filter(
            _lookup_folded_filter(
                duplicate_filter, n_folded_words, word_idx
            ).bitwiseAND(mask)
            == mask
        )
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    joined = join_lookup(
        df.withColumn(word_col, word_idx),
        duplicate_filter.toDF(word_col, bits_col),
        [word_col],
    )
    return joined.filter(col(bits_col).bitwiseAND(mask) == mask).drop(
        word_col, bits_col
    )


def _build_bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask with one bit set in each 16-bit quarter."""
    positions = [
        shiftrightunsigned(key_hash, 4 * quarter).bitwiseAND(15) + 16 * quarter
        for quarter in range(_NUM_HASHES)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_duplicate_filter(entries: DataFrame, n_words: int) -> DataFrame:
    """Return ``word, twice`` for the seen-twice words that could match a key: those with a bit set in every quarter."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_segments = max(math.ceil(n_words / _SEGMENT_WORDS), 4 * n_partitions)
    partial_filters = entries.withColumn("twice", lit(0).cast("long")).mapInArrow(
        _merge_batches, _FILTER_SCHEMA
    )
    segments = partial_filters.withColumn(
        "segment", (col("word") % n_segments).cast("int")
    )
    merged = segments.groupBy("segment").applyInArrow(_merge, _FILTER_SCHEMA)
    quarters = [
        shiftrightunsigned("twice", 16 * quarter).bitwiseAND(_QUARTER_WORD_MASK)
        for quarter in range(_NUM_HASHES)
    ]
    return merged.filter(least(*quarters) > 0).select("word", "twice")


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition into sparse partial filter pairs, flushing whenever the buffer fills."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 16 * _SEGMENT_WORDS:
            yield from _merge(pa.Table.from_batches(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _merge(pa.Table.from_batches(buffer)).to_batches()


def _merge(filters: pa.Table) -> pa.Table:
    """Merge to one row per word. A bit is set in ``twice`` if any input has it in ``twice`` or two have it in ``once``."""
    filters = filters.sort_by("word")
    word_indices, group_starts = np.unique(
        filters["word"].to_numpy(), return_index=True
    )
    seen_once, seen_twice = (
        np.unpackbits(filters[name].to_numpy().view(np.uint8))
        for name in ("once", "twice")
    )
    counts = np.add.reduceat(
        (seen_once + seen_twice).reshape(-1, 64), group_starts, dtype=np.uint32
    )
    seen_once, seen_twice = (
        np.packbits(counts >= min_count).view(np.int64) for min_count in (1, 2)
    )
    return pa.table({"word": word_indices, "once": seen_once, "twice": seen_twice})


def _lookup_folded_filter(
    duplicate_filter: DataFrame, n_folded_words: int, word_idx: Column
) -> Column:
    """Fold the filter by OR-ing words with the same index modulo ``n_folded_words``, broadcast it and look up ``word_idx``."""
    folded = duplicate_filter.groupBy((col("word") % n_folded_words).alias("word")).agg(
        bit_or("twice").alias("twice")
    )
    nonzero_words = folded.toArrow()
    bits = np.zeros(n_folded_words, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["twice"].to_numpy()
    broadcast_bits = duplicate_filter.sparkSession.sparkContext.broadcast(bits)

    @arrow_udf("bigint")
    def lookup_word(word_indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bits.value[word_indices.to_numpy()])

    return lookup_word(word_idx % n_folded_words)
