"""Bloom filter prefiltering for joins whose build side is too large to broadcast.

Build-side keys are inserted into a split block Bloom filter (Putze, Sanders and Singler, WEA 2007), built and probed
using only DataFrame functions. Each block is one row of eight longs, and a key sets one bit in each of them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from peerscreen.runtime import materialize, temp_column_name

# Caps the broadcast bitset at 64 MiB regardless of the number of keys.
MAX_BLOCKS = 2**20
# At this many keys, the largest filter still rejects two thirds of non-matching rows.
MAX_KEYS = 128 * MAX_BLOCKS

_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 48


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Matching is null-safe and uses the columns of ``keys_df``. The filter is sized for ``n_keys`` keys, with a
    false positive rate of about 1% until its size reaches ``MAX_BLOCKS``.
    """
    key_cols = keys_df.columns
    block_col = temp_column_name("block")
    word_cols = [temp_column_name("word") for _ in range(_BLOCK_WORDS)]
    key_hash = xxhash64(*key_cols)
    block_index = pmod(
        xxhash64(key_hash), lit(min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    )
    bit_positions = {
        word: shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(word_cols)
    }

    cast_keys = keys_df.select(
        *[col(key).try_cast(df.schema[key].dataType).alias(key) for key in key_cols]
    )
    one = lit(1).cast("long")
    bitmask_exprs = [
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in bit_positions.items()
    ]
    blocks = materialize(
        cast_keys.groupBy(block_index.alias(block_col)).agg(*bitmask_exprs)
    )

    probed = df.join(broadcast(blocks), block_index == col(block_col), "left")
    might_match = reduce(
        and_, [bit_get(word, bit).eqNullSafe(1) for word, bit in bit_positions.items()]
    )
    return probed.filter(might_match).drop(block_col, *word_cols), probed.filter(
        ~might_match
    ).drop(block_col, *word_cols)
