"""Assign documents to shards using Maglev consistent hashing.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016). Slot counts
differ by at most one between shards, a document's shard depends only on its id and the layout, and
adding or removing a shard moves few documents between the other shards.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from peerscreen.runtime import materialize, temp_column_name

# The largest prime below 2**20. Caps the size of the broadcast table regardless of corpus size.
MAX_SLOTS = 1_048_573


@dataclass(frozen=True)
class ShardLayout:
    """Shard ids and a prime number of lookup table slots. Using 100 slots per shard balances shards to within 1%."""

    shards: Sequence[int] = range(64)
    n_slots: int = 65_537
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < len(set(self.shards)) == len(self.shards) <= self.n_slots:
            raise ValueError(
                "A layout needs distinct shards, at least one and no more than it has slots"
            )
        factors = range(2, math.isqrt(self.n_slots) + 1)
        if not 2 <= self.n_slots <= MAX_SLOTS or any(
            self.n_slots % factor == 0 for factor in factors
        ):
            raise ValueError(f"n_slots must be a prime of at most {MAX_SLOTS}")

    def lookup_table(self) -> list[int]:
        """Build the slot-to-shard table round-robin, assigning each shard the next free slot in its preference list."""
        shard_by_slot: dict[int, int] = {}
        round_robin = itertools.cycle(
            [(shard, self._preferences(shard)) for shard in sorted(self.shards)]
        )
        for shard, preferences in itertools.islice(round_robin, self.n_slots):
            shard_by_slot[
                next(slot for slot in preferences if slot not in shard_by_slot)
            ] = shard
        return [shard_by_slot[slot] for slot in range(self.n_slots)]

    def _preferences(self, shard: int) -> Iterator[int]:
        """Return the shard's permutation of the slots. Any stride visits each slot once because ``n_slots`` is prime."""
        digest = hashlib.sha256(f"{self.seed}/{shard}".encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.n_slots
        stride = int.from_bytes(digest[8:16]) % (self.n_slots - 1) + 1
        return ((offset + i * stride) % self.n_slots for i in range(self.n_slots))


def assign_shards(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add a ``shard`` column without a shuffle.

    Rows with the same id get the same shard. Rows with a null id are hashed by their text, which may also be null.
    """
    slot_col = temp_column_name("slot")
    shard_by_slot = from_json(lit(str(layout.lookup_table())), "array<int>")
    lookup_table = materialize(
        docs.sparkSession.range(1, numPartitions=1).select(
            posexplode(shard_by_slot).alias(slot_col, "shard")
        )
    )
    doc_id = col("doc_id").cast("long")
    doc_hash = xxhash64(lit(layout.seed), doc_id, when(doc_id.isNull(), col("text")))
    docs_with_slot = docs.drop("shard").withColumn(
        slot_col, pmod(doc_hash, lit(layout.n_slots)).cast("int")
    )
    return docs_with_slot.join(broadcast(lookup_table), slot_col).drop(slot_col)


def repartition_by_shard(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Apply ``assign_shards`` and rebalance partitions by shard. Large shards are split across multiple tasks."""
    return assign_shards(docs, layout).hint("rebalance", "shard")


def write_shards(docs: DataFrame, layout: ShardLayout, path: str) -> DataFrame:
    """Write a Parquet partition ``shard=<n>`` per non-empty shard to the new directory ``path``, and read them back."""
    sharded = repartition_by_shard(docs, layout)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
