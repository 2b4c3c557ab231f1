"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024). A
vector's terms are its components, split by sign. The index groups documents into blocks and stores, per block,
the maximum of every term and a forward index of the vectors. A query's weights times those maxima give an upper
bound on the block's scores. Blocks are scored in descending bound order until the bound is below the k-th best score.

The index is sharded and the queries are batched; a task holds one tile (one shard and one batch) at a time. Shards are
searched in groups of increasing size. Each query's current k-th hit is the threshold for the next group, so later shards
prune from their first block on, and the number of hits collected per query is logarithmic in the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from peerscreen.runtime import materialize, materialize_with_aggregate
from peerscreen.scaling.joins import join_lookup
from peerscreen.scaling.ordering import top_k

# Vector components per shard and per query batch: 32 MiB each as longs, regardless of vector width.
TILE_COMPONENTS = 2**22

# Minimum vector width used for sizing, which also caps the number of rows in a tile.
_MIN_WIDTH = 64
_SHARD_GROWTH_FACTOR = 8
_BLOCK_SCHEMA = (
    "shard int, ids array<bigint>, term_maxima array<bigint>, forward array<bigint>"
)
_QUERY_BATCH_SIZE = 1024
_MAX_BLOCKS_PER_ROUND = 128
# The smallest long that can be negated without overflow.
_NO_SCORE = -(2**63) + 1


def quantize(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class BlockIndex:
    """A table of ``blocks`` covering all vectors, hash-partitioned by id into ``n_shards`` shards."""

    blocks: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, block_size: int = 32, shard_size: int | None = None
    ) -> BlockIndex:
        """Index ``vec_id, vector`` (an integer array), by default in shards of ``TILE_COMPONENTS`` components.

        Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the smallest
        vector. Vectors may differ in length; missing components are treated as 0.
        """

        def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
            return _index_shard(key[0], rows.sort_by("vec_id"), block_size)

        vectors, n_shards = _prepare_vectors(vectors, shard_size)
        n_shards = max(n_shards, vectors.sparkSession.sparkContext.defaultParallelism)
        sharded = vectors.withColumn(
            "shard", _hash_partition_id(n_shards).cast("int")
        ).repartitionById(n_shards, "shard")
        return cls(
            materialize(
                sharded.groupBy("shard").applyInArrow(index_shard, _BLOCK_SCHEMA)
            ),
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` highest-scoring vectors per query.

        ``queries`` are preprocessed like the indexed rows. Ties go to the smaller ``vec_id``, and ``skip_own``
        excludes the vector with the query's id. Scores that would overflow a long are clamped.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_tile(blocks: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_tile(blocks, query_table, k, skip_own)

        def search_shards(
            shards: range, queries_with_thresholds: DataFrame
        ) -> DataFrame:
            blocks, batches = self._tiles(shards, queries_with_thresholds, n_batches)
            return blocks.cogroup(batches).applyInArrow(
                search_tile, "query_id bigint, vec_id bigint, score bigint"
            )

        queries, n_batches = _prepare_vectors(queries, batch_size)
        first_shard_batch, *remaining_shard_batches = _iter_shard_batches(self.n_shards)
        null_thresholds = {
            "bar_id": lit(None).cast("long"),
            "bar_score": lit(None).cast("long"),
        }
        top_hits = _get_top_k_hits(
            search_shards(first_shard_batch, queries.withColumns(null_thresholds)), k
        )
        for shards in remaining_shard_batches:
            top_hits = materialize(top_hits)
            thresholds = (
                top_hits.filter(col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "bar_id", "bar_score")
            )
            top_hits = _get_top_k_hits(
                search_shards(
                    shards, join_lookup(queries, thresholds, ["vec_id"], "left")
                ).union(top_hits.drop("rank")),
                k,
            )
        return top_hits

    def _tiles(
        self, shards: range, queries: DataFrame, n_batches: int
    ) -> list[GroupedData]:
        """Replicate the blocks of ``shards`` and the ``queries``, and group both by tile, one per shard-batch pair."""
        n_tiles = n_batches * len(shards)
        first_tile = _hash_partition_id(n_batches) * len(shards)
        shard_tiles = sequence(
            col("shard").cast("long") - shards.start, lit(n_tiles - 1), lit(len(shards))
        )
        batch_tiles = sequence(first_tile, first_tile + len(shards) - 1)
        n_partitions = min(
            n_tiles,
            max(
                self.n_shards,
                int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        blocks = self.blocks.filter(col("shard").between(shards[0], shards[-1]))
        return [
            df.withColumn("tile", explode(tiles))
            .withColumn("task", (col("tile") % n_partitions).cast("int"))
            .repartitionById(n_partitions, "task")
            .groupBy("task", "tile")
            for df, tiles in ((blocks, shard_tiles), (queries, batch_tiles))
        ]


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    """Yield consecutive shard ranges, each multiplying the total searched so far by ``_SHARD_GROWTH_FACTOR``."""
    start = 0
    while start < n_shards:
        shards = range(start, min(max(start, 1) * _SHARD_GROWTH_FACTOR, n_shards))
        yield shards
        start = shards.stop


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_k(
        hits.withColumn("worse", -col("score")), ["query_id"], ["worse", "vec_id"], k
    )
    return top_hits.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _prepare_vectors(
    vectors: DataFrame, partition_size: int | None
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors and a partition count (``partition_size`` rows or ``TILE_COMPONENTS`` each)."""
    valid = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    typed = valid.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    shape = struct(count("*"), greatest(F.max(size("vector")), lit(_MIN_WIDTH)))
    deduplicated, (n_rows, width) = materialize_with_aggregate(
        typed.groupBy("vec_id").agg(F.min("vector").alias("vector")), shape
    )
    return deduplicated, max(
        math.ceil(n_rows / (partition_size or math.ceil(TILE_COMPONENTS / width))), 1
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


class Shard(NamedTuple):
    """An in-memory shard, with an ``ids`` array, a ``forward`` matrix and a row of ``term_maxima`` per block."""

    ids: list[np.ndarray]
    forward: list[np.ndarray]
    term_maxima: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table) -> Shard:
        ids = [block.values.to_numpy() for block in blocks["ids"]]
        forward = [
            block.values.to_numpy().reshape(len(block_ids), -1)
            for block, block_ids in zip(blocks["forward"], ids)
        ]
        return cls(ids, forward, _to_matrix(blocks["term_maxima"]))

    def best(
        self,
        queries: np.ndarray,
        k: int,
        threshold_ids: np.ndarray | int = 0,
        threshold_scores: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of each query's top ``k`` hits above its threshold, and the number of blocks scored.

        Thresholds are hits from other shards, passed as column vectors with one row per query, and pad unfilled slots.
        Queries advance together in rounds of doubling size, so all queries that need a block share one matrix product.
        """
        dtype = _select_exact_dtype(queries, self.term_maxima)
        upper_bounds = _inner_products(_split_by_sign(queries), self.term_maxima, dtype)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        weights = queries.astype(dtype)
        min_ids = np.array([ids.min() for ids in self.ids])
        best_ids, best_scores = np.full((len(queries), k), threshold_ids), np.full(
            (len(queries), k), threshold_scores
        )

        def beats_kth_hit(
            query_idx: np.ndarray | slice, ids: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            kth_id = best_ids[query_idx, -1:]
            kth_score = best_scores[query_idx, -1:]
            return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

        offset = n_scored = 0
        while offset < len(self.ids):
            round_blocks = block_order[
                :, offset : offset + min(offset + 1, _MAX_BLOCKS_PER_ROUND)
            ]
            round_bounds = np.take_along_axis(upper_bounds, round_blocks, axis=1)
            if (round_bounds[:, 0] < best_scores[:, -1]).all():
                break
            needs_scoring = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                needs_scoring,
                round_blocks,
                beats_kth_hit(slice(None), min_ids[round_blocks], round_bounds),
                axis=1,
            )
            candidates = [
                (
                    np.repeat(np.arange(len(queries)), k),
                    best_ids.ravel(),
                    best_scores.ravel(),
                )
            ]
            for block in np.flatnonzero(needs_scoring.any(axis=0)):
                active_queries = np.flatnonzero(needs_scoring[:, block])
                scores = _inner_products(
                    weights[active_queries], self.forward[block], dtype
                )
                active_idx, doc_idx = np.nonzero(
                    beats_kth_hit(active_queries, self.ids[block], scores)
                )
                candidates.append(
                    (
                        active_queries[active_idx],
                        self.ids[block][doc_idx],
                        scores[active_idx, doc_idx],
                    )
                )
            query_idx, ids, scores = map(np.concatenate, zip(*candidates))
            ranked_idx = np.lexsort((ids, -scores, query_idx))
            top_idx = ranked_idx[
                np.searchsorted(query_idx[ranked_idx], np.arange(len(queries)))[:, None]
                + np.arange(k)
            ]
            best_ids, best_scores = ids[top_idx], scores[top_idx]
            offset = offset + round_blocks.shape[1]
            n_scored = n_scored + int(needs_scoring.sum())
        return best_ids, best_scores, n_scored


def _index_shard(shard_id: pa.Scalar, rows: pa.Table, block_size: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    blocks = _split_into_blocks(np.arange(len(ids)), vectors, block_size)
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(blocks)),
            "ids": [ids[block] for block in blocks],
            "term_maxima": [
                _split_by_sign(vectors[block]).max(axis=0) for block in blocks
            ],
            "forward": [vectors[block].ravel() for block in blocks],
        }
    )


def _split_into_blocks(
    indices: np.ndarray, vectors: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Recursively bisect documents on their highest-variance component, so that block maxima give tight bounds."""
    if len(indices) <= block_size:
        return [indices]
    indices = indices[
        np.argsort(
            vectors[indices, vectors[indices].var(axis=0).argmax()], kind="stable"
        )
    ]
    mid = math.ceil(len(indices) / block_size / 2) * block_size
    return _split_into_blocks(indices[:mid], vectors, block_size) + _split_into_blocks(
        indices[mid:], vectors, block_size
    )


def _search_tile(
    blocks: pa.Table, query_table: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(blocks):
        shard = Shard.of(blocks)
        for batch in query_table.to_batches(_QUERY_BATCH_SIZE):
            threshold_ids = batch["bar_id"].fill_null(0).to_numpy()[:, None]
            threshold_scores = (
                batch["bar_score"].fill_null(_NO_SCORE).to_numpy()[:, None]
            )
            queries = _to_matrix(batch["vector"], shard.forward[0].shape[1])
            ids, scores, _ = shard.best(
                queries, k + skip_own, threshold_ids, threshold_scores
            )
            query_ids = np.broadcast_to(batch["vec_id"].to_numpy()[:, None], ids.shape)
            is_hit = ((ids != threshold_ids) | (scores != threshold_scores)) & ~(
                (ids == query_ids) & skip_own
            )
            hits.append(np.stack([query_ids[is_hit], ids[is_hit], scores[is_hit]]))
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` (default: the longest list's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=width or 1)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy().clip(min=_NO_SCORE)
    return matrix[:, :width]


def _split_by_sign(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([np.maximum(vectors, 0), np.maximum(-vectors, 0)])


def _select_exact_dtype(queries: np.ndarray, term_maxima: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product exactly."""
    max_magnitude = (
        np.abs(queries.astype(float))
        @ term_maxima.reshape(-1, queries.shape[1]).max(axis=0)
    ).max()
    return (
        np.float64
        if max_magnitude < 2**52
        else np.int64 if max_magnitude < 2**62 else object
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, dtype: type
) -> np.ndarray:
    products = queries.astype(dtype, copy=False) @ vectors.T.astype(dtype)
    return (
        products.clip(_NO_SCORE + 1, -_NO_SCORE) if dtype is object else products
    ).astype(np.int64)
