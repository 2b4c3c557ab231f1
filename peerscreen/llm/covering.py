"""Hamming-distance similarity join on 64-bit fingerprints, by replicating each to its nearby anchors.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (ICDT 2014).
The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has exactly one
*home* anchor within one bit. A string is replicated to every anchor within that radius plus the threshold, so
it is guaranteed to be co-located with each of its neighbours at that neighbour's home anchor.

One code over all 64 bits would need about 10,000 replicas for a threshold of 3. The fingerprint is therefore
split into enough segments that any two neighbours differ by at most one bit in at least one of them, and
each segment is covered by its own code. For a threshold of 3 this gives two 31-bit codes, with
2**27 anchors in total and about 31 replicas of each fingerprint.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from peerscreen.runtime import materialize
from peerscreen.scaling.joins import join_lookup

CELL_SIZE = 1024
MAX_DISTANCE = 17

_COVERING_RADIUS = 1
_MAX_PENDING_EDGES = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``low, high`` edges between distinct fingerprints, with the same connected components as all close pairs.

    Every pair within ``max_distance`` bits is found, but each task emits only a spanning forest of its pairs.
    An anchor with more than ``cell_size`` fingerprints is split into a grid of cells spread across tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    # Replication and comparison cost far more than the input size suggests, so Spark must not coalesce these partitions.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduplicated = materialize(
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.hash("fingerprint"))
    )
    cells = _split_skewed_anchors(
        replicate_to_anchors(deduplicated, max_distance), cell_size
    )
    sorted_cells = cells.repartition(
        n_partitions, "anchor", "cell"
    ).sortWithinPartitions("anchor", "cell")
    return sorted_cells.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "low bigint, high bigint"
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, anchor, at_home`` for every anchor that a fingerprint is replicated to."""
    n_segments = max_distance // 2 + 1
    n_parity_bits = (64 // n_segments + 1).bit_length() - 1
    code_length = 2**n_parity_bits - 1
    # Store the segment index in the high bits so that anchors of different codes do not collide.
    segments = [
        shiftrightunsigned("fingerprint", segment_idx * code_length)
        .bitwiseAND(2**code_length - 1)
        .bitwiseOR(segment_idx << code_length)
        for segment_idx in range(n_segments)
    ]
    parity_masks = [
        sum(1 << bit for bit in range(code_length) if (bit + 1) >> parity_bit & 1)
        for parity_bit in range(n_parity_bits)
    ]
    syndrome = reduce(
        add,
        [
            bit_count(col("segment").bitwiseAND(mask)) % 2 * 2**i
            for i, mask in enumerate(parity_masks)
        ],
    )
    syndrome_table = _flips_by_syndrome(
        code_length, _COVERING_RADIUS + max_distance // n_segments
    )
    flip_masks = from_json(lit(str(syndrome_table)), "array<array<bigint>>")[syndrome]
    return (
        fingerprints.select("fingerprint", explode(array(*segments)).alias("segment"))
        .withColumn("flip", explode(flip_masks))
        .select(
            "fingerprint",
            col("segment").bitwiseXOR(col("flip")).alias("anchor"),
            (bit_count("flip") <= _COVERING_RADIUS).alias("at_home"),
        )
    )


def _flips_by_syndrome(code_length: int, max_flips: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks with at most ``max_flips`` set bits that produce a codeword."""
    table: list[list[int]] = [[] for _ in range(code_length + 1)]
    for weight in range(max_flips + 1):
        for bits in itertools.combinations(range(code_length), weight):
            table[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return table


def _split_skewed_anchors(replicas: DataFrame, cell_size: int) -> DataFrame:
    """Grid-partition each anchor: ``at_home`` fingerprints go to one row as ``host``, and all to one column as ``guest``."""
    grid_sizes = replicas.groupBy("anchor").agg(
        greatest(ceil(count_if("at_home") / cell_size), lit(1)).alias("n_rows"),
        ceil(count("*") / cell_size).alias("n_columns"),
    )
    with_grid_sizes = join_lookup(
        replicas, grid_sizes.filter(col("n_columns") > 1), ["anchor"], "left"
    )
    n_rows = coalesce("n_rows", lit(1))
    n_columns = coalesce("n_columns", lit(1))
    row_start = pmod(xxhash64("fingerprint"), n_rows) * n_columns
    row_end = row_start + n_columns - 1
    grid_column = pmod(xxhash64("fingerprint"), n_columns)
    column_cells = sequence(grid_column, n_rows * n_columns - 1, n_columns)
    cells = when(
        col("at_home"), array_union(column_cells, sequence(row_start, row_end))
    ).otherwise(column_cells)
    return with_grid_sizes.withColumn("cell", explode(cells)).select(
        "anchor",
        "cell",
        "fingerprint",
        (col("at_home") & col("cell").between(row_start, row_end)).alias("host"),
        (col("cell") % n_columns == grid_column).alias("guest"),
    )


def _find_cell_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_edges, n_pending = [], 0
    for left, right in _iter_cell_candidates(batches):
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        # Each pair appears at both home anchors, so emit it only where the smaller fingerprint is on the left.
        left_idx, right_idx = np.nonzero(
            (distances <= max_distance) & (left[:, None] < right)
        )
        if len(left_idx):
            pending_edges.append(np.stack([left[left_idx], right[right_idx]]))
            n_pending += len(left_idx)
        if n_pending >= _MAX_PENDING_EDGES:
            yield _build_spanning_forest(np.hstack(pending_edges))
            pending_edges, n_pending = [], 0
    if pending_edges:
        yield _build_spanning_forest(np.hstack(pending_edges))


def _iter_cell_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left (``host``) and right (``guest``) sides of each multi-row cell with a host, from rows sorted by cell."""
    carryover = np.empty((5, 0), np.int64)
    # Anchors are never negative, so the trailing sentinel row only flushes the last cell.
    arrays = (
        np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        for batch in batches
    )
    for chunk in itertools.chain(arrays, [np.full((5, 1), -1)]):
        rows = np.hstack([carryover, chunk])
        anchor, cell, fingerprint, is_left, is_right = rows
        boundaries = np.r_[
            0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])) + 1
        ]
        has_candidates = (np.diff(boundaries) > 1) & (
            np.diff(np.r_[0, np.cumsum(is_left)][boundaries]) > 0
        )
        for start, end in zip(
            boundaries[:-1][has_candidates], boundaries[1:][has_candidates]
        ):
            cell_fingerprints = fingerprint[start:end]
            yield cell_fingerprints[is_left[start:end] == 1], cell_fingerprints[
                is_right[start:end] == 1
            ]
        carryover = rows[:, boundaries[-1] :]


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x n array of edges to one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"low": nodes[root[is_non_root]], "high": nodes[is_non_root]}
    )
