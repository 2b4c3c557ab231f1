"""Exact k-nearest-neighbour search in one dimension and in low-dimensional space.

Both searches require a unique ``row_ord`` and break ties by its lowest value. Rows with identical
coordinates share a single query, and only the first ``k + 1`` of them are neighbour candidates, so
heavily duplicated coordinates do not increase the search cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from peerscreen.runtime import (
    materialize,
    materialize_with_aggregate,
    ship_module_with_tasks,
)
from peerscreen.scaling.joins import join_lookup, materialize_and_measure
from peerscreen.scaling.ordering import number_rows, top_k

POSITIONS_PER_BLOCK = 4096
POINTS_PER_BOX = 20_000
SAMPLED_DEPTH = 16

_SAMPLE_PER_BOX = 32
_POINTS_PER_LEAF = 48

ship_module_with_tasks(__name__)


def find_nearest_neighbours_1d(
    df: DataFrame,
    key: str,
    position_col: str,
    carry_cols: Sequence[str],
    k: int,
    block_size: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add ``neighbours``: the ``k`` other rows in the group that are closest by ``position_col``.

    Each neighbour is a struct of ``distance``, ``row_ord`` and ``carry_cols``, nearest first. Neighbours lie
    within ``k`` distinct positions on either side, so the sorted positions are split into blocks that overlap by ``k``.
    """
    df = materialize(df)
    candidates = top_k(df, [key, position_col], ["row_ord"], k + 1)
    members = collect_list(struct(position_col, "row_ord", *carry_cols)).alias(
        "_members"
    )
    positions = number_rows(
        candidates.groupBy(key, position_col).agg(members),
        [key],
        [position_col],
        "_place",
    )

    position_rank = col("_place")
    block_ids = sequence(
        floor((position_rank - k) / block_size), floor((position_rank + k) / block_size)
    )
    neighbour_window = (
        Window.partitionBy(key, "_block").orderBy(position_rank).rowsBetween(-k, k)
    )

    def with_distance(neighbour: Column) -> Column:
        distance = F.abs(neighbour[position_col] - col(position_col)).alias("distance")
        return struct(
            distance,
            *[neighbour[name].alias(name) for name in ("row_ord", *carry_cols)],
        )

    nearest = (
        positions.withColumn("_block", explode(block_ids))
        .withColumn("_around", collect_list("_members").over(neighbour_window))
        .where(col("_block") == floor(position_rank / block_size))
        .select(
            key,
            position_col,
            _take_k_nearest(transform(flatten("_around"), with_distance), k + 1),
        )
    )
    return _drop_self_matches(join_lookup(df, nearest, [key, position_col]), k)


def find_nearest_neighbours_nd(
    df: DataFrame,
    axes: Sequence[str],
    k: int,
    box_size: int = POINTS_PER_BOX,
    sampled_depth: int = SAMPLED_DEPTH,
) -> DataFrame:
    """Add ``neighbours``: ``distance`` and ``row_ord`` of the ``k`` closest other rows.

    A k-d tree partitions the space into boxes of about ``box_size`` points, each searched by one task.
    To make the result exact, a query point also searches any box that is closer than the farthest
    neighbour in its own box. The first ``sampled_depth`` tree levels are built from a sample and sent
    to every task; deeper splits are joined as DataFrames, so the number of boxes is unbounded.
    """
    axes = list(axes)
    df = materialize(df)
    candidates = top_k(df.select("row_ord", *axes), axes, ["row_ord"], k + 1)
    candidates, n_points = materialize_with_aggregate(candidates, count("*"))
    depth = _compute_tree_depth(n_points, box_size)
    tree = _build_sampled_kd_tree(
        candidates.select(*axes), n_points, min(depth, sampled_depth)
    )

    points = materialize(
        _assign_to_boxes(candidates.withColumn("reach", lit(0.0)), axes, tree)
    )
    deeper_splits = []
    for _ in range(depth - tree.depth):
        deeper_splits.append(materialize_and_measure(_compute_box_splits(points, axes)))
        points = materialize(_assign_to_child_boxes(points, axes, deeper_splits[-1]))
    points = points.select("row_ord", *axes, "rank", "box")
    queries = (
        points.where(col("rank") == 1).withColumn("reach", lit(math.inf)).drop("rank")
    )
    local_matches = materialize(_search_boxes(queries, points, axes, k + 1))

    radius = coalesce(get("distances", k), lit(math.inf))
    radius_queries = _assign_to_boxes(
        local_matches.select("row_ord", *axes, radius.alias("reach")), axes, tree
    )
    for splits in deeper_splits:
        radius_queries = materialize(
            _assign_to_child_boxes(radius_queries, axes, splits)
        )
    cross_box_matches = _search_boxes(
        radius_queries.where("box != home"), points, axes, k + 1
    )

    matches = arrays_zip(
        col("distances").alias("distance"), col("row_ords").alias("row_ord")
    )
    nearest = (
        local_matches.unionByName(cross_box_matches)
        .groupBy(*axes)
        .agg(_take_k_nearest(flatten(collect_list(matches)), k + 1))
    )
    return _drop_self_matches(join_lookup(df, nearest, axes), k)


def _take_k_nearest(candidates: Column, k: int) -> Column:
    return F.slice(sort_array(candidates), 1, k).alias("neighbours")


def _drop_self_matches(df: DataFrame, k: int) -> DataFrame:
    neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["row_ord"] != col("row_ord")
    )
    return df.withColumn("neighbours", F.slice(neighbours, 1, k))


class _KdTree:
    """A k-d tree of fixed ``depth`` that splits each node near the median of its widest axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2**depth, dtype=np.int8)
        self.cut = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = np.ptp(node_points, axis=0).argmax()
                values = node_points[:, self.axis[node]]
                below_max = values[values < values.max()]
                self.cut[node] = min(
                    np.median(values), below_max.max(initial=values.min())
                )
            right_mask = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~right_mask],
                node_points[right_mask],
            )

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with every leaf that may lie within its radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            split_offset = points[index, self.axis[node]] - self.cut[node]
            left_mask = split_offset <= radius[index]
            right_mask = (split_offset > 0) | (-split_offset < radius[index])
            index = np.concatenate([index[left_mask], index[right_mask]])
            node = np.concatenate([2 * node[left_mask], 2 * node[right_mask] + 1])
        return index, node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        index, leaf = self.leaves_within(points, np.zeros(len(points)))
        return leaf[np.argsort(index)]


def _compute_tree_depth(n_points: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


def _build_sampled_kd_tree(points: DataFrame, n_points: int, depth: int) -> _KdTree:
    """Build a balanced k-d tree from a few sampled points per box. The splits affect only performance."""
    fraction = min(1.0, _SAMPLE_PER_BOX * 2**depth / max(n_points, 1))
    return _KdTree(
        points.sample(fraction, seed=0).toArrow().to_pandas().to_numpy(), depth
    )


def _assign_to_boxes(points: DataFrame, axes: list[str], tree: _KdTree) -> DataFrame:
    """Replicate each row to every ``box`` within its search radius, ``reach``; ``home`` is the box containing it."""

    def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coords = batch[axes].to_numpy()
            index, box = tree.leaves_within(coords, batch["reach"].to_numpy())
            yield batch.iloc[index].assign(box=box, home=tree.leaf_of(coords)[index])

    return points.mapInPandas(
        assign_batches, f"{points.schema.toDDL()}, box bigint, home bigint"
    )


def _compute_box_splits(points: DataFrame, axes: list[str]) -> DataFrame:
    """For each ``box``, return the index of its widest ``axis`` and a split value, ``cut``, near the median."""

    def build_split(axis_index: int, axis: str) -> Column:
        median = percentile_approx(axis, 0.5, 100)
        split_value = when(median < F.max(axis), median).otherwise(
            (F.min(axis) + F.max(axis)) / 2
        )
        return struct(
            (F.max(axis) - F.min(axis)).alias("width"),
            lit(axis_index).alias("axis"),
            split_value.alias("cut"),
        )

    widest = array_max(
        array(*[build_split(axis_index, axis) for axis_index, axis in enumerate(axes)])
    )
    return (
        points.groupBy("box")
        .agg(widest.alias("widest"))
        .select("box", "widest.axis", "widest.cut")
    )


def _assign_to_child_boxes(
    points: DataFrame, axes: list[str], splits: DataFrame
) -> DataFrame:
    """Move the rows from ``_assign_to_boxes`` one level down the tree. Empty boxes have no children."""
    split_offset = array(*axes)[col("axis")] - col("cut")
    radius = col("reach")
    left_child = 2 * col("box")
    children = array(
        when(split_offset <= radius, left_child),
        when((split_offset > 0) | (-split_offset < radius), left_child + 1),
    )
    home_box = when(
        col("box") == col("home"), left_child + (split_offset > 0).cast("long")
    ).otherwise(0)
    joined = join_lookup(points, splits, ["box"]).withColumn("home", home_box)
    return joined.withColumn("box", explode(array_compact(children))).drop(
        "axis", "cut"
    )


def _search_boxes(
    queries: DataFrame, points: DataFrame, axes: list[str], k: int
) -> DataFrame:
    """For each query and box, return ``distances`` and ``row_ords`` of the ``k`` nearest points within ``reach``."""

    def search_box(queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        points_pdf = points_pdf.sort_values("row_ord")
        radius = queries_pdf["reach"].to_numpy()
        query_idx, point_idx, distances = _find_k_nearest(
            queries_pdf[axes].to_numpy(), radius, points_pdf[axes].to_numpy(), k
        )
        offsets = np.searchsorted(query_idx, np.arange(1, len(queries_pdf)))
        row_ords = points_pdf["row_ord"].to_numpy()[point_idx]
        matches = {
            "distances": np.split(distances, offsets),
            "row_ords": np.split(row_ords, offsets),
        }
        return queries_pdf[["row_ord", *axes]].assign(**matches)

    schema = f"{queries.select('row_ord', *axes).schema.toDDL()}, distances array<double>, row_ords array<bigint>"
    return (
        queries.groupBy("box")
        .cogroup(points.toDF(*points.columns).groupBy("box"))
        .applyInPandas(search_box, schema)
    )


def _find_k_nearest(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, point index and distance for each query's ``k`` nearest points within its radius, in order."""
    tree = _KdTree(points, _compute_tree_depth(len(points), _POINTS_PER_LEAF))
    points_by_leaf = _group_indices_by_label(tree.leaf_of(points))

    def compute_distances(
        index: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for leaf, pair_idx in _group_indices_by_label(leaves).items():
            query_idx = index[pair_idx]
            point_idx = points_by_leaf.get(leaf, index[:0])
            yield query_idx, point_idx, np.sqrt(
                ((queries[query_idx, None] - points[point_idx]) ** 2).sum(axis=2)
            )

    radius = radius.copy()
    for query_idx, point_idx, distances in compute_distances(
        np.arange(len(queries)), tree.leaf_of(queries)
    ):
        if len(point_idx) >= k:
            radius[query_idx] = np.minimum(
                radius[query_idx], np.partition(distances, k - 1)[:, k - 1]
            )

    matches = []
    for query_idx, point_idx, distances in compute_distances(
        *tree.leaves_within(queries, radius)
    ):
        row, column = np.nonzero(distances <= radius[query_idx, None])
        matches.append((query_idx[row], point_idx[column], distances[row, column]))
    match_query_idx, match_point_idx, match_distances = map(
        np.concatenate, zip(*matches)
    )
    order = np.lexsort((match_point_idx, match_distances, match_query_idx))
    nearest = order[
        np.arange(len(order))
        - np.searchsorted(match_query_idx[order], match_query_idx[order])
        < k
    ]
    return match_query_idx[nearest], match_point_idx[nearest], match_distances[nearest]


def _group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(labels).groupby(labels).indices
