"""Approximate the top levels of a Ward hierarchy in a few dozen scans, regardless of row count.

The feature space is first partitioned into a bounded number of cells by repeatedly bisecting those with the
highest cost (sum of squared errors), so distant outliers and fine structure both get their own cells. Ward's
method then runs on the cells, weighted by row count, which is exact for clusters made of whole cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.clustering.ward import merge_clusters
from tabspark.functions.sql_text import quoted
from tabspark.functions.vectors import feature_names
from tabspark.ml.trees.nodes import Trees, concat_trees, predict_leaves
from tabspark.neighbors.points import as_points, squared_distances
from tabspark.neighbors.tile_index import ward_factor
from tabspark.plans.batches import (
    aggregate_batches,
    map_vectors,
    to_arrays,
    to_matrix,
    to_vector,
)
from tabspark.plans.bounded import collect_bounded, create_local_df
from tabspark.plans.workspace import materialize

MAX_CELLS = 1_800
MIN_SPLITS_PER_PASS = 64
MAX_REFINEMENT_STEPS = 50
# Reducer for each per-cell statistic. Sums are computed over offsets from the parent cell's mean.
_STAT_REDUCERS = {
    "size": np.add,
    "sums": np.add,
    "squares": np.add,
    "id": np.minimum,
    "low": np.minimum,
    "high": np.maximum,
}


def coarse_ward_cuts(
    df: DataFrame, id_col: str, ks: Sequence[int], max_cells: int = MAX_CELLS
) -> DataFrame:
    """Return each row's ``cluster`` for each ``k``, with clusters numbered in order of their smallest id.

    Produces k clusters whenever there are at least k distinct points. The cuts are nested: each is derived
    from the next finer one by the merge with the smallest cost increase.
    """
    spark = df.sparkSession
    points_df = materialize(as_points(df, id_col))
    if points_df.isEmpty():
        return create_local_df(
            spark, [], f"{quoted(id_col)} bigint, k int, cluster int"
        )
    tree, cells = _build_cell_tree(
        points_df, len(feature_names(df)), max(max_cells, *ks)
    )
    cells_df = materialize(spark.createDataFrame(cells.select(["id", "size", "point"])))
    node_labels = np.zeros((len(tree.left), len(ks)), np.int32)
    merges = collect_bounded(merge_clusters(cells_df), len(cells), "merges")
    node_labels[to_vector(cells["node"])] = _assign_cell_clusters(cells, merges, ks)
    clusters = map_vectors(
        lambda matrix: node_labels[predict_leaves(tree, matrix)[0]],
        F.col("point"),
        "array<int>",
    )
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, ks))}), clusters)) AS (k, cluster)"
    return points_df.withColumn("clusters", clusters).selectExpr(
        f"id AS {quoted(id_col)}", explode_expr
    )


def _build_cell_tree(
    points_df: DataFrame, n_features: int, max_cells: int
) -> tuple[Trees, pa.Table]:
    """Return the split tree and its leaf cells, sorted by smallest id. Each pass bisects the highest-cost cells."""
    tree = _create_leaves(1)._replace(roots=np.arange(1))
    centres = np.zeros((1, n_features))
    n_partitions = points_df.rdd.getNumPartitions()
    while True:
        stats = aggregate_batches(
            points_df,
            partial(_compute_cell_statistics, tree=tree, centres=centres),
            _merged,
            n_partitions,
        )
        nodes = np.flatnonzero(stats["size"])
        size, sums, sum_squares, min_id, low, high = (
            stats[name][nodes] for name in _STAT_REDUCERS
        )
        means = centres[nodes] + sums / size[:, None]
        costs = np.where(
            high > low,
            np.maximum(sum_squares - np.square(sums) / size[:, None], 5e-324),
            0,
        )
        n_splittable = np.count_nonzero(costs.any(axis=1))
        n_splits = min(
            max(n_splittable // 2, MIN_SPLITS_PER_PASS),
            n_splittable,
            max_cells - len(nodes),
        )
        to_split = np.argsort(-costs.sum(axis=1), kind="stable")[:n_splits]
        if not len(to_split):
            cells = pa.table(
                {"node": nodes, "id": min_id, "size": size, "point": to_arrays(means)}
            )
            return tree, cells.sort_by("id")
        axis = costs[to_split].argmax(axis=1)
        tree.feature[nodes[to_split]] = axis
        tree.threshold[nodes[to_split]] = means.clip(low, np.nextafter(high, low))[
            to_split, axis
        ]
        tree.left[nodes[to_split]] = len(tree.left) + 2 * np.arange(len(to_split))
        tree = concat_trees([tree, _create_leaves(2 * len(to_split))])
        centres = np.vstack([centres, means[to_split].repeat(2, axis=0)])


def _create_leaves(n: int) -> Trees:
    return Trees(np.arange(0), np.zeros(n, np.intp), np.full(n, np.inf), np.arange(n))


def _compute_cell_statistics(
    batch: pa.RecordBatch, tree: Trees, centres: np.ndarray
) -> dict[str, np.ndarray]:
    points = to_matrix(batch["point"])
    node = predict_leaves(tree, points)[0]
    offsets = points - centres[node]
    values = [
        np.ones_like(node),
        offsets,
        np.square(offsets),
        to_vector(batch["id"]),
        points,
        points,
    ]
    stats = {}
    for (name, reducer), row_values, identity in zip(
        _STAT_REDUCERS.items(), values, [0, 0, 0, 2**63 - 1, np.inf, -np.inf]
    ):
        stats[name] = np.full(
            (len(centres), *row_values.shape[1:]), identity, row_values.dtype
        )
        reducer.at(stats[name], node, row_values)
    return stats


def _merged(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        name: reducer(left[name], right[name])
        for name, reducer in _STAT_REDUCERS.items()
    }


def _assign_cell_clusters(
    cells: pa.Table, merges: pa.Table, ks: Sequence[int]
) -> np.ndarray:
    """Return each cell's cluster label for each k, with cells in id order."""
    ids = to_vector(cells["id"])
    lowest_merges = (
        merges.sort_by("height")
        .slice(0, max(0, len(ids) - max(ks)))
        .sort_by("right_id")
    )
    left_indices, right_indices = (
        np.searchsorted(ids, to_vector(lowest_merges[col]))
        for col in ("left_id", "right_id")
    )
    root = np.arange(len(ids))
    for left, right in zip(left_indices, right_indices):
        root[right] = root[left]
    levels = _refine_hierarchy(
        _renumber_labels(root), to_vector(cells["size"]), to_matrix(cells["point"])
    )
    return np.column_stack([_renumber_labels(levels[min(k, len(levels))]) for k in ks])


def _renumber_labels(labels: np.ndarray) -> np.ndarray:
    """Renumber labels from 0 in order of first appearance."""
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return first_indices.argsort().argsort()[inverse]


def _compute_group_means(
    labels: np.ndarray, sizes: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.bincount(labels, sizes)
    return (
        totals,
        np.column_stack([np.bincount(labels, sizes * coords) for coords in means.T])
        / totals[:, None],
    )


def _build_hierarchy(
    finest_labels: np.ndarray, sizes: np.ndarray, means: np.ndarray
) -> dict[int, np.ndarray]:
    """Return the cell labels for each cluster count, merging the lowest-cost pair at each step."""
    levels = {finest_labels.max() + 1: finest_labels}
    for k in range(finest_labels.max() + 1, 1, -1):
        totals, centres = _compute_group_means(levels[k], sizes, means)
        costs = squared_distances(centres, centres) * ward_factor(
            totals[:, None], totals
        )
        np.fill_diagonal(costs, np.inf)
        left, right = np.unravel_index(costs.argmin(), costs.shape)
        levels[k - 1] = _renumber_labels(np.where(levels[k] == right, left, levels[k]))
    return levels


def _refine_hierarchy(
    finest_labels: np.ndarray, sizes: np.ndarray, means: np.ndarray
) -> dict[int, np.ndarray]:
    """Reassign each cell to the cluster with the lowest relative cost across all cuts, to compensate for coarse cells.

    Reassignment can improve one cut and worsen another, so return the hierarchy with the lowest worst-case cost ratio.
    """
    hierarchies, costs = [], []
    for _ in range(MAX_REFINEMENT_STEPS):
        hierarchies.append(_build_hierarchy(finest_labels, sizes, means))
        costs.append([])
        _, representatives = np.unique(finest_labels, return_index=True)
        relative_costs = np.zeros((len(sizes), len(representatives)))
        for labels in hierarchies[-1].values():
            sq_distances = squared_distances(
                means, _compute_group_means(labels, sizes, means)[1]
            )
            costs[-1].append(sizes @ sq_distances[np.arange(len(sizes)), labels] or 1.0)
            relative_costs += sq_distances[:, labels[representatives]] / costs[-1][-1]
        new_labels = relative_costs.argmin(axis=1)
        if np.array_equal(new_labels, finest_labels) or len(
            np.unique(new_labels)
        ) < len(representatives):
            break
        finest_labels = new_labels
    return hierarchies[(costs / np.min(costs, axis=0)).max(axis=1).argmin()]
