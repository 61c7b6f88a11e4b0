"""Flat-array representation of decision trees, with traversal and persistence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark.plans.batches import to_arrays, to_matrix, to_vector
from tabspark.plans.bounded import TooLargeError
from tabspark.plans.workspace import choose_task_count

# The driver and every task hold all trees in memory, so the node count is checked on load.
MAX_NODES = 100_000_000
# Batch size for saving and loading nodes, so the full node table is never in memory alongside the trees.
NODES_PER_PART = 262_144
# Traversal processes this many (tree, row) pairs at a time to stay within the CPU cache.
PAIRS_PER_SLICE = 32_768
# Every few steps, pairs that reached a leaf are dropped, unless at least MIN_ACTIVE_FRACTION are still active.
STEPS_PER_LEAF_CHECK = 3
MIN_ACTIVE_FRACTION = 0.75


class Trees(NamedTuple):
    """A tree ensemble stored as one set of per-node arrays.

    A row goes to node ``left + 1`` if its ``feature`` exceeds ``threshold``, otherwise to ``left``. A leaf
    points to itself and has a threshold that no value exceeds. ``value`` has one row per node, and
    ``gain`` is each split's reduction in training impurity or loss.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray | None = None
    gain: np.ndarray | None = None


def traverse_to_leaves(
    trees: Trees, matrix: np.ndarray, start_nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf reached by each given row of ``matrix`` from the corresponding entry of ``start_nodes``."""
    _, feature, threshold, left, *_ = cast_indices_to_intp(trees)
    flat_matrix = matrix.ravel()
    leaves = np.empty(len(start_nodes), dtype=np.intp)
    for start in range(0, len(leaves), PAIRS_PER_SLICE):
        batch = slice(start, start + PAIRS_PER_SLICE)
        nodes = start_nodes[batch]
        row_offsets = rows[batch] * matrix.shape[1]
        pair_indices = None
        while len(nodes):
            # All indices are valid, and mode="wrap" skips NumPy's slower bounds check.
            for _ in range(STEPS_PER_LEAF_CHECK):
                values = flat_matrix.take(
                    row_offsets + feature.take(nodes, mode="wrap"), mode="wrap"
                )
                nodes = left.take(nodes, mode="wrap") + (
                    values > threshold.take(nodes, mode="wrap")
                )
            leaves[batch if pair_indices is None else pair_indices] = nodes
            active = np.flatnonzero(left.take(nodes, mode="wrap") != nodes)
            if len(active) < MIN_ACTIVE_FRACTION * len(nodes):
                pair_indices = (
                    start + active
                    if pair_indices is None
                    else pair_indices.take(active)
                )
                nodes = nodes.take(active)
                row_offsets = row_offsets.take(active)
    return leaves


def predict_leaves(trees: Trees, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index of every row in every tree, with shape ``(n_trees, n_rows)``."""
    start_nodes = np.repeat(trees.roots, len(matrix))
    rows = np.tile(np.arange(len(matrix)), len(trees.roots))
    return traverse_to_leaves(trees, matrix, start_nodes, rows).reshape(
        len(trees.roots), len(matrix)
    )


def sum_leaf_values(trees: Trees, matrix: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    trees = cast_indices_to_intp(trees)
    matrix = np.ascontiguousarray(matrix)
    totals = np.zeros((len(matrix), trees.value.shape[1]))
    trees_per_slice = max(1, PAIRS_PER_SLICE // max(1, len(matrix)))
    for start in range(0, len(trees.roots), trees_per_slice):
        for leaves in predict_leaves(
            trees._replace(roots=trees.roots[start : start + trees_per_slice]), matrix
        ):
            totals += trees.value.take(leaves, axis=0)
    return totals


def concat_trees(parts: Sequence[Trees]) -> Trees:
    """Concatenate tree ensembles, offsetting their node indices."""
    offsets = np.cumsum([0, *[len(part.left) for part in parts]])
    shifted = [
        part._replace(roots=part.roots + offset, left=part.left + offset)
        for part, offset in zip(parts, offsets)
    ]
    return Trees(
        *[
            None if arrays[0] is None else np.concatenate(arrays)
            for arrays in zip(*shifted)
        ]
    )


def sum_by_split_feature(
    trees: Trees, n_features: int, node_values: np.ndarray
) -> np.ndarray:
    """Sum ``node_values`` over the internal nodes, grouped by split feature."""
    is_split = trees.left != np.arange(len(trees.left))
    return np.bincount(
        trees.feature[is_split], node_values[is_split], n_features
    ).astype(float)


def compute_gain_importances(trees: Trees, n_features: int) -> np.ndarray:
    """Return each feature's normalized gain, clipping negative totals to 0. All are 0 if there are no splits."""
    totals = sum_by_split_feature(trees, n_features, trees.gain).clip(min=0)
    return totals / (totals.sum() or 1)


def write_trees(spark: SparkSession, trees: Trees, path: str) -> None:
    """Save trees as a Parquet table with one row per node; ``root_of`` is -1 for non-root nodes."""
    n_nodes = len(trees.left)
    batch_size = NODES_PER_PART

    def generate_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                yield _nodes_to_record_batch(
                    trees, np.arange(start, min(start + batch_size, n_nodes))
                )

    offsets_df = spark.range(
        0,
        n_nodes,
        batch_size,
        choose_task_count(spark, n_nodes, min_rows=batch_size, max_rows=MAX_NODES),
    )
    offsets_df.mapInArrow(
        generate_node_batches,
        from_arrow_schema(_nodes_to_record_batch(trees, np.arange(0)).schema),
    ).write.parquet(path)


def read_trees(spark: SparkSession, path: str) -> Trees:
    """Load trees saved by ``write_trees``."""
    nodes_df, arrays = spark.read.parquet(path), {}
    if (n_nodes := nodes_df.count()) > MAX_NODES:
        raise TooLargeError(f"More than {MAX_NODES:,} tree nodes")
    for start in range(0, n_nodes, NODES_PER_PART):
        batch = nodes_df.where(
            nodes_df["node"].between(start, start + NODES_PER_PART - 1)
        ).toArrow()
        for name in ("root_of", *Trees._fields[1:]):
            values = (
                to_matrix(batch[name]) if name == "value" else to_vector(batch[name])
            )
            if name not in arrays:
                arrays[name] = np.empty((n_nodes, *values.shape[1:]), values.dtype)
            arrays[name][to_vector(batch["node"])] = values
    root_of = arrays.pop("root_of")
    roots = np.flatnonzero(root_of >= 0)
    return Trees(roots[np.argsort(root_of[roots])], **arrays)


def cast_indices_to_intp(trees: Trees) -> Trees:
    """Cast ``feature`` and ``left`` to NumPy's native index type to avoid a conversion at every traversal step."""
    return trees._replace(
        feature=np.asarray(trees.feature, np.intp), left=np.asarray(trees.left, np.intp)
    )


def _nodes_to_record_batch(trees: Trees, nodes: np.ndarray) -> pa.RecordBatch:
    root_of = np.full(len(trees.left), -1)
    root_of[trees.roots] = np.arange(len(trees.roots))
    columns = {name: getattr(trees, name)[nodes] for name in Trees._fields[1:]}
    return pa.record_batch(
        {
            "node": nodes,
            "root_of": root_of[nodes],
            **columns,
            "value": to_arrays(columns["value"]),
        }
    )
