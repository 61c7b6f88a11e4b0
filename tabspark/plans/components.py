"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tabspark.plans.batches import to_vector
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import materialize

# A graph with at most this many edges is labeled in a single task.
MAX_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in the edges ``(a, b)`` with its component, returning ``(node, component)``.

    A component is identified by one of its nodes. While the graph is large, every node is merged into
    the neighbor with the lowest hash. This shrinks any graph, including long chains, by a constant
    factor per iteration (randomized contraction, Boegeholz et al. 2020).
    """
    edges = materialize(
        edges.select("a", "b").mapInArrow(_prune_redundant_edges, "a bigint, b bigint")
    )
    contractions = []
    while edges.count() > MAX_EDGES_PER_TASK:
        contractions.append(
            materialize(_find_min_hash_neighbors(edges, seed=len(contractions)))
        )
        a_relabeled = materialize(
            _relabel_nodes(edges, "a", contractions[-1]).distinct()
        )
        relabeled = _relabel_nodes(a_relabeled, "b", contractions[-1])
        edges = materialize(
            relabeled.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = (
        edges.coalesce(1)
        .mapInArrow(_label_partition_components, "a bigint, b bigint")
        .toDF("node", "component")
    )
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "component", labels)
    return labels


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, option)")
    return candidates.groupBy("node").agg(
        expr(f"min_by(option, xxhash64({seed}, option)) AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    joined = lookup_join(
        df, labels.select("node", "component").toDF(column, "_label"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _prune_redundant_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop redundant edges before any shuffle by reducing each batch's components to star graphs."""
    for batch in batches:
        a = to_vector(batch["a"])
        b = to_vector(batch["b"])
        nodes, roots = find_local_components(a, b)
        keep_mask = (nodes != roots) | np.isin(nodes, a[a == b])
        yield pa.record_batch({"a": nodes[keep_mask], "b": roots[keep_mask]})


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = list(batches)
    if buffered:
        graph = pa.Table.from_batches(buffered)
        nodes, roots = find_local_components(
            to_vector(graph["a"]), to_vector(graph["b"])
        )
        yield pa.record_batch({"a": nodes, "b": roots})


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the smallest node in its component, using union-find."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]
