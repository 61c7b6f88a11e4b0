"""Exact verification of candidate pairs under one LSH forest node, or between two blocks of an oversized node."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tabspark.llm.minhash import LEVEL_BYTES, LEVEL_TYPE, LSHForest
from tabspark.llm.texts import flatten_bytes, run_starts
from tabspark.plans.batches import splitmix64, to_vector
from tabspark.plans.components import find_local_components

CELLS_PER_STEP = 2**22
LINK_SCHEMA = "doc_id long, hub long, n_partners long, n_links long, weakest double"


def verified_links(
    tiles: GroupedData,
    forest: LSHForest,
    threshold: float,
    depth: int,
    deeper: int | None,
) -> DataFrame:
    """Verify candidate pairs and return one row per tile and matched document, regardless of the number of pairs.

    Each row holds the document's number of new matches (``n_partners``), that number including their exact duplicates
    (``n_links``), their minimum similarity (``weakest``) and its connected component's representative (``hub``).
    To be counted exactly once, a pair is assigned to the first tree in which its prefixes match to ``depth``, and
    is skipped if it matched at the previously searched ``deeper`` level or both documents are in the same clique.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = _deduplicate_documents(tile)
        doc_ids, copy_counts, blocks = (
            to_vector(tile[name]) for name in ("doc_id", "copies", "block")
        )
        low_block = tile["low"][0].as_py()
        high_block = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        labels = (
            flatten_bytes(tile["labels"])[0]
            .view(LEVEL_TYPE)
            .reshape(len(doc_ids), forest.n_trees, -1)
        )
        tree = int.from_bytes(tile["node"][0].as_py()[:LEVEL_BYTES], "big")
        searched_prefixes = _hash_searched_prefixes(labels, tree, depth, deeper)
        is_new = (searched_prefixes[left, None] != searched_prefixes[None, right]).all(
            axis=2
        )
        cliques = to_vector(tile["clique"].fill_null(0))
        in_clique = to_vector(tile["clique"].is_valid())
        is_new &= ~(
            (cliques[left, None] == cliques[right])
            & in_clique[left, None]
            & in_clique[right]
        )
        src, dst = np.nonzero(np.triu(is_new, 1) if low_block == high_block else is_new)
        src, dst = left[src], right[dst]
        similarity = compute_jaccard_similarities(tile["shingles"], src, dst)
        src, dst, similarity = (
            values[similarity >= threshold] for values in (src, dst, similarity)
        )

        vertices, roots = find_local_components(src, dst)
        endpoints = np.concatenate([src, dst])
        neighbors = np.concatenate([dst, src])
        min_similarity = np.ones(len(doc_ids))
        np.minimum.at(min_similarity, endpoints, np.tile(similarity, 2))
        return pa.table(
            {
                "doc_id": doc_ids[vertices],
                "hub": doc_ids[roots],
                "n_partners": np.bincount(endpoints)[vertices],
                "n_links": np.bincount(endpoints, copy_counts[neighbors])[
                    vertices
                ].astype(np.int64),
                "weakest": min_similarity[vertices],
            }
        )

    return tiles.applyInArrow(verify_tile, LINK_SCHEMA)


def compute_jaccard_similarities(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity between the sets of 64-bit values at row indices ``left`` and ``right``.

    Intersection sizes come from a chunked product of binary matrices, limited to values shared by at least two sets.
    """
    if not len(left):
        return np.zeros(0)
    data, offsets = flatten_bytes(sets)
    values = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    order = np.argsort(values)
    is_first = run_starts(values[order])
    shared = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[shared]]
    columns = np.cumsum(is_first[shared]) - 1

    left_mask, right_mask = (
        np.bincount(side, minlength=len(sizes)) > 0 for side in (left, right)
    )
    intersection_matrix = np.zeros((left_mask.sum(), right_mask.sum()))
    n_columns = np.count_nonzero(is_first[shared])
    chunk_width = max(1, CELLS_PER_STEP // len(sizes))
    for start in range(0, n_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros((len(sizes), min(chunk_width, n_columns - start)), np.float32)
        chunk[rows[entries], columns[entries] - start] = 1
        intersection_matrix += chunk[left_mask] @ chunk[right_mask].T
    intersection_sizes = intersection_matrix[
        np.cumsum(left_mask)[left] - 1, np.cumsum(right_mask)[right] - 1
    ]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _hash_searched_prefixes(
    labels: np.ndarray, tree: int, depth: int, deeper: int | None
) -> np.ndarray:
    """Hash the shortest prefix searched before this node, for each document and tree."""
    prefix_hashes = np.cumsum(labels * splitmix64(np.arange(labels.shape[2])), axis=2)
    prior_tree_hashes = prefix_hashes[:, :tree, depth]
    return (
        prior_tree_hashes
        if deeper is None
        else np.hstack([prior_tree_hashes, prefix_hashes[:, tree:, deeper]])
    )


def _deduplicate_documents(tile: pa.Table) -> pa.Table:
    """Deduplicate by ``doc_id``, keeping the indexed row: the one with the smallest digest among rows with shingles."""
    if len(pc.unique(tile["doc_id"])) == tile.num_rows:
        return tile
    tile = tile.filter(pc.greater(pc.binary_length(tile["shingles"]), 0))
    tile = tile.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    return tile.filter(run_starts(to_vector(tile["doc_id"])))
