"""Approximate nearest neighbours in high dimensions, using an inverted file (IVF) index (Jegou et al. 2011).

Space is partitioned into cells around k-means centres, and each point probes only its nearest cells.
The number of probes is calibrated on a sample: a full scan finds the sample's exact neighbours, and
the search probes just enough cells to reach the target recall on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabspark.neighbors.exact import (
    NEIGHBORS,
    merged_neighbors,
    nearest_neighbors,
    neighbor_arrays,
    search_tiles,
)
from tabspark.neighbors.points import compact_groups, distance_factors, sample_table
from tabspark.neighbors.tile_index import closest_first
from tabspark.plans.batches import aggregate_batches, map_vectors, to_matrix, to_vector
from tabspark.plans.block_grid import probe_blocks
from tabspark.plans.workspace import choose_task_count

# Caps the number of centres, since every task holds them all. Beyond this limit, cells get larger instead.
MAX_CELLS = 65_536
KMEANS_ITERATIONS = 3
CALIBRATION_POINTS = 512
MIN_POINTS_PER_TASK = 2_048
MAX_POINTS_PER_TASK = 250_000
DISTANCES_PER_SLICE = 262_144
CHUNKS_PER_NEIGHBOR = 4


def approximate_neighbors(
    df: DataFrame, id_col: str, k: int, recall: float = 0.96
) -> DataFrame:
    """Approximate ``nearest_neighbors``, finding roughly the fraction ``recall`` of the true neighbours.

    Missed neighbours are replaced by the next nearest candidates. Reported distances are always exact.
    """
    return nearest_neighbors(df, id_col, k, partial(search_cells, recall=recall))


def search_cells(
    points: DataFrame, n_points: int, k: int, recall: float = 0.96
) -> DataFrame:
    """Return ``(id, neighbors)`` for materialized points.

    Nearby cells are assigned to the same task, and each query point is sent to a task at most once.
    """
    if n_points <= max(CALIBRATION_POINTS, k + 1):
        return search_tiles(points, n_points, k)
    centres = _fit_centroids(points, n_points)
    # No cell is empty, so probing k + 1 cells yields at least k points besides the query.
    n_probes = min(
        max(_calibrate_n_probes(points, n_points, centres, k, recall), k + 1),
        len(centres),
    )

    n_tasks = choose_task_count(
        points.sparkSession,
        n_points,
        min_rows=MIN_POINTS_PER_TASK,
        max_rows=MAX_POINTS_PER_TASK,
    )
    groups = compact_groups(centres, math.ceil(len(centres) / n_tasks))
    cell_to_block = np.empty(len(centres), dtype=np.int32)
    for block, cells in enumerate(groups):
        cell_to_block[cells] = block

    def assign_cell_and_block(coordinates: np.ndarray) -> np.ndarray:
        cell = _find_nearest_indices(coordinates, centres, 1)[:, 0]
        return np.column_stack([cell, cell_to_block[cell]])

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _find_nearest_indices(to_matrix(batch["point"]), centres, n_probes)
            cells = np.take_along_axis(
                cells, cell_to_block[cells].argsort(axis=1), axis=1
            )
            blocks = cell_to_block[cells]
            starts = np.flatnonzero(np.diff(blocks, axis=1, prepend=-1))
            cell_lists = pa.ListArray.from_arrays(
                np.append(starts, cells.size).astype(np.int32), cells.ravel()
            )
            rows = batch.take(starts // n_probes)
            yield rows.append_column("cells", cell_lists).append_column(
                "block", pa.array(blocks.ravel()[starts])
            )

    assigned = points.withColumn(
        "place", map_vectors(assign_cell_and_block, col("point"), "array<bigint>")
    )
    indexed = assigned.selectExpr(
        "id", "point", "place[0] AS cell", "place[1] AS block"
    )
    probes = points.mapInArrow(
        generate_probes,
        "id bigint, point array<double>, cells array<bigint>, block int",
    )
    matches = probe_blocks(
        indexed,
        probes,
        len(groups),
        partial(_make_cell_searcher, k=k),
        f"id bigint, {NEIGHBORS}",
    )
    return merged_neighbors(matches, k)


def _find_nearest_indices(
    points: np.ndarray, candidates: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each point's ``n`` nearest candidates (all of them, if fewer), unsorted."""
    left, right = distance_factors(points, candidates)
    n = min(n, len(candidates))
    step = max(1, DISTANCES_PER_SLICE // len(candidates))
    indices = np.empty((len(points), n), dtype=np.intp)
    for start in range(0, len(points), step):
        sq_dists = left[start : start + step] @ right
        indices[start : start + step] = (
            sq_dists.argmin(1)[:, None]
            if n == 1
            else sq_dists.argpartition(n - 1)[:, :n]
        )
    return indices


def _fit_centroids(points: DataFrame, n_points: int) -> np.ndarray:
    """Refine about 2 sqrt(n) sampled centres with a few k-means iterations, dropping any with an empty cell."""
    means = to_matrix(
        sample_table(points, n_points, min(2 * math.isqrt(n_points), MAX_CELLS))[
            "point"
        ]
    )
    for _ in range(KMEANS_ITERATIONS):
        sums = aggregate_batches(points, partial(_sum_points_by_cell, centres=means))
        non_empty = sums[:, -1] > 0
        centres = means[non_empty]
        means = sums[non_empty, :-1] / sums[non_empty, -1:]
    return centres


def _sum_points_by_cell(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    points = to_matrix(batch["point"])
    cell = _find_nearest_indices(points, centres, 1)[:, 0]
    return np.column_stack(
        [np.bincount(cell, weights, len(centres)) for weights in (*points.T, None)]
    )


def _calibrate_n_probes(
    points: DataFrame, n_points: int, centres: np.ndarray, k: int, recall: float
) -> int:
    """Estimate from a sample how many cells each point must probe to reach the target recall."""
    sample = to_matrix(
        sample_table(points, n_points, CALIBRATION_POINTS, seed=1)["point"]
    )

    def select_nearest(candidates: np.ndarray) -> np.ndarray:
        order = (
            np.square(candidates - sample[:, None])
            .sum(axis=2)
            .argsort(axis=1)[:, : k + 1]
        )
        return np.take_along_axis(candidates, order[:, :, None], axis=1)

    def search_batch(batch: pa.RecordBatch) -> np.ndarray:
        candidates = to_matrix(batch["point"])
        return select_nearest(
            candidates[_find_nearest_indices(sample, candidates, k + 1)]
        )

    knn_with_self = aggregate_batches(
        points,
        search_batch,
        lambda a, b: select_nearest(np.concatenate([a, b], axis=1)),
    )
    cells = _find_nearest_indices(
        knn_with_self[:, 1:].reshape(-1, sample.shape[1]), centres, 1
    ).reshape(len(sample), k)
    cell_ranks = (
        np.matmul(*distance_factors(sample, centres)).argsort(axis=1).argsort(axis=1)
    )
    return 1 + int(
        np.quantile(
            np.take_along_axis(cell_ranks, cells, axis=1), recall, method="higher"
        )
    )


def _make_cell_searcher(
    residents: pa.Table, k: int
) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Build a function that searches a task's cells in turn, tracking each query's nearest candidates.

    Exact distances are computed only for the final candidates.
    """
    residents = residents.sort_by([("cell", "ascending"), ("id", "ascending")])
    ids = to_vector(residents["id"])
    points = to_matrix(residents["point"])
    point_cells = to_vector(residents["cell"])
    centre = points.mean(axis=0, keepdims=True)
    right = distance_factors(points[:0], points)[1]

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = to_matrix(batch["point"])
        cells = to_vector(batch["cells"].flatten())
        left, _ = distance_factors(queries, centre)
        order = cells.argsort(kind="stable")
        probed_cells, starts = np.unique(cells[order], return_index=True)
        queries_by_cell = np.split(
            to_vector(pc.list_parent_indices(batch["cells"]))[order], starts[1:]
        )

        best_sq_dists = np.full((len(queries), k + 1), np.inf)
        candidates = []
        for cell, group in zip(probed_cells, queries_by_cell):
            start, end = np.searchsorted(point_cells, [cell, cell + 1])
            sq_dists = left[group] @ right[:, start:end]
            best_sq_dists[group], query, row = _select_candidates(
                sq_dists, best_sq_dists[group]
            )
            candidates.append((group[query], start + row, sq_dists[query, row]))

        query, row, sq_dists = map(np.concatenate, zip(*candidates))
        keep_mask = (sq_dists <= best_sq_dists[query, k]) & (
            to_vector(batch["id"])[query] != ids[row]
        )
        query, row = query[keep_mask], row[keep_mask]
        matches = closest_first(
            (query, row, np.linalg.norm(queries[query] - points[row], axis=1)), ids, k
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "neighbors": neighbor_arrays(matches, ids, len(queries)),
            }
        )

    return search_batch


def _select_candidates(
    sq_dists: np.ndarray, best_sq_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated ``best_sq_dists`` (largest last) and the (query, row) indices within that bound.

    Only the minimum of each chunk of rows is considered, which avoids ranking every distance. The
    bound may therefore be loose but is never too tight, so no closer row is missed.
    """
    n_rows = sq_dists.shape[1]
    n_best = best_sq_dists.shape[1]
    starts = np.arange(0, n_rows, max(1, n_rows // (CHUNKS_PER_NEIGHBOR * n_best)))
    chunk_minima = np.minimum.reduceat(sq_dists, starts, axis=1)
    best_sq_dists = np.partition(
        np.hstack([best_sq_dists, chunk_minima]), n_best - 1, axis=1
    )[:, :n_best]
    active_queries = np.flatnonzero((chunk_minima <= best_sq_dists[:, -1:]).any(axis=1))
    query, row = np.divmod(
        np.flatnonzero(sq_dists[active_queries] <= best_sq_dists[active_queries, -1:]),
        n_rows,
    )
    return best_sq_dists, active_queries[query], row
