"""K-means with k-means++ initialization (Arthur and Vassilvitskii 2007).

All runs for all values of k share each pass over the data. A sweep over seven values of k with ten runs each
therefore takes as many passes as its slowest run, whereas MLlib would need seventy separate fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabspark.functions.hashing import DEFAULT_SEED
from tabspark.functions.vectors import FEATURES, feature_names
from tabspark.ml.stage import FittedStage, Learner
from tabspark.neighbors.points import as_points, squared_distances
from tabspark.plans.batches import map_vectors, splitmix64, to_matrix, to_vector
from tabspark.plans.blocks import Block, CachedBlocks

MIN_ROWS_PER_TASK = 2_048
NO_ID = np.iinfo(np.int64).max


@dataclass(eq=False)
class KMeans(Learner):
    """K-means estimator that selects the lowest-inertia result from ``n_starts`` seeded runs.

    A run converges when the sum of its squared centre shifts falls below ``tolerance`` times the mean
    squared distance from each row to its assigned centre.
    """

    id_col: str
    k: int = 2
    n_starts: int = 10
    tolerance: float = 1e-4
    max_passes: int = 300
    seed: int = DEFAULT_SEED

    def sweep(self, df: DataFrame, ks: Sequence[int]) -> dict[int, KMeansModel]:
        """Return the best model for each k, skipping any k that exceeds the number of distinct points."""
        points_df = as_points(df, self.id_col)
        n_points = points_df.count()
        if not n_points:
            return {}
        with CachedBlocks(
            points_df, "id", _to_block, n_points, MIN_ROWS_PER_TASK
        ) as blocks:
            runs = self._settle(
                blocks,
                self._starts(blocks, [k for k in ks for _ in range(self.n_starts)]),
            )
            best_by_k = {
                len(centres): (centres, inertia)
                for centres, inertia in sorted(runs, key=lambda run: -run[1])
            }
            membership_stats = blocks.aggregate(
                partial(
                    _compute_membership_stats,
                    runs=[run[0] for run in best_by_k.values()],
                ),
                _merge_membership_stats,
            )
        models, names = {}, feature_names(df)
        for (centres, inertia), (sizes, min_ids) in zip(
            best_by_k.values(), membership_stats
        ):
            order = min_ids.argsort()
            models[len(centres)] = KMeansModel(
                names, centres[order].tolist(), sizes[order].tolist(), inertia
            )
        return dict(sorted(models.items()))

    def _fit(self, df: DataFrame) -> KMeansModel:
        models = self.sweep(df, [self.k])
        if not models:
            raise ValueError(f"There are fewer than {self.k} different points")
        return models[self.k]

    def _starts(self, blocks: CachedBlocks, ks: Sequence[int]) -> list[np.ndarray]:
        """Initialize centres with k-means++. Each pass samples one centre per run, weighted by squared distance."""
        runs: dict[int, list[np.ndarray]] = {run: [] for run in range(len(ks))}
        salts = np.random.default_rng(self.seed).integers(
            2**63, size=(len(ks), max(ks)), dtype=np.uint64
        )
        while pending_runs := [
            run for run, centres in runs.items() if len(centres) < ks[run]
        ]:
            draws = [
                (np.array(runs[run]), salts[run, len(runs[run])])
                for run in pending_runs
            ]
            for run, (sample_key, point) in zip(
                pending_runs,
                blocks.aggregate(
                    partial(_sample_centre_candidates, draws=draws),
                    _merge_centre_candidates,
                ),
            ):
                if np.isfinite(sample_key):
                    runs[run].append(point)
                else:
                    del runs[run]
        return [np.array(centres) for centres in runs.values()]

    def _settle(
        self, blocks: CachedBlocks, active_runs: list[np.ndarray]
    ) -> list[tuple[np.ndarray, float]]:
        """Run Lloyd's algorithm and return each run's centres and inertia."""
        finished_runs = []
        fallbacks = [None] * len(active_runs)
        for passes_left in reversed(range(self.max_passes)):
            if not active_runs:
                break
            runs = zip(
                active_runs,
                fallbacks,
                blocks.aggregate(partial(_compute_cluster_sums, runs=active_runs)),
            )
            active_runs, fallbacks = [], []
            for centres, fallback, (sums, sizes, inertia) in runs:
                if not sizes.all():
                    # The update produced an empty cluster, so stop and use the previous iteration's result.
                    finished_runs.append(fallback)
                    continue
                means = sums / sizes[:, None]
                if (
                    passes_left
                    and np.square(means - centres).sum()
                    > self.tolerance * inertia / sizes.sum()
                    > 0
                ):
                    active_runs.append(means)
                    fallbacks.append((centres, float(inertia)))
                else:
                    finished_runs.append((centres, float(inertia)))
        return finished_runs


@dataclass(eq=False)
class KMeansModel(FittedStage):
    """Adds ``cluster``, the index of the nearest centre. Clusters are ordered by their smallest training id."""

    names: list[str]
    centres: list[list[float]]
    sizes: list[int]
    inertia: float

    def cluster(self) -> Column:
        """Return a column expression that predicts each row's cluster from ``features``."""
        centres = np.array(self.centres)
        return map_vectors(
            lambda points: _assign_clusters(points, centres)[0].astype(np.int32),
            col(FEATURES),
            "int",
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("cluster", self.cluster())


def _to_block(table: pa.Table) -> Block:
    return {
        "ids": to_vector(table["id"]),
        "points": np.asfortranarray(to_matrix(table["point"])),
    }


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    sq_distances = squared_distances(centres, points)
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def _sample_centre_candidates(
    block: Block, draws: Sequence[tuple[np.ndarray, np.uint64]]
) -> list[tuple[float, np.ndarray]]:
    """Draw a weighted sample using exponential keys. Return the smallest key and its point for each run."""
    candidates = []
    for centres, salt in draws:
        uniform = (
            (splitmix64(block["ids"].astype(np.uint64) + salt) >> np.uint64(12)) + 0.5
        ) / 2**52
        weights = (
            squared_distances(centres, block["points"]).min(axis=0)
            if len(centres)
            else 1.0
        )
        with np.errstate(divide="ignore"):
            sample_keys = -np.log(uniform) / weights
        candidates.append((sample_keys.min(), block["points"][sample_keys.argmin()]))
    return candidates


def _merge_centre_candidates(left: list[tuple], right: list[tuple]) -> list[tuple]:
    return [a if a[0] <= b[0] else b for a, b in zip(left, right)]


def _compute_cluster_sums(
    block: Block, runs: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Return the per-cluster coordinate sums, cluster sizes and inertia for each run."""
    results = []
    for centres in runs:
        labels, sq_distances = _assign_clusters(block["points"], centres)
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centres)) for coords in block["points"].T]
        )
        results.append(
            (sums, np.bincount(labels, minlength=len(centres)), sq_distances.sum())
        )
    return results


def _compute_membership_stats(
    block: Block, runs: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the size and smallest id of every cluster for each run."""
    results = []
    for centres in runs:
        labels, _ = _assign_clusters(block["points"], centres)
        min_ids = np.full(len(centres), NO_ID)
        np.minimum.at(min_ids, labels, block["ids"])
        results.append((np.bincount(labels, minlength=len(centres)), min_ids))
    return results


def _merge_membership_stats(left: list[tuple], right: list[tuple]) -> list[tuple]:
    return [(a[0] + b[0], np.minimum(a[1], b[1])) for a, b in zip(left, right)]
