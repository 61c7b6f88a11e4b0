"""Nearest-neighbor and radius searches on the standardized flower features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.jobs.datasets import FLOWERS
from tabspark.neighbors import exact
from tabspark.neighbors.points import as_points

ID = FLOWERS.id_col
# A radius of 0.6 works well for a dataset of 150 flowers.
BASE_RADIUS, BASE_ROWS = 0.6, 150


def nearest_neighbors(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find each flower's exact k nearest neighbors. The flower itself ranks first."""
    return exact.nearest_neighbors(
        FLOWERS.standardized(FLOWERS.measured(spark, data_dir)), ID, k
    )


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all flower pairs within a radius that shrinks as the table grows to keep neighborhood sizes stable."""
    points = as_points(FLOWERS.standardized(FLOWERS.measured(spark, data_dir)), ID)
    n_points = points.count()
    radius = BASE_RADIUS * (BASE_ROWS / max(n_points, 1)) ** (1 / len(FLOWERS.features))
    return exact.pairs_within(points, n_points, radius)


def k_distance_curve(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Sort flowers by k-th nearest neighbor distance, to help choose a radius for density-based clustering."""
    points = as_points(FLOWERS.standardized(FLOWERS.measured(spark, data_dir)), ID)
    return exact.k_distance_curve(exact.neighbor_lists(points, k - 1), ID, k)
