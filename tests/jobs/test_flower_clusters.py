from types import SimpleNamespace

import numpy as np
import pytest
from tabspark.jobs import flower_neighbors
from tabspark.jobs.datasets import FLOWERS
from tests import brute_force as brute
from tests.support import assert_rows, approx_array, load_valid_rows, to_pandas


@pytest.fixture
def data(any_dir):
    rows = load_valid_rows(any_dir, FLOWERS)
    return SimpleNamespace(
        dir=any_dir,
        ids=rows.flower_id.to_numpy(),
        points=brute.standardized(rows[FLOWERS.features]),
    )


def component_scores(points):
    axes = np.linalg.eigh(np.cov(points.T))[1][:, :-3:-1]
    return points @ (axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]]))


def is_numbered_by_first_row(labels):
    return list(dict.fromkeys(labels)) == list(range(max(labels) + 1))


def test_nearest_neighbors(spark, data):
    indices, distances = brute.k_nearest_neighbors(data.points, 5)
    result = to_pandas(
        flower_neighbors.nearest_neighbors(spark, data.dir), "flower_id", "place"
    )
    assert result.distance.to_numpy() == approx_array(distances.ravel())
    assert np.array_equal(result.neighbor_id, data.ids[indices].ravel())


def test_k_distance_curve(spark, data):
    curve = to_pandas(flower_neighbors.k_distance_curve(spark, data.dir))
    assert list(curve.place) == list(range(1, len(data.ids) + 1))
    assert curve.k_distance.is_monotonic_increasing
    assert curve.sort_values("flower_id").k_distance.to_numpy() == approx_array(
        brute.k_nearest_neighbors(data.points, 5)[1][:, -1]
    )


def test_radius_pairs(spark, data):
    distances = brute.pairwise_distances(data.points)
    a, b = np.nonzero(np.triu(distances <= 0.6 * (150 / len(data.ids)) ** 0.25, 1))
    assert_rows(
        flower_neighbors.radius_pairs(spark, data.dir),
        zip(data.ids[a], data.ids[b], distances[a, b]),
    )
