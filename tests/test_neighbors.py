import numpy as np
import pyarrow as pa
import pytest

from tabspark.neighbors.approximate import _make_cell_searcher, approximate_neighbors
from tabspark.plans.batches import to_arrays
from tests import brute_force as brute
from tests.support import create_feature_df, to_pandas

RNG = np.random.default_rng(0)
# Integer grid with many tied distances, one point duplicated in a third of the rows, and a distant outlier.
POINTS = RNG.permutation(
    np.vstack([RNG.integers(7, size=(300, 3)), np.full((150, 3), 3), [[900, -900, 0]]])
).astype(float)


def test_approximate_search_maintains_recall_on_unclustered_data(spark):
    points = np.random.default_rng(1).normal(size=(5_000, 30))
    actual = to_pandas(
        approximate_neighbors(create_feature_df(spark, points), "id", 5), "id", "place"
    )
    assert (
        actual.distance.to_numpy().reshape(-1, 5)[:, 1:]
        <= brute.k_nearest_neighbors(points, 5)[1][:, -1:] + 1e-9
    ).mean() > 0.93


def test_cell_search_is_exact_without_ranking_all_distances(monkeypatch):
    points = np.random.default_rng(2).normal(size=(1_200, 8))
    ids = np.arange(1_200)
    expected = brute.k_nearest_neighbors(points, 5)[0][:, 1:]
    columns = {"id": ids, "point": to_arrays(points)}
    ranked_sizes, np_partition = [], np.partition
    monkeypatch.setattr(
        np,
        "partition",
        lambda a, k, axis: ranked_sizes.append(a.size) or np_partition(a, k, axis),
    )
    query_batch = pa.record_batch(
        columns | {"cells": to_arrays(np.tile(np.arange(4), (len(ids), 1)))}
    )
    (actual,) = _make_cell_searcher(pa.table(columns | {"cell": ids // 599}), 4)(
        query_batch
    )
    assert [
        [neighbor["neighbor_id"] for neighbor in row]
        for row in actual["neighbors"].to_pylist()
    ] == expected.tolist()
    assert sum(ranked_sizes) < len(points) ** 2 / 10
