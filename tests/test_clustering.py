import sys

import numpy as np
import pyarrow as pa
import pytest

from tabspark.clustering.coarse_ward import coarse_ward_cuts
from tabspark.clustering.kmeans import KMeans
from tabspark.clustering.repulsion import MAX_SPACING, Grid
from tabspark.clustering.tsne import TSNE
from tests import brute_force as brute
from tests.support import create_feature_df, to_pandas


def make_blobs(n_rows, n_features, spread=4.0):
    """Return points and labels for three Gaussian blobs, including duplicates of one row and a distant outlier."""
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=n_rows)
    points = (
        rng.normal(size=(n_rows, n_features)) + spread * np.eye(3, n_features)[labels]
    )
    points[10::9], labels[10::9], points[5] = points[3], labels[3], 15
    return points, labels


class TestKMeans:
    def test_recovers_well_separated_clusters_regardless_of_partitioning(
        self, spark, any_task_size
    ):
        points, labels = make_blobs(400, 3, spread=60)
        df = create_feature_df(spark, np.delete(points, 5, axis=0))
        clusters = to_pandas(KMeans("id", 3).fit(df).transform(df)).cluster
        assert len(set(zip(clusters, np.delete(labels, 5)))) == 3
        assert list(dict.fromkeys(clusters)) == [0, 1, 2]

    def test_cluster_count_never_exceeds_distinct_point_count(self, spark):
        df = create_feature_df(spark, [[0.1]] * 50 + [[5.0], [9.0]])
        models = KMeans("id").sweep(df, [2, 3, 4])
        assert {k: model.sizes for k, model in models.items()} == {
            2: [50, 2],
            3: [50, 1, 1],
        }
        with pytest.raises(ValueError, match="fewer than 4 different points"):
            KMeans("id", 4).fit(df)


class TestWard:

    def test_coarse_cuts_assign_duplicate_rows_to_same_cluster(self, spark):
        cuts = to_pandas(
            coarse_ward_cuts(
                create_feature_df(spark, [[0], [1e-9], [-0.0], [2]]), "id", [2, 5]
            ),
            "k",
            "id",
        )
        assert list(cuts.cluster) == [0, 0, 0, 1, 0, 1, 0, 2]


class TestEmbedding:
    def test_tiling_preserves_nearest_neighbors(self, spark, monkeypatch):
        monkeypatch.setattr("tabspark.clustering.tsne.MAX_POINTS_PER_TILE", 150)
        points, labels = make_blobs(1_000, 4, spread=8)
        embedding = to_pandas(
            TSNE().embed(create_feature_df(spark, points), "id", ("x0", "x1"))
        )[["tsne1", "tsne2"]].to_numpy()
        input_knn, embedding_knn = (
            brute.k_nearest_neighbors(coords, 11)[0][:, 1:]
            for coords in (points, embedding)
        )
        assert (labels[embedding_knn] == labels[:, None]).mean() > 0.99
        assert (embedding_knn[:, :, None] == input_knn[:, None]).any(
            axis=2
        ).mean() > 0.55
        assert (embedding[10::9] == embedding[3]).all()

    def test_repulsion_counts_duplicates_and_caps_grid_spacing_in_wide_embedding(self):
        rng = np.random.default_rng(0)
        positions = (rng.normal(size=(60, 2)) @ [30, 30j]).astype(np.complex64)
        counts = rng.integers(1, 4, 60)
        offsets = positions[:, None] - np.repeat(positions, counts)
        kernel = 1 / (1 + np.abs(offsets) ** 2)
        expected = (offsets * kernel**2).sum(axis=1) / (
            counts @ kernel.sum(axis=1) - counts.sum()
        )
        grid = Grid(1_024, 0.25)
        actual = grid.repulsion(np.zeros((grid.size, grid.size)), counts, counts.sum())(
            positions
        )
        assert np.linalg.norm(actual - expected) < 0.1 * np.linalg.norm(expected)
        assert all(
            Grid.around(extent).spacing <= MAX_SPACING for extent in (1, 100, 10_000)
        )

    @pytest.mark.parametrize(
        "points", [[[1, 1], [1, 1]], [[0, 0], [1, 2]], [[0, 0], [0, 1], [0, 5]]]
    )
    def test_tiny_inputs_produce_finite_coordinates(self, spark, points):
        embedding = to_pandas(
            TSNE(n_steps=50).embed(create_feature_df(spark, points), "id", ("x0", "x1"))
        )
        assert len(embedding) == len(points) and np.isfinite(
            embedding[["tsne1", "tsne2"]]
        ).all(axis=None)
