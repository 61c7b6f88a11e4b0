import numpy as np
import pytest

from tabspark.jobs import biopsy_features as jobs
from tabspark.jobs.datasets import BIOPSIES
from tests import brute_force as brute
from tests.support import (
    assert_rows,
    approx_array,
    load_valid_rows,
    load_table,
    to_pandas,
)

FEATURES = BIOPSIES.features


def test_principal_components(spark, any_dir):
    variances, axes = np.linalg.eigh(
        np.cov(brute.standardized(load_valid_rows(any_dir, BIOPSIES)[FEATURES]).T)
    )
    ratios = variances[::-1] / variances.sum()
    expected = []
    for component, axis in enumerate(axes.T[:-5:-1], start=1):
        loadings = zip(FEATURES, axis * np.sign(axis[np.abs(axis).argmax()]))
        expected += [
            (component, *loading, ratios[component - 1], ratios[:component].sum())
            for loading in loadings
        ]
    assert_rows(jobs.pca_components(spark, any_dir), expected)


def test_approximate_feature_auc(spark, any_dir):
    biopsies = load_table(any_dir, "biopsies")
    aucs = to_pandas(jobs.approx_feature_auc(spark, any_dir))
    assert list(aucs.feature) == sorted(FEATURES)
    for feature, n_positive, n_negative, auc in aucs.itertuples(index=False):
        rows = biopsies[
            np.isfinite(biopsies[feature]) & biopsies.diagnosis.isin([0, 1])
        ]
        assert (n_positive, n_negative) == (
            rows.diagnosis.sum(),
            len(rows) - rows.diagnosis.sum(),
        )
        assert auc == pytest.approx(
            brute.roc_auc(rows.diagnosis, rows[feature]), abs=0.002
        )


def test_approximate_quartiles(spark, any_dir):
    biopsies = load_table(any_dir, "biopsies")
    estimates = to_pandas(jobs.approx_quartiles(spark, any_dir))
    assert len(estimates) == 3 * len(FEATURES)
    for feature, quartile, n, estimate in estimates.itertuples(index=False):
        values = biopsies[feature][np.isfinite(biopsies[feature])]
        assert n == len(values)
        tolerance = 0.001 * n + 1
        assert (
            (values < estimate).sum() - tolerance
            <= n * quartile / 4
            <= (values <= estimate).sum() + tolerance
        )


def test_approximate_neighbors(spark, any_dir):
    rows = load_valid_rows(any_dir, BIOPSIES)
    points = brute.standardized(rows[FEATURES])
    result = to_pandas(
        jobs.approx_nearest_neighbors(spark, any_dir), "biopsy_id", "place"
    )
    neighbors = np.searchsorted(rows.biopsy_id, result.neighbor_id).reshape(
        len(rows), 5
    )
    distances = result.distance.to_numpy().reshape(len(rows), 5)
    assert np.array_equal(neighbors[:, 0], np.arange(len(rows)))
    assert (np.diff(np.sort(neighbors)) > 0).all() and (np.diff(distances) >= 0).all()
    assert distances == approx_array(
        np.linalg.norm(points[neighbors] - points[:, None], axis=2)
    )
    assert (
        distances[:, 1:] <= brute.k_nearest_neighbors(points, 5)[1][:, -1:] + 1e-9
    ).mean() >= 0.93


def test_approximate_silhouette(spark, any_dir):
    rows = load_valid_rows(any_dir, BIOPSIES, labeled=True)
    exact = brute.silhouettes(brute.standardized(rows[FEATURES]), rows.diagnosis)
    class_masks = [rows.diagnosis == diagnosis for diagnosis in (0, 1)]
    expected = [
        (diagnosis, mask.sum(), exact[mask].mean(), exact.mean())
        for diagnosis, mask in enumerate(class_masks)
    ]
    assert_rows(jobs.approx_silhouette(spark, any_dir), expected, tolerance=0.01)


def test_approximate_shapley_values(spark, any_dir):
    rows = load_valid_rows(any_dir, BIOPSIES)
    terms = brute.standardized(rows[FEATURES]) / 5
    background = np.tile(terms[brute.first_by_digest(rows.biopsy_id, 500)], (40, 1))
    perms = np.random.default_rng(0).random(background.shape).argsort(axis=1)

    def estimate_shapley(row):
        steps = np.column_stack(
            [
                background.sum(axis=1),
                np.take_along_axis(row - background, perms, axis=1),
            ]
        )
        return np.bincount(
            perms.ravel(), np.diff(1 / (1 + np.exp(-steps.cumsum(axis=1)))).ravel()
        ) / len(background)

    result = to_pandas(jobs.approx_shapley_values(spark, any_dir))
    shapley_values = result.pivot(index="biopsy_id", columns="feature", values="share")[
        FEATURES
    ].to_numpy()
    probabilities = 1 / (1 + np.exp(-terms.sum(axis=1)))
    assert result.probability.to_numpy()[::30] == approx_array(probabilities)
    assert shapley_values.sum(axis=1) + result.base_value[0] == approx_array(
        probabilities
    )
    assert (
        np.sqrt(
            np.mean(
                np.square(
                    shapley_values[:60] - [estimate_shapley(row) for row in terms[:60]]
                )
            )
        )
        < 0.002
    )
