from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabspark.jobs import saved_forest as jobs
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


@pytest.fixture
def data(any_dir):
    leaves = pq.read_table(f"{any_dir}/forest_leaves.parquet").to_pylist()
    unused_features = sorted(
        set(FEATURES)
        - {bound["feature"] for leaf in leaves for bound in leaf["bounds"]}
    )
    return SimpleNamespace(
        dir=any_dir,
        leaves=leaves,
        unused=unused_features,
        score=partial(brute.leaf_probabilities, leaves, FEATURES),
    )


def test_shapley_values_and_summary(spark, data):
    rows = load_valid_rows(data.dir, BIOPSIES)
    points = rows[FEATURES].to_numpy()
    background = points[brute.first_by_digest(rows.biopsy_id, 500)]

    def compute_exact_shapley(point):
        total = 0
        for leaf in data.leaves:
            indices = sorted(
                {FEATURES.index(bound["feature"]) for bound in leaf["bounds"]}
            )
            total += brute.exact_shapley_values(
                partial(brute.leaf_values, leaf, FEATURES), point, background, indices
            )
        return total / len({leaf["tree_id"] for leaf in data.leaves})

    result = to_pandas(jobs.forest_shapley_values(spark, data.dir))
    shapley_values = result.pivot(index="biopsy_id", columns="feature", values="share")[
        FEATURES
    ]
    assert result.base_value.to_numpy() == pytest.approx(data.score(background).mean())
    assert shapley_values.sum(axis=1).to_numpy() + result.base_value[0] == approx_array(
        data.score(points)
    )
    assert shapley_values.iloc[-1].to_numpy() == approx_array(
        compute_exact_shapley(points[-1])
    )
    assert not shapley_values[data.unused].any(axis=None)

    summary = to_pandas(jobs.shapley_summary(spark, data.dir), "place").set_index(
        "feature"
    )
    ranked = shapley_values[summary.index]
    assert summary.drop(columns="place").to_numpy().T == approx_array(
        [ranked.abs().mean(), ranked.min(), ranked.max()]
    )
    assert (
        summary.mean_abs_share.is_monotonic_decreasing
        and list(summary.index[-len(data.unused) :]) == data.unused
    )


def test_permutation_importance(spark, data):
    rows = load_valid_rows(data.dir, BIOPSIES, labeled=True)
    rng = np.random.default_rng(0)

    def accuracy(pdf):
        return ((data.score(pdf[FEATURES].to_numpy()) > 0.5) == pdf.diagnosis).mean()

    result = to_pandas(jobs.permutation_importance(spark, data.dir), "place").set_index(
        "feature"
    )
    assert result.baseline_accuracy.to_numpy() == pytest.approx(accuracy(rows))
    assert (
        result.mean_drop.is_monotonic_decreasing
        and not result.mean_drop[data.unused].any()
    )
    for feature in FEATURES:
        permuted_acc = np.mean(
            [
                accuracy(rows.assign(**{feature: rng.permutation(rows[feature])}))
                for _ in range(5)
            ]
        )
        expected_drop = result.baseline_accuracy[feature] - permuted_acc
        assert result.mean_drop[feature] == pytest.approx(
            expected_drop, abs=0.3 / len(rows) ** 0.5
        )


def test_value_bands_aggregate_written_shapley_values(spark, odd_dir, tmp_path):
    bands_df = jobs.shapley_value_bands(spark, odd_dir, str(tmp_path))
    shapley_values = to_pandas(jobs.forest_shapley_values(spark, odd_dir))
    feature_values = load_table(odd_dir, "biopsies").melt(
        "biopsy_id", BIOPSIES.features, "feature"
    )
    rows = shapley_values.merge(feature_values)[
        ["biopsy_id", "feature", "value", "share"]
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "values_and_shares")),
        rows.itertuples(index=False),
    )
    decile = (
        10
        * (rows.groupby("feature").value.rank(method="min") - 1)
        // rows.biopsy_id.nunique()
    ).astype(int)
    expected = [
        (
            *key,
            len(grp),
            grp.value.min(),
            grp.value.max(),
            grp.share.mean(),
            grp.share.min(),
            grp.share.max(),
        )
        for key, grp in rows.groupby(["feature", decile])
    ]
    assert_rows(bands_df, expected)
