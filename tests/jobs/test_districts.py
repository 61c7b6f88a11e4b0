from itertools import combinations_with_replacement
from types import SimpleNamespace

import numpy as np
import pytest

from tabspark.jobs import districts as jobs
from tabspark.jobs.datasets import DISTRICTS
from tabspark.jobs.districts import FEATURES, FIVE_FEATURES, TARGET
from tabspark.sources.models import load_model
from tests import brute_force as brute
from tests.support import (
    assert_rows,
    approx_array,
    load_valid_rows,
    load_table,
    to_pandas,
    read_csv_output,
    read_report,
)


@pytest.fixture
def data(any_dir):
    rows = load_valid_rows(any_dir, DISTRICTS, labeled=True)
    is_test = brute.is_test(rows.district_id, 5)
    return SimpleNamespace(
        dir=any_dir, rows=rows, train=rows[~is_test], test=rows[is_test]
    )


def residuals(train, test, features=FEATURES, alpha=0.0):
    return (
        test[TARGET]
        - brute.linear_predictions(
            train[features], train[TARGET], test[features], alpha
        )
    ).to_numpy()


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def compute_fold_rmse(rows, alpha=0.0):
    folds = brute.assign_folds(np.zeros(len(rows)), 5)
    return [
        rmse(residuals(rows[folds != fold], rows[folds == fold], alpha=alpha))
        for fold in range(5)
    ]


def test_model_comparison(spark, data, tmp_path):
    train, test, expected = data.train, data.test, []
    for model, features, scale in (
        ("single", ["med_inc"], np.asarray),
        ("multi", FIVE_FEATURES, brute.standardized),
    ):
        coefficients, intercept = brute.least_squares(
            scale(train[features]), train[TARGET]
        )
        mse = rmse(residuals(train, test, features)) ** 2
        terms = [("intercept", intercept), *zip(features, coefficients)]
        expected += [
            (model, *term, mse, 1 - mse / np.var(test[TARGET])) for term in terms
        ]
    assert_rows(
        jobs.house_value_model_comparison(spark, data.dir, str(tmp_path)), expected
    )

    output = read_csv_output(tmp_path / "actual_vs_predicted")
    assert len(output) == len(test)
    assert output.axis_high[0] == output[["actual", "predicted"]].max(axis=None)


def test_house_value_study(spark, data, tmp_path):
    train, test = data.train, data.test

    def expand_polynomial(rows):
        x = brute.standardized(rows[FEATURES], train[FEATURES])
        return np.column_stack(
            [x, *(a * b for a, b in combinations_with_replacement(x.T, 2))]
        )

    coefficients, intercept = brute.least_squares(
        expand_polynomial(train), train[TARGET]
    )
    errors = {
        "linear": residuals(train, test),
        "ridge": residuals(train, test, alpha=1.0),
        "polynomial": test[TARGET] - expand_polynomial(test) @ coefficients - intercept,
    }
    expected = [
        (
            name,
            len(train),
            len(test),
            rmse(e),
            np.abs(e).mean(),
            1 - rmse(e) ** 2 / np.var(test[TARGET]),
        )
        for name, e in errors.items()
    ]
    assert_rows(
        jobs.house_value_study(spark, data.dir, str(tmp_path)), expected, tolerance=1e-7
    )

    assert list(read_report(tmp_path)["fold_rmse"].values()) == approx_array(
        compute_fold_rmse(data.rows)
    )
    assert read_csv_output(tmp_path / "residual_histogram").n_rows.sum() == len(test)
    assert read_csv_output(
        tmp_path / "correlations"
    ).correlation.to_numpy() == approx_array(
        data.rows[jobs.NUMERIC_COLUMNS].corr().to_numpy().ravel()
    )
    assert load_model(spark, str(tmp_path / "model")).stages[0].columns == FEATURES


def test_residual_histogram(spark, data):
    counts, edges = np.histogram(residuals(data.train, data.test), 40)
    assert_rows(
        jobs.residual_histogram(spark, data.dir),
        zip(range(40), edges, edges[1:], counts),
    )


def test_residual_density(spark, data):
    errors = residuals(data.train, data.test)
    bandwidth = errors.std(ddof=1) * len(errors) ** -0.2
    grid = np.linspace(errors.min(), errors.max(), 200)
    density = (
        np.exp(-0.5 * ((grid[:, None] - errors) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    scaled = np.where(density < 1e-12, 0, density) * len(errors) * np.ptp(errors) / 40
    assert_rows(
        jobs.residual_density(spark, data.dir), zip(range(200), grid, density, scaled)
    )


def test_actual_vs_predicted_grid(spark, data):
    actual = data.test[TARGET].to_numpy()
    predicted = actual - residuals(data.train, data.test, FIVE_FEATURES)
    limits = min(actual.min(), predicted.min()), max(actual.max(), predicted.max())
    counts = np.histogram2d(actual, predicted, 40, [limits, limits])[0].astype(int)
    expected = [(x, y, counts[x, y], *limits) for x, y in np.argwhere(counts)]
    assert_rows(jobs.actual_vs_predicted_grid(spark, data.dir), expected)


def test_saved_model_scores_every_district(spark, data, tmp_path):
    all_districts = load_table(data.dir, "districts").replace([np.inf, -np.inf], np.nan)
    scored = to_pandas(jobs.saved_model_scoring(spark, data.dir, str(tmp_path)))
    expected = brute.linear_predictions(
        data.train[FEATURES], data.train[TARGET], all_districts[FEATURES]
    )
    assert scored.predicted.to_numpy() == approx_array(expected)
    assert scored.in_training.equals(
        all_districts.district_id.isin(data.train.district_id)
    )
    assert to_pandas(
        jobs.saved_model_scoring(spark, data.dir, model_path=str(tmp_path / "model"))
    ).equals(scored)


def test_scoring_fails_clearly_without_a_saved_model(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete saved model"):
        jobs.saved_model_scoring(spark, odd_dir, model_path=str(tmp_path / "absent"))


def test_cross_validation(spark, data):
    errors = compute_fold_rmse(data.rows)
    sizes = np.bincount(brute.assign_folds(np.zeros(len(data.rows)), 5))
    expected = [
        (fold, sizes[fold], errors[fold], np.mean(errors), np.std(errors))
        for fold in range(5)
    ]
    assert_rows(jobs.regression_cross_validation(spark, data.dir), expected)


def test_ridge_grid_search(spark, data):
    cv_rmse = [
        np.mean(compute_fold_rmse(data.train, alpha)) for alpha in jobs.RIDGE_PENALTIES
    ]
    best_idx = int(np.argmin(cv_rmse))
    test_rmse = rmse(
        residuals(data.train, data.test, alpha=jobs.RIDGE_PENALTIES[best_idx])
    )
    expected = [
        (i, alpha, cv_rmse[i], i == best_idx, test_rmse if i == best_idx else None)
        for i, alpha in enumerate(jobs.RIDGE_PENALTIES)
    ]
    assert_rows(jobs.ridge_grid_search(spark, data.dir), expected)
