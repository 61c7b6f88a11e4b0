import numpy as np
import pytest

from tabspark.jobs import screening as jobs
from tests import brute_force as brute
from tests.support import approx_array, to_pandas


def test_random_search_evaluates_only_best_penalty_on_test_set(spark, odd_dir):
    valid = to_pandas(jobs.screening_ingest(spark, odd_dir).where("status = 'ok'"))
    is_test = brute.is_test(valid.line_id, 5)
    train = valid[~is_test]
    folds = brute.assign_folds(valid.outcome[~is_test], 3)

    def log_loss(fit_rows, holdout, l2):
        x, x_test = (
            brute.standardized(rows[jobs.FEATURES], fit_rows[jobs.FEATURES])
            for rows in (fit_rows, holdout)
        )
        p = brute.logistic_probabilities(x, fit_rows.outcome, x_test, l2)
        return -np.log(np.where(holdout.outcome, p, 1 - p)).mean()

    result = to_pandas(jobs.diabetes_random_search(spark, odd_dir, n_draws=3))
    expected = [
        np.mean([log_loss(train[folds != n], train[folds == n], l2) for n in range(3)])
        for l2 in result.l2
    ]
    best = result.iloc[np.argmin(expected)]
    assert result.l2.nunique() == 3 and set(result.l2) <= set(jobs.PENALTIES)
    assert result.cv_log_loss.to_numpy() == approx_array(expected)
    assert result.is_best.sum() == result.test_log_loss.count() == 1 and best.is_best
    assert best.test_log_loss == pytest.approx(log_loss(train, valid[is_test], best.l2))
