"""Least squares and ridge regression, solved in closed form with a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tabspark.functions.sql_text import double_sql, quoted
from tabspark.functions.vectors import FEATURES, dot_sql, feature_names
from tabspark.ml.moments import Moments, moments_by_group, moments_of, pooled
from tabspark.ml.stage import FOLD, FittedStage, Learner

# Singular values at or below this fraction of the largest indicate collinearity and are treated as zero.
RANK_TOLERANCE = 1e-11


@dataclass(eq=False)
class LinearRegression(Learner):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

    The intercept is not penalized. Collinear features yield the minimum-norm solution.
    """

    label_col: str
    alpha: float = 0.0

    def _fit(self, df: DataFrame) -> LinearModel:
        moments = moments_of(df, _features_and_label(self.label_col))
        coefficients, intercept = _solve(moments, self.alpha, standardize=False)
        return LinearModel(feature_names(df), coefficients.tolist(), intercept)


@dataclass(eq=False)
class LinearModel(FittedStage):
    """Adds a ``predicted`` column, which is null if any feature is missing or non-finite."""

    names: list[str]
    coefficients: list[float]
    intercept: float

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and coefficients as ``(name, value)`` pairs."""
        return [("intercept", self.intercept), *zip(self.names, self.coefficients)]

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction_sql = (
            f"({double_sql(self.intercept)} + {dot_sql(self.coefficients)})"
        )
        return df.withColumn(
            "predicted",
            expr(f"if(abs({prediction_sql}) < double('inf'), {prediction_sql}, NULL)"),
        )


def compute_fold_moments(df: DataFrame, label_col: str) -> dict[int, Moments]:
    """Compute the sufficient statistics of each ``fold`` for cross-validation in a single pass."""
    return moments_by_group(df, _features_and_label(label_col), col(FOLD))


def compute_fold_rmse(
    fold_moments: Mapping[int, Moments], alpha: float = 0.0
) -> dict[int, float]:
    """Return each fold's root mean squared error after standardizing and fitting on the other folds.

    The fit and the error are derived from the moments, so more folds or penalties need no extra data passes.
    """
    if len(fold_moments) < 2:
        raise ValueError("Cross-validation needs at least two folds with rows")
    rmse_by_fold = {}
    for fold, held_out in fold_moments.items():
        train_moments = pooled(
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        )
        coefficients, intercept = _solve(train_moments, alpha, standardize=True)
        residual_weights = np.append(-coefficients, 1.0)
        variance = np.square(held_out.factor @ residual_weights).sum() / held_out.n_rows
        rmse_by_fold[fold] = float(
            np.sqrt(variance + (held_out.mean @ residual_weights - intercept) ** 2)
        )
    return rmse_by_fold


def _features_and_label(label_col: str) -> Column:
    return expr(f"concat({FEATURES}, array(double({quoted(label_col)})))")


def _solve(
    moments: Moments, alpha: float, *, standardize: bool
) -> tuple[np.ndarray, float]:
    """Return the coefficients, on the original feature scale, and the intercept. The label is the last column."""
    scales = moments.deviations()[:-1]
    scales = np.where(standardize & (scales > 0), scales, 1.0)
    u, singular_values, vt = np.linalg.svd(
        moments.factor[:, :-1] / scales, full_matrices=False
    )
    nonzero = singular_values > RANK_TOLERANCE * singular_values.max()
    inverse = np.divide(
        singular_values,
        singular_values**2 + alpha,
        out=np.zeros_like(singular_values),
        where=nonzero,
    )
    coefficients = vt.T @ (inverse * (u.T @ moments.factor[:, -1])) / scales
    return coefficients, float(moments.mean[-1] - moments.mean[:-1] @ coefficients)
