"""L2-regularized logistic regression using Newton's method.

Converges to machine precision in about ten passes, even on nearly collinear features where
gradient methods need hundreds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabspark.functions.vectors import FEATURES, feature_names
from tabspark.ml.stage import (
    FOLD,
    BinaryModel,
    FoldLearner,
    Scorer,
    sigmoid,
    prepare_training_data,
)
from tabspark.plans.batches import to_matrix, to_vector
from tabspark.plans.blocks import Block, CachedBlocks

MIN_ROWS_PER_TASK = 4_096
MAX_ITERATIONS = 100
# A fit has converged once a Newton step would reduce the objective by less than this per row.
TOLERANCE = 1e-14


@dataclass(eq=False)
class LogisticRegression(FoldLearner):
    """Minimizes the total log loss of a 0/1 label plus ``l2`` / 2 times the sum of squared coefficients."""

    id_col: str
    label_col: str
    l2: float = 1.0

    def fit_folds(self, df: DataFrame, held_out: Sequence[int]) -> list[LogisticModel]:
        names = feature_names(df)
        train_df, class_counts = prepare_training_data(
            df, self.id_col, self.label_col, binary=True
        )
        states = [_OptimizerState(fold, len(names), self.l2) for fold in held_out]
        with CachedBlocks(
            train_df, "id", _to_block, sum(class_counts.values()), MIN_ROWS_PER_TASK
        ) as blocks:
            for _ in range(MAX_ITERATIONS):
                active = [state for state in states if not state.done]
                if not active:
                    return [state.model(names) for state in states]
                trials = [(state.held_out, state.trial) for state in active]
                for state, derivatives in zip(
                    active,
                    blocks.aggregate(partial(_compute_loss_derivatives, trials=trials)),
                ):
                    state.advance(*derivatives)
        raise RuntimeError(
            f"Logistic regression did not converge in {MAX_ITERATIONS} passes"
        )


@dataclass(eq=False)
class LogisticModel(BinaryModel):
    """A fitted logistic regression model, with its final objective value on the ``n_train`` training rows."""

    names: list[str]
    coefficients: list[float]
    intercept: float
    objective: float
    n_train: int

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and coefficients as ``(name, value)`` pairs."""
        return [("intercept", self.intercept), *zip(self.names, self.coefficients)]

    def scorer(self) -> Scorer:
        coefficients = np.array(self.coefficients)
        intercept = self.intercept
        return lambda matrix: sigmoid((matrix * coefficients).sum(axis=1) + intercept)


class _OptimizerState:
    """Optimizer state for a single fit. The weights are the coefficients followed by the intercept."""

    def __init__(self, held_out: int, n_features: int, l2: float) -> None:
        self.held_out = held_out
        self.penalty = np.append(np.full(n_features, l2), 0.0)
        self.weights = self.trial = np.zeros(n_features + 1)
        self.objective = np.inf
        self.n_rows = 0
        self.done = False

    def advance(
        self, n_rows: int, loss: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Take a Newton step from the trial weights, or backtrack by half if the objective increased."""
        objective = loss + self.penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.trial = (self.trial + self.weights) / 2
            return
        gradient = gradient + self.penalty * self.trial
        step = np.linalg.lstsq(hessian + np.diag(self.penalty), gradient, rcond=None)[0]
        self.weights, self.trial, self.objective, self.n_rows = (
            self.trial,
            self.trial - step,
            objective,
            n_rows,
        )
        self.done = gradient @ step / 2 <= TOLERANCE * n_rows

    def model(self, names: list[str]) -> LogisticModel:
        return LogisticModel(
            names,
            self.trial[:-1].tolist(),
            float(self.trial[-1]),
            float(self.objective),
            self.n_rows,
        )


def _to_block(table: pa.Table) -> Block:
    design_matrix = np.column_stack(
        [to_matrix(table[FEATURES]), np.ones(table.num_rows)]
    )
    return {
        "design": design_matrix,
        "label": to_vector(table["label"]),
        FOLD: to_vector(table[FOLD]),
    }


def _compute_loss_derivatives(
    block: Block, trials: Sequence[tuple[int, np.ndarray]]
) -> list[tuple]:
    """Return the row count, log loss, gradient and Hessian for each trial's weights on its training rows."""
    results = []
    for held_out, weights in trials:
        train_mask = block[FOLD] != held_out
        design_matrix = block["design"][train_mask]
        label = block["label"][train_mask]
        margin = design_matrix @ weights
        probability = sigmoid(margin)
        loss = np.logaddexp(0, np.where(label == 1, -margin, margin)).sum()
        hessian = (design_matrix.T * (probability * (1 - probability))) @ design_matrix
        results.append(
            (len(label), loss, (probability - label) @ design_matrix, hessian)
        )
    return results
