"""AdaBoost with decision stumps (Freund and Schapire 1997), using one pass over the data per stump.

Each sample weight is a product of one factor per feature, looked up by class and bin. The lookup tables
are sent to the executors on each pass, so no per-row state is written.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabspark.functions.hashing import DEFAULT_SEED
from tabspark.functions.vectors import feature_names
from tabspark.ml.stage import (
    FOLD,
    BinaryModel,
    Learner,
    Scorer,
    sigmoid,
    prepare_training_data,
)
from tabspark.ml.trees.binning import bin_edges, build_binned_blocks
from tabspark.plans.blocks import Block

MIN_ROWS_PER_TASK = 8_192
# Each task produces one weight histogram per stump. Above this many tasks, they are summed on the executors.
MAX_FETCHED_TABLES = 4


@dataclass(eq=False)
class AdaBoost(Learner):
    """Fits stumps that minimize weighted error on a 0/1 label, upweighting misclassified rows after each one.

    Training stops early after a perfect stump, or when no stump performs better than chance.
    """

    id_col: str
    label_col: str
    n_stumps: int = 100
    n_bins: int = 128
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> AdaBoostModel:
        names = feature_names(df)
        train_df, class_counts = prepare_training_data(
            df.withColumn(FOLD, lit(0)), self.id_col, self.label_col, binary=True
        )
        edges = bin_edges(train_df, self.n_bins)
        log_factors = np.zeros((len(names), 2, self.n_bins))
        stumps = []
        with build_binned_blocks(
            train_df, class_counts, edges, self.seed, MIN_ROWS_PER_TASK
        ) as blocks:
            while len(stumps) < self.n_stumps:
                sum_block_weights = partial(_sum_weights, log_factors=log_factors)
                weights = blocks.aggregate(
                    sum_block_weights, max_fetched=MAX_FETCHED_TABLES
                )
                feature, split_bin, left_class, right_class, error = _find_best_stump(
                    weights, edges
                )
                if error >= 0.5 - 1e-12:
                    break
                stump_weight = math.log((1 - error) / error) if error else 1.0
                stumps.append(
                    {
                        "feature": names[feature],
                        "threshold": float(edges[feature, split_bin]),
                        "left_class": left_class,
                        "right_class": right_class,
                        "error": error,
                        "vote": stump_weight,
                    }
                )
                if not error:
                    break
                log_factors[feature, 1 - left_class, : split_bin + 1] += stump_weight
                log_factors[feature, 1 - right_class, split_bin + 1 :] += stump_weight
                # Renormalize the weights to keep their sum constant and prevent overflow.
                log_factors[feature] -= math.log(2 * (1 - error))
        return AdaBoostModel(names, stumps)


@dataclass(eq=False)
class AdaBoostModel(BinaryModel):
    """Fitted stumps in training order. The probability is the sigmoid of the weighted vote margin for class 1."""

    names: list[str]
    stumps: list[dict]

    def scorer(self) -> Scorer:
        stumps = [(self.names.index(stump["feature"]), stump) for stump in self.stumps]

        def predict_proba(matrix: np.ndarray) -> np.ndarray:
            margin = np.zeros(len(matrix))
            for feature, stump in stumps:
                prediction = np.where(
                    matrix[:, feature] <= stump["threshold"],
                    stump["left_class"],
                    stump["right_class"],
                )
                margin += stump["vote"] * (2 * prediction - 1)
            return sigmoid(margin)

        return predict_proba


def _sum_weights(block: Block, log_factors: np.ndarray) -> np.ndarray:
    """Sum a block's sample weights by feature, class and bin."""
    indices = np.add(
        block["bins"].T, block["label"] * np.intp(log_factors.shape[2]), order="C"
    )
    weights = np.exp(
        sum(factors.take(index) for factors, index in zip(log_factors, indices))
    )
    return np.stack(
        [np.bincount(index, weights, log_factors[0].size) for index in indices]
    ).reshape(log_factors.shape)


def _find_best_stump(
    weights: np.ndarray, edges: np.ndarray
) -> tuple[int, int, int, int, float]:
    """Return the best stump's feature, last left bin, weighted majority class per side, and weighted error rate."""
    left = weights.cumsum(axis=2)
    right = left[:, :, -1:] - left
    errors = np.where(np.isfinite(edges), left.min(axis=1) + right.min(axis=1), np.inf)
    feature, split_bin = np.unravel_index(errors.argmin(), errors.shape)
    majority_classes = [
        int(side[feature, :, split_bin].argmax()) for side in (left, right)
    ]
    return (
        int(feature),
        int(split_bin),
        *majority_classes,
        float(errors[feature, split_bin] / weights[feature].sum()),
    )
