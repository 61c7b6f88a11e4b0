from dataclasses import replace

import numpy as np
import pytest
from tabspark.ml.trees.adaboost import AdaBoost
from tabspark.ml.trees.binning import bin_edges
from tests.support import approx_array, create_feature_df, to_pandas

RNG = np.random.default_rng(0)
X = RNG.integers(12, size=(1_200, 4)).astype(float)
Y = (X[:, 0] * (X[:, 1] > 4) + RNG.normal(scale=2, size=len(X)) > 4).astype(int)
TRAIN, TEST = slice(500), slice(500, None)


@pytest.fixture
def train(spark):
    return create_feature_df(spark, X[TRAIN], y=Y[TRAIN], fold=np.arange(500) % 2)


def compute_reference_boosting_losses(x, y, params):
    """Return the training log loss after each round of standard Newton boosting with exact greedy split finding."""
    margin, losses = np.zeros(len(y)), []
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)
    ]
    for _ in range(params.n_trees):
        p = 1 / (1 + np.exp(-margin))

        def compute_leaf_value(leaf, p=p):
            return (y - p)[leaf].sum() / ((p * (1 - p))[leaf].sum() + params.l2 or 1)

        def compute_gain(leaf, split, p=p):
            children = [leaf & split, leaf & ~split]
            is_valid = min(child.sum() for child in children) >= params.min_leaf
            is_valid &= (
                min((p * (1 - p))[child].sum() for child in children)
                >= params.min_hessian
            )
            return is_valid * (
                sum(
                    compute_leaf_value(child) * (y - p)[child].sum()
                    for child in children
                )
                - compute_leaf_value(leaf) * (y - p)[leaf].sum()
            )

        leaves = [np.ones(len(y), dtype=bool)]
        for _ in range(params.max_depth or params.max_leaves - 1):
            gains = np.array(
                [
                    [compute_gain(leaf, split) for split in split_masks]
                    for leaf in leaves
                ]
            ).clip(min=0)
            if params.symmetric:
                gains[:] = gains.sum(axis=0)
            elif params.max_leaves:
                gains *= gains == gains.max()
            best_splits = [
                split_masks[leaf_gains.argmax()] if leaf_gains.any() else leaf
                for leaf, leaf_gains in zip(leaves, gains)
            ]
            leaves = [
                child
                for leaf, split in zip(leaves, best_splits)
                for child in (leaf & split, leaf & ~split)
                if child.any()
            ]
        margin += sum(
            params.learning_rate * compute_leaf_value(leaf) * leaf for leaf in leaves
        )
        losses.append(np.logaddexp(0, np.where(y, -margin, margin)).mean())
    return losses


class TestAdaBoost:
    def test_stops_early_on_perfect_stump(self, spark):
        model = AdaBoost("id", "y").fit(
            create_feature_df(spark, [[0, 1], [0, 2], [0, 4]], y=[1, 1, 0])
        )
        assert [list(stump.values()) for stump in model.stumps] == [
            ["x1", 3.0, 1, 0, 0.0, 1.0]
        ]

    def test_aggregates_weights_across_tasks_before_collecting(
        self, train, monkeypatch
    ):
        estimator = AdaBoost("id", "y", n_stumps=3)
        expected = estimator.fit(train).scorer()(X)
        monkeypatch.setattr("tabspark.plans.blocks.MAX_ROWS_PER_TASK", 50)
        edges = bin_edges(train, estimator.n_bins)
        collected = []
        to_arrow = type(train).toArrow
        monkeypatch.setattr("tabspark.ml.trees.adaboost.bin_edges", lambda *_: edges)
        monkeypatch.setattr(
            type(train),
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        assert estimator.fit(train).scorer()(X) == approx_array(expected)
        histogram_bytes = 2 * edges.nbytes
        assert max(table.nbytes for table in collected) < 2 * histogram_bytes

    def test_model_is_empty_when_no_stump_beats_chance(self, spark):
        assert (
            not AdaBoost("id", "y")
            .fit(
                create_feature_df(
                    spark, [[0, 0], [0, 1], [1, 0], [1, 1]], y=[0, 1, 1, 0]
                )
            )
            .stumps
        )
