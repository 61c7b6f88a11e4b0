"""Stacked generalization (Wolpert 1992): a logistic meta-model trained on base model probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabspark.functions.sql_text import quoted
from tabspark.functions.vectors import FEATURES, element_columns, with_vector
from tabspark.ml.logistic import LogisticModel, LogisticRegression
from tabspark.ml.stage import FOLD, NO_FOLD, BinaryModel, FittedStage, Learner, Scorer
from tabspark.ml.trees.boosting import GradientBoosting, fit_boosters
from tabspark.ml.trees.forest import RandomForest, fit_forests
from tabspark.ml.validation import fit_per_fold, score_out_of_fold
from tabspark.operators.sampling import with_folds
from tabspark.plans.batches import map_vectors
from tabspark.plans.workspace import run_concurrently, materialize

_BATCH_FIT_FUNCTIONS = {RandomForest: fit_forests, GradientBoosting: fit_boosters}


@dataclass(eq=False)
class Stacking(Learner):
    """Fits the meta-model on out-of-fold probabilities and refits the base learners on all rows."""

    id_col: str
    label_col: str
    bases: dict[str, Learner]
    n_folds: int = 5

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Return each row's ``fold``, an out-of-fold ``p_<name>`` per base model, and the combined ``p_stacked``."""
        folds_df = self._folded(df)
        scored_df, meta_model = self._fit_combiner(
            folds_df, self._fit_bases(folds_df, range(self.n_folds), [])[0]
        )
        return meta_model.transform(scored_df).select(
            quoted(self.id_col),
            quoted(self.label_col),
            FOLD,
            *element_columns([f"p_{name}" for name in self.bases]),
            col("probability").alias("p_stacked"),
        )

    def fit_beside(
        self, df: DataFrame, extra_learners: Mapping[str, Learner]
    ) -> tuple[StackedModel, dict[str, BinaryModel]]:
        """Fit the stack, and fit ``extra_learners`` on all rows, sharing the stack's binned data and passes."""
        folds_df = self._folded(df)
        held_out = [*range(self.n_folds), NO_FOLD]
        (*fold_bases, final_bases), extra_models = self._fit_bases(
            folds_df, held_out, list(extra_learners.values())
        )
        return StackedModel(
            final_bases, self._fit_combiner(folds_df, fold_bases)[1]
        ), dict(zip(extra_learners, extra_models))

    def _fit(self, df: DataFrame) -> StackedModel:
        return self.fit_beside(df, {})[0]

    def _folded(self, df: DataFrame) -> DataFrame:
        train_df = df.select(quoted(self.id_col), quoted(self.label_col), FEATURES)
        return materialize(
            with_folds(train_df, self.id_col, self.n_folds, stratify=self.label_col)
        )

    def _fit_bases(
        self,
        folds_df: DataFrame,
        held_out: Sequence[int],
        extra_learners: Sequence[Learner],
    ) -> tuple[list[BaseProbabilities], list[BinaryModel]]:
        learner_folds = [(base, held_out) for base in self.bases.values()] + [
            (learner, [NO_FOLD]) for learner in extra_learners
        ]
        models = _fit_base_models(folds_df, learner_folds)
        models_per_fold = [
            [models[base, fold] for base in self.bases.values()] for fold in held_out
        ]
        extra_models = [models[learner, NO_FOLD] for learner in extra_learners]
        return [
            BaseProbabilities(list(self.bases), fold_models)
            for fold_models in models_per_fold
        ], extra_models

    def _fit_combiner(
        self, folds_df: DataFrame, fold_bases: list[BaseProbabilities]
    ) -> tuple[DataFrame, LogisticModel]:
        scored_df = materialize(
            score_out_of_fold(fold_bases, folds_df, range(self.n_folds))
        )
        return scored_df, LogisticRegression(self.id_col, self.label_col).fit(scored_df)


@dataclass(eq=False)
class BaseProbabilities(FittedStage):
    """Replaces ``features`` with the probabilities predicted by the named base models."""

    names: list[str]
    models: list[BinaryModel]

    def scorer(self) -> Scorer:
        """Return a scoring function that outputs one column per model."""
        scorers = [model.scorer() for model in self.models]
        return lambda matrix: np.column_stack([score(matrix) for score in scorers])

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_vector(
            df, map_vectors(self.scorer(), col(FEATURES), "array<double>"), self.names
        )


@dataclass(eq=False)
class StackedModel(BinaryModel):
    """The refitted base models and the logistic meta-model that combines them."""

    bases: BaseProbabilities
    combiner: LogisticModel

    def scorer(self) -> Scorer:
        base_scorer = self.bases.scorer()
        meta_scorer = self.combiner.scorer()
        return lambda matrix: meta_scorer(base_scorer(matrix))


def _fit_base_models(
    folds_df: DataFrame, learner_folds: Sequence[tuple[Learner, Sequence[int]]]
) -> dict[tuple[Learner, int], BinaryModel]:
    """Fit one model per learner and held-out fold, batching forests or boosters with the same binning settings."""
    groups: dict[object, list[tuple[Learner, int]]] = {}
    for learner, folds in learner_folds:
        params = [
            getattr(learner, name, None)
            for name in ("id_col", "label_col", "n_bins", "seed", "max_rows")
        ]
        key = (
            (type(learner), *params)
            if type(learner) in _BATCH_FIT_FUNCTIONS
            else learner
        )
        groups.setdefault(key, []).extend((learner, fold) for fold in folds)

    def fit_group(group: list[tuple[Learner, int]]) -> list[BinaryModel]:
        learner = group[0][0]
        if type(learner) in _BATCH_FIT_FUNCTIONS:
            return _BATCH_FIT_FUNCTIONS[type(learner)](folds_df, group)
        return fit_per_fold(learner, folds_df, [fold for _, fold in group])

    fitted = run_concurrently(
        folds_df.sparkSession, [partial(fit_group, group) for group in groups.values()]
    )
    return {
        key: model
        for group, models in zip(groups.values(), fitted)
        for key, model in zip(group, models)
    }
