"""Cross-validation of any estimator or pipeline on a DataFrame with a ``fold`` column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tabspark.ml.stage import FOLD, FoldLearner
from tabspark.plans.workspace import run_concurrently


def fit_per_fold(
    estimator: Estimator, df: DataFrame, held_out: Sequence[int]
) -> list[Transformer]:
    """Fit one model per held-out fold. Pipeline preprocessing is also refitted to prevent data leakage."""
    if isinstance(estimator, FoldLearner):
        return estimator.fit_folds(df, held_out)
    return run_concurrently(
        df.sparkSession,
        [partial(estimator.fit, df.filter(col(FOLD) != fold)) for fold in held_out],
    )


def score_out_of_fold(
    models: Sequence[Transformer], df: DataFrame, held_out: Sequence[int]
) -> DataFrame:
    """Score each fold's rows with the model trained without that fold."""
    scored_dfs = [
        model.transform(df.filter(col(FOLD) == fold))
        for model, fold in zip(models, held_out, strict=True)
    ]
    return reduce(DataFrame.unionByName, scored_dfs)


def compute_fold_scores(scored_df: DataFrame, metric: Column) -> DataFrame:
    """Return each fold's ``n_rows`` and aggregate ``metric`` as ``score``, plus its mean and stddev across folds."""
    fold_scores_df = scored_df.groupBy(FOLD).agg(
        count("*").alias("n_rows"), metric.alias("score")
    )
    return fold_scores_df.selectExpr(
        "*",
        "avg(score) OVER () AS mean_score",
        "stddev_pop(score) OVER () AS std_score",
    )


def cross_validate(
    estimator: Estimator, df: DataFrame, n_folds: int, metric: Column
) -> DataFrame:
    """Run k-fold cross-validation and return the per-fold results from ``compute_fold_scores``."""
    folds = range(n_folds)
    return compute_fold_scores(
        score_out_of_fold(fit_per_fold(estimator, df, folds), df, folds), metric
    )
