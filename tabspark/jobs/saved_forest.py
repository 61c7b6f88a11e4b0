"""Scoring, evaluation and explainability jobs for the biopsy tree ensemble saved in ``forest_leaves``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.explain.permutation import ensemble_permutation_importance
from tabspark.explain.shapley import (
    background_rows,
    share_bands,
    share_rows,
    share_summary,
    shares_beside_values,
)
from tabspark.explain.tree_shapley import tree_shapley
from tabspark.functions.vectors import FEATURES, assemble_vector
from tabspark.jobs.datasets import BIOPSIES
from tabspark.ml.trees.leaf_table import LeafEnsemble
from tabspark.operators.curves import curve_areas, threshold_counts
from tabspark.operators.metrics import binary_metrics
from tabspark.plans.bounded import create_scalars_df, collect_scalars
from tabspark.plans.workspace import materialize
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table

ID, LABEL = BIOPSIES.id_col, BIOPSIES.label


def forest_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and prediction for each biopsy, or nulls if any feature is missing."""
    return (
        _load_ensemble(spark, data_dir)
        .score(BIOPSIES.read(spark, data_dir), ID)
        .select(ID, "probability", "prediction")
    )


def saved_forest_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ensemble's exact classification metrics on the labelled biopsies."""
    scored_df = _load_ensemble(spark, data_dir).score(
        BIOPSIES.labeled(spark, data_dir), ID
    )
    scored_df = materialize(scored_df.select(LABEL, "probability", "prediction"))
    auc_metrics = collect_scalars(
        curve_areas(threshold_counts(scored_df, LABEL, "probability"))
    )
    if auc_metrics["roc_auc"] is None:
        auc_metrics["average_precision"] = None
    metrics = create_scalars_df(
        spark, collect_scalars(binary_metrics(scored_df, LABEL)) | auc_metrics
    )
    with OutputWriter(spark, "saved_forest_evaluation", output_dir) as writer:
        writer.text("metrics", metrics.drop("tp", "fp", "fn", "tn"))
    return metrics


def permutation_importance(
    spark: SparkSession, data_dir: str, *, n_repeats: int = 10
) -> DataFrame:
    """Measure the drop in ensemble accuracy when each feature is permuted across the whole table."""
    biopsies = BIOPSIES.labeled(spark, data_dir)
    return ensemble_permutation_importance(
        biopsies, ID, LABEL, _load_ensemble(spark, data_dir), n_repeats
    )


def forest_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the predicted probability for each biopsy with no missing features."""
    return share_rows(_compute_shapley_values(spark, data_dir), ID).drop("score")


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value over all biopsies with no missing features."""
    return share_summary(_compute_shapley_values(spark, data_dir))


def shapley_value_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize Shapley values by feature value decile to show whether high or low values raise the score."""
    shapley_df = shares_beside_values(
        materialize(
            _compute_shapley_values(spark, data_dir).select(ID, FEATURES, "shares")
        ),
        ID,
    )
    with OutputWriter(spark, "shapley_value_bands", output_dir) as writer:
        writer.table("values_and_shares", shapley_df)
    return share_bands(shapley_df)


def _load_ensemble(spark: SparkSession, data_dir: str) -> LeafEnsemble:
    return LeafEnsemble(read_table(spark, data_dir, "forest_leaves"), BIOPSIES.features)


def _compute_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    biopsies = assemble_vector(BIOPSIES.measured(spark, data_dir), BIOPSIES.features)
    return tree_shapley(
        biopsies, ID, _load_ensemble(spark, data_dir), background_rows(biopsies, ID)
    )
