"""Feature selection, summary statistics and comparisons for the 30 biopsy features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabspark.clustering.silhouette_estimate import estimate_silhouettes
from tabspark.explain.shapley import background_rows, sampled_shapley, share_rows
from tabspark.jobs.datasets import BIOPSIES
from tabspark.ml.pca import PCA
from tabspark.ml.stage import Scorer, sigmoid
from tabspark.neighbors.approximate import approximate_neighbors
from tabspark.operators.columns import reindex_by_names, unpivot_columns
from tabspark.operators.correlation import correlated_pairs
from tabspark.operators.curves import (
    approx_roc_auc,
    curve_areas,
    precision_recall_points,
    roc_points,
    threshold_counts,
)
from tabspark.operators.quantiles import QUARTILES, approx_column_quantiles
from tabspark.operators.selection import univariate_scores
from tabspark.plans.bounded import (
    collect_scalars,
    create_local_df,
    nan_to_none,
    with_scalars,
)
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import repartition_if_small

ID = BIOPSIES.id_col
FEATURES = BIOPSIES.features
LABEL = BIOPSIES.label


def overall_severity_score(standardized: np.ndarray) -> np.ndarray:
    """Compute a heuristic logistic score with the same positive weight for every standardized feature."""
    return sigmoid(standardized @ np.full(standardized.shape[1], 0.2))


def pca_components(
    spark: SparkSession, data_dir: str, *, n_components: int = 4
) -> DataFrame:
    """Return the top principal components of the standardized features, with their explained variance."""
    return (
        PCA(n_components)
        .fit(BIOPSIES.standardized(BIOPSIES.measured(spark, data_dir)))
        .loading_table(spark)
    )


def high_correlation_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find highly correlated feature pairs, in which one feature may be redundant."""
    return correlated_pairs(BIOPSIES.read(spark, data_dir), FEATURES, threshold)


def univariate_feature_scores(
    spark: SparkSession, data_dir: str, *, k_best: int = 2
) -> DataFrame:
    """Score the unscaled features for selection by variance and ANOVA F-statistic, without training a model."""
    scores = univariate_scores(
        BIOPSIES.labeled(spark, data_dir), FEATURES, LABEL, k_best=k_best
    )
    return scores.selectExpr(
        "feature",
        "variance AS raw_variance",
        "variance_keep",
        "f_score",
        "f_norm",
        "place",
        "kbest_keep",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC for each feature, using its value as the score for diagnosis 1."""
    counts = threshold_counts(
        _load_feature_scores(spark, data_dir), LABEL, "score", by=["feature"]
    )
    auc_df = curve_areas(counts, by=["feature"]).select("feature", "roc_auc")
    return lookup_join(roc_points(counts, by=["feature"]), auc_df, ["feature"])


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve and average precision for ``worst_area * worst_concavity``."""
    scored_df = BIOPSIES.read(spark, data_dir).withColumn(
        "score", expr("worst_area * worst_concavity")
    )
    counts = threshold_counts(scored_df, LABEL, "score")
    return with_scalars(
        precision_recall_points(counts),
        **collect_scalars(curve_areas(counts).select("average_precision")),
    )


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's ROC AUC to within 0.002, in a single pass without sorting."""
    auc_df = approx_roc_auc(
        _load_feature_scores(spark, data_dir), LABEL, "score", by=["feature"]
    )
    return reindex_by_names(auc_df, FEATURES, "feature").fillna(
        {"n_positive": 0, "n_negative": 0}
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in a single pass, with a relative rank error of at most 0.001."""
    biopsies = repartition_if_small(BIOPSIES.read(spark, data_dir), ID)
    estimates = approx_column_quantiles(biopsies, FEATURES, list(QUARTILES.values()))
    return estimates.toDF("feature", "quartile", "n_values", "estimate")


def approx_nearest_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find each biopsy's approximate nearest neighbors on standardized features. The biopsy itself ranks first."""
    biopsies = BIOPSIES.standardized(BIOPSIES.measured(spark, data_dir))
    return approximate_neighbors(repartition_if_small(biopsies, ID), ID, k)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score per diagnosis and overall, in linear time."""
    estimates = estimate_silhouettes(
        BIOPSIES.standardized(BIOPSIES.labeled(spark, data_dir)), ID, [LABEL]
    )
    rows = [
        (
            diagnosis,
            n_rows,
            nan_to_none(silhouette),
            nan_to_none(estimates.overall()[0]),
        )
        for diagnosis, n_rows, (silhouette,) in zip(*estimates)
    ]
    return create_local_df(
        spark,
        rows,
        f"{LABEL} int, n_rows bigint, silhouette double, overall_silhouette double",
    )


def approx_shapley_values(
    spark: SparkSession, data_dir: str, *, score: Scorer = overall_severity_score
) -> DataFrame:
    """Estimate per-biopsy Shapley values for any scoring function of the standardized features."""
    biopsies = BIOPSIES.standardized(BIOPSIES.measured(spark, data_dir))
    shapley_df = share_rows(
        sampled_shapley(biopsies, ID, score, background_rows(biopsies, ID)), ID
    )
    return shapley_df.selectExpr(
        ID, "feature", "share", "score AS probability", "base_value"
    )


def _load_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    biopsies = repartition_if_small(BIOPSIES.read(spark, data_dir), ID)
    return unpivot_columns(
        biopsies, FEATURES, keep=[LABEL], name="feature", value="score"
    )
