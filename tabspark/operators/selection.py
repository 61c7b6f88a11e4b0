"""Feature selection. Results have one row per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit

from tabspark.functions.sql_text import named
from tabspark.operators.columns import reindex_by_names
from tabspark.operators.ordering import with_max_normalized, with_place
from tabspark.operators.quantiles import finite_values


def univariate_scores(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    k_best: int = 2,
    min_variance: float = 0.0,
) -> DataFrame:
    """Score features by population ``variance`` and by one-way ANOVA ``f_score`` across the labels.

    ``variance_keep`` flags variances above ``min_variance``. ``place`` ranks by descending F score, with
    nulls last and ties broken by name, and ``kbest_keep`` flags the top ``k_best`` features.
    """
    scores = reindex_by_names(
        _sums_of_squares(df, features, label), features, "feature"
    ).selectExpr(
        "feature",
        "(inside + across) / n_rows AS variance",
        "try_divide(try_divide(across, n_classes - 1), try_divide(inside, n_rows - n_classes)) AS f_score",
    )
    ranked = with_place(
        with_max_normalized(scores, "f_score", "f_norm"),
        [desc_nulls_last("f_score"), "feature"],
    )
    above_threshold = coalesce(col("variance") > min_variance, lit(False))
    return ranked.withColumns(
        {"variance_keep": above_threshold, "kbest_keep": col("place") <= k_best}
    )


def combined_ranking(scores: DataFrame, importances: DataFrame) -> DataFrame:
    """Rank features by the mean of their normalized F score and normalized model ``importance``."""
    joined = scores.drop("place").join(
        importances.select("feature", "importance"), "feature"
    )
    combined = with_max_normalized(joined, "importance", "importance_norm").withColumn(
        "combined_score", expr("(f_norm + importance_norm) / 2")
    )
    metric_cols = [
        "variance",
        "variance_keep",
        "f_score",
        "kbest_keep",
        "importance",
        "f_norm",
        "importance_norm",
    ]
    summary = combined.select("feature", *metric_cols, "combined_score")
    return with_place(summary, [desc_nulls_last("combined_score"), "feature"])


def _sums_of_squares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's within-class (``inside``) and between-class (``across``) sums of squares in one scan."""
    per_class = (
        finite_values(df.filter(named(label).isNotNull()), features, keep=[label])
        .groupBy(col("column_name").alias("feature"), named(label))
        .agg(
            expr("count(*) AS n"),
            # Averaging a constant would introduce rounding error into its mean, and therefore its variance.
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("var_pop(value) * count(*) AS squares"),
        )
    )
    feature_window = Window.partitionBy("feature")
    shifted = per_class.withColumn(
        "shift", col("mean") - F.min("mean").over(feature_window)
    )
    mean_shift = F.sum(expr("n * shift")).over(feature_window) / F.sum("n").over(
        feature_window
    )
    return (
        shifted.withColumn("deviation", col("shift") - mean_shift)
        .groupBy("feature")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(*) AS n_classes"),
            expr("sum(squares) AS inside"),
            expr("sum(n * deviation * deviation) AS across"),
        )
    )
