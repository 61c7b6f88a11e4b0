"""Regression and classification metrics for any DataFrame of labels and predictions."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabspark.functions.numbers import ratio_or_zero
from tabspark.functions.sql_text import named
from tabspark.plans.bounded import collect_bounded
from tabspark.plans.workspace import materialize

MAX_CLASSES = 10_000


def with_residuals(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Add a ``residual`` column: the actual value minus the predicted value."""
    return df.withColumn("residual", named(actual) - named(predicted))


def regression_metrics(
    df: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2``. For a constant target, ``r2`` is null."""
    mse = expr("avg(residual * residual)")
    return (
        with_residuals(df, actual, predicted)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            expr("avg(abs(residual)) AS mae"),
            (1 - try_divide(mse, var_pop(named(actual)))).alias("r2"),
        )
    )


def accuracy(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of rows whose prediction equals the label."""
    return avg((named(label) == named(prediction)).cast("double"))


def log_loss(label: str, probability: str = "probability") -> Column:
    """Return an aggregate expression for the mean binary cross-entropy, given 0/1 labels."""
    true_class_prob = when(named(label) == 1, named(probability)).otherwise(
        1 - named(probability)
    )
    return -avg(log(greatest(true_class_prob, lit(sys.float_info.epsilon))))


def binary_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and precision, recall and F1 for class 1. Undefined metrics are 0."""
    outcomes = df.select(
        *by, named(label).alias("actual"), named(prediction).alias("predicted")
    )
    counts = outcomes.groupBy(*by).agg(
        expr("count_if(actual = 1 AND predicted = 1) AS tp"),
        expr("count_if(actual = 0 AND predicted = 1) AS fp"),
        expr("count_if(actual = 1 AND predicted = 0) AS fn"),
        expr("count_if(actual = 0 AND predicted = 0) AS tn"),
    )
    accuracy_expr = ratio_or_zero(expr("tp + tn"), expr("tp + fp + fn + tn")).alias(
        "accuracy"
    )
    return counts.select(
        "*", accuracy_expr, *_class_scores(col("tp"), expr("tp + fp"), expr("tp + fn"))
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return the confusion matrix of the observed classes as ``(actual, predicted, n_rows)``, including zeros."""
    cells = materialize(_count_observed_pairs(df, label, prediction))
    classes = cells.selectExpr("explode(array(actual, predicted)) AS actual").distinct()
    class_labels = collect_bounded(classes, MAX_CLASSES, "classes")[
        "actual"
    ].to_pylist()
    class_array = lit(class_labels).cast(f"array<{classes.dtypes[0][1]}>")
    zero_cells = classes.select(
        "actual", explode(class_array).alias("predicted"), lit(0).alias("n_rows")
    )
    return (
        cells.union(zero_cells)
        .groupBy("actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def class_report(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus 'accuracy', 'macro' and 'weighted' summary rows."""
    marginals = (
        _count_observed_pairs(df, label, prediction)
        .selectExpr(
            "stack(2, actual, n_rows, 0L, if(actual = predicted, n_rows, 0L), predicted, 0L, n_rows, 0L) "
            "AS (class, support, n_predicted, n_correct)"
        )
        .groupBy("class")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            ]
        )
    )
    classes = materialize(
        marginals.select(
            "*", *_class_scores(*map(col, ["n_correct", "n_predicted", "support"]))
        )
    )
    score_cols = ["precision_score", "recall_score", "f1"]
    summary_sql = {
        "accuracy": [
            "double(NULL)",
            "double(NULL)",
            "coalesce(sum(n_correct) / sum(support), 0D)",
        ],
        "macro": [f"coalesce(avg({name}), 0D)" for name in score_cols],
        "weighted": [
            f"coalesce(sum({name} * support) / sum(support), 0D)" for name in score_cols
        ],
    }
    structs = [
        f"struct('{item}', {', '.join(sql)}, coalesce(sum(support), 0L))"
        for item, sql in summary_sql.items()
    ]
    summary = classes.selectExpr(f"array({', '.join(structs)}) AS items").selectExpr(
        "inline(items)"
    )
    return (
        classes.selectExpr("string(class) AS item", *score_cols, "support")
        .union(summary)
        .orderBy("item")
    )


def _count_observed_pairs(df: DataFrame, label: str, prediction: str) -> DataFrame:
    pairs = df.select(
        named(label).alias("actual"), named(prediction).alias("predicted")
    ).dropna()
    return pairs.groupBy("actual", "predicted").agg(count("*").alias("n_rows"))


def _class_scores(
    n_correct: Column, n_predicted: Column, n_actual: Column
) -> list[Column]:
    return [
        ratio_or_zero(n_correct, n_predicted).alias("precision_score"),
        ratio_or_zero(n_correct, n_actual).alias("recall_score"),
        ratio_or_zero(2 * n_correct, n_predicted + n_actual).alias("f1"),
    ]
