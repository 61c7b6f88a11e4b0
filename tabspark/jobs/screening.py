"""Ingestion and classification of diabetes screening records from headerless CSV lines."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tabspark.ml.logistic import LogisticRegression
from tabspark.ml.scaling import StandardScaler
from tabspark.ml.tuning import draw_settings, parameter_grid, search_scores
from tabspark.operators.cleaning import coerce_types
from tabspark.operators.metrics import binary_metrics, confusion_counts, log_loss
from tabspark.operators.sampling import train_test_split, with_folds
from tabspark.operators.summaries import describe
from tabspark.plans.bounded import collect_scalars, create_local_df
from tabspark.plans.workspace import materialize, repartition_if_small
from tabspark.sources.csv_files import read_headerless_csv
from tabspark.sources.csv_text import parse_labeled_lines
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table

ID = "line_id"
# CSV fields in order: eight features followed by the diagnosis label.
FEATURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
]
LABEL = "outcome"
TEST_FRACTION = 0.2
N_FOLDS = 3
PENALTIES = [10.0**exponent for exponent in range(-3, 5)]


def screening_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate each line, writing valid rows to a typed table and the rest to ``rejected_lines``."""
    lines = _load_parsed_lines(spark, data_dir)
    with OutputWriter(spark, "screening_ingest", output_dir) as writer:
        writer.table("screenings", _filter_valid_rows(lines))
        writer.table(
            "rejected_lines",
            lines.filter("status != 'ok'").select(ID, "raw_line", "status"),
        )
    return lines.select(ID, "status", *FEATURES, LABEL)


def diabetes_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression for diabetes on the valid rows and evaluate it on a 20% holdout set."""
    lines = _load_parsed_lines(spark, data_dir)
    train_df, test_df = train_test_split(_filter_valid_rows(lines), ID, TEST_FRACTION)
    model = _build_estimator().fit(train_df)
    scored_df = materialize(
        model.transform(test_df).select(ID, LABEL, "probability", "prediction")
    )
    n_valid, n_invalid = lines.selectExpr(
        "count_if(status = 'ok')", "count_if(status != 'ok')"
    ).first()
    n_train = model.stages[-1].n_train
    with OutputWriter(spark, "diabetes_classification", output_dir) as writer:
        writer.report(n_invalid=n_invalid, n_train=n_train, n_test=n_valid - n_train)
        writer.report(**collect_scalars(binary_metrics(scored_df, LABEL)))
        writer.csv("confusion_matrix", confusion_counts(scored_df, LABEL))
    return scored_df


def diabetes_random_search(
    spark: SparkSession, data_dir: str, *, n_draws: int = 4
) -> DataFrame:
    """Tune the L2 penalty by random search on cross-validated log loss, then refit and test the best model."""
    train_df, test_df = train_test_split(
        _filter_valid_rows(_load_parsed_lines(spark, data_dir)), ID, TEST_FRACTION
    )
    folds_df = materialize(with_folds(train_df, ID, N_FOLDS, stratify=LABEL))
    grid = parameter_grid(l2=PENALTIES)
    candidates = [grid[index] for index in draw_settings(grid, n_draws)]
    cv_losses = search_scores(
        _build_estimator, candidates, folds_df, N_FOLDS, log_loss(LABEL)
    )
    best_params = candidates[cv_losses.index(min(cv_losses))]
    test_loss = (
        _build_estimator(**best_params)
        .fit(train_df)
        .transform(test_df)
        .agg(log_loss(LABEL))
        .first()[0]
    )
    rows = [
        (
            params["l2"],
            loss,
            params is best_params,
            test_loss if params is best_params else None,
        )
        for params, loss in zip(candidates, cv_losses)
    ]
    return create_local_df(
        spark,
        rows,
        "l2 double, cv_log_loss double, is_best boolean, test_log_loss double",
    )


def screening_csv_describe(spark: SparkSession, csv_path: str) -> DataFrame:
    """Compute summary statistics for each column of raw headerless screening files, ignoring non-numeric values."""
    columns = [*FEATURES, LABEL]
    numeric_df = coerce_types(
        read_headerless_csv(spark, csv_path, columns), dict.fromkeys(columns, "double")
    )
    return describe(materialize(numeric_df), columns)


def _build_estimator(l2: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[StandardScaler(FEATURES), LogisticRegression(ID, LABEL, l2)]
    )


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = repartition_if_small(read_table(spark, data_dir, "screening_lines"), ID)
    return materialize(parse_labeled_lines(lines, "raw_line", FEATURES, LABEL))


def _filter_valid_rows(lines: DataFrame) -> DataFrame:
    return lines.filter("status = 'ok'").select(ID, *FEATURES, LABEL)
