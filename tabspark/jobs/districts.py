"""Exploratory analysis and house value regression for housing districts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean, pstdev

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabspark.functions.numbers import all_finite
from tabspark.functions.vectors import assemble_vector, element_columns, explode_vector
from tabspark.jobs.datasets import DISTRICTS
from tabspark.ml.linear import LinearRegression, compute_fold_rmse, compute_fold_moments
from tabspark.ml.scaling import FeatureAssembler, PolynomialFeatures, StandardScaler
from tabspark.ml.stage import fit_pipeline
from tabspark.operators.charts import (
    density_curve,
    histogram,
    scatter_grid,
    get_shared_limits,
)
from tabspark.operators.columns import numeric_columns, union_results
from tabspark.operators.correlation import correlation_matrix
from tabspark.operators.metrics import regression_metrics, with_residuals
from tabspark.operators.sampling import (
    build_holdout_condition,
    with_folds,
    with_test_flag,
)
from tabspark.operators.summaries import describe
from tabspark.plans.bounded import collect_scalars, create_local_df, with_scalars
from tabspark.plans.workspace import run_concurrently, materialize
from tabspark.sources.models import load_model
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import require_columns

ID = DISTRICTS.id_col
FEATURES = DISTRICTS.features
TARGET = DISTRICTS.label
NUMERIC_COLUMNS = [*FEATURES, TARGET]
FIVE_FEATURES = ["med_inc", "house_age", "ave_rooms", "population", "ave_occup"]
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
N_FOLDS = 5
N_BINS = 40


def district_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the features and target."""
    return describe(DISTRICTS.read(spark, data_dir), NUMERIC_COLUMNS)


def district_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns, using the rows where both values are finite."""
    districts = DISTRICTS.read(spark, data_dir).drop(ID)
    return correlation_matrix(districts, numeric_columns(districts))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically flag exactly 20% of districts as test rows."""
    return with_test_flag(
        DISTRICTS.read(spark, data_dir).select(ID), ID, DISTRICTS.test_share
    )


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all complete rows using the training set's means and standard deviations."""
    districts = with_test_flag(
        DISTRICTS.labeled(spark, data_dir), ID, DISTRICTS.test_share
    )
    scaled_df = DISTRICTS.scaling(districts.filter("NOT is_test")).transform(districts)
    return scaled_df.select(ID, "is_test", *element_columns(FEATURES))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each district's features into all named polynomial terms of degree 1 and 2."""
    terms = PolynomialFeatures(degree=2).transform(
        assemble_vector(DISTRICTS.measured(spark, data_dir), FEATURES)
    )
    return explode_vector(terms, [ID]).toDF(ID, "term_no", "term", "amount")


def income_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set house values from median income alone, and report MSE and R-squared."""
    train, test = DISTRICTS.split(spark, data_dir)
    predictions = _materialize_predictions(_fit_income_model(train), test, "med_inc")
    with OutputWriter(spark, "income_regression", output_dir) as writer:
        writer.report(
            **collect_scalars(regression_metrics(predictions).select("mse", "r2"))
        )
    return predictions


def house_value_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-term coefficients and test metrics for the one-feature and five-feature linear models."""
    train, test = DISTRICTS.split(spark, data_dir)
    income_model, five_feature_model = run_concurrently(
        spark,
        [
            partial(_fit_income_model, train),
            partial(_fit_scaled_model, train, FIVE_FEATURES),
        ],
    )
    rows, predictions = [], {}
    for name, model in {"single": income_model, "multi": five_feature_model}.items():
        predictions[name] = _materialize_predictions(model, test)
        metrics = regression_metrics(predictions[name]).select("mse", "r2").first()
        rows += [(name, *term, *metrics) for term in model.stages[-1].terms()]

    axis_low, axis_high = get_shared_limits(
        predictions["multi"], ["actual", "predicted"]
    )
    with OutputWriter(spark, "house_value_model_comparison", output_dir) as writer:
        writer.csv(
            "actual_vs_predicted",
            with_scalars(predictions["multi"], axis_low=axis_low, axis_high=axis_high),
        )
    return create_local_df(
        spark,
        rows,
        "model string, term string, coefficient double, mse double, r2 double",
    )


def house_value_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the districts, compare linear, ridge and degree-2 polynomial models, and save the linear model."""
    train, test = DISTRICTS.split(spark, data_dir)
    districts = DISTRICTS.labeled(spark, data_dir)
    scaler = DISTRICTS.scaling(train)
    n_train, summary, correlations, fold_moments, linear, ridge, polynomial = (
        run_concurrently(
            spark,
            [
                train.count,
                lambda: describe(districts, NUMERIC_COLUMNS),
                lambda: correlation_matrix(districts, NUMERIC_COLUMNS),
                lambda: compute_fold_moments(_folded(districts), TARGET),
                lambda: fit_pipeline(train, scaler, LinearRegression(TARGET)),
                lambda: fit_pipeline(
                    train, scaler, LinearRegression(TARGET, alpha=1.0)
                ),
                lambda: fit_pipeline(
                    train,
                    scaler,
                    PolynomialFeatures(degree=2),
                    LinearRegression(TARGET),
                ),
            ],
        )
    )
    models = {"linear": linear, "ridge": ridge, "polynomial": polynomial}
    predictions = {
        name: _materialize_predictions(model, test) for name, model in models.items()
    }
    residuals = with_residuals(predictions["linear"])
    fold_rmse = compute_fold_rmse(fold_moments)
    with OutputWriter(spark, "house_value_study", output_dir) as writer:
        writer.report(fold_rmse=fold_rmse, mean_fold_rmse=fmean(fold_rmse.values()))
        writer.text("summary_statistics", summary.orderBy("column_name"))
        writer.csv("correlations", correlations)
        writer.csv("actual_vs_predicted", predictions["linear"])
        writer.csv("residual_histogram", histogram(residuals, "residual", N_BINS))
        writer.csv(
            "residual_density", density_curve(residuals, "residual", n_bins=N_BINS)
        )
        writer.model("model", linear)

    metrics = regression_metrics(union_results(predictions, "model"), by=["model"])
    return metrics.selectExpr(
        "model", f"{n_train}L AS n_train", "n_rows AS n_test", "rmse", "mae", "r2"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of the linear model's test residuals."""
    return histogram(_compute_test_residuals(spark, data_dir), "residual", N_BINS)


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of the linear model's test residuals."""
    return density_curve(
        _compute_test_residuals(spark, data_dir), "residual", n_bins=N_BINS
    )


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted test values for the five-feature model."""
    train, test = DISTRICTS.split(spark, data_dir)
    return scatter_grid(
        _materialize_predictions(_fit_scaled_model(train, FIVE_FEATURES), test),
        "actual",
        "predicted",
        N_BINS,
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score all districts, including unlabeled ones, with a saved model.

    If ``model_path`` is omitted, first fit the linear model and save it to the job's output directory.
    """
    districts = DISTRICTS.read(spark, data_dir)
    require_columns(districts, NUMERIC_COLUMNS)
    is_complete = all_finite(NUMERIC_COLUMNS)
    in_training = is_complete & ~build_holdout_condition(
        districts.filter(is_complete), ID, DISTRICTS.test_share
    )
    if model_path is None:
        with OutputWriter(spark, "saved_model_scoring", output_dir) as writer:
            writer.model(
                "model", _fit_scaled_model(districts.filter(in_training), FEATURES)
            )
        model_path = writer.path("model")
    return (
        load_model(spark, model_path)
        .transform(districts)
        .select(ID, "predicted", in_training.alias("in_training"))
    )


def regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's RMSE on each of five unshuffled folds, with the mean and standard deviation."""
    fold_moments = compute_fold_moments(
        _folded(DISTRICTS.labeled(spark, data_dir)), TARGET
    )
    fold_rmse = compute_fold_rmse(fold_moments)
    rows = [(fold, fold_moments[fold].n_rows, rmse) for fold, rmse in fold_rmse.items()]
    fold_metrics = create_local_df(spark, rows, "fold int, n_rows bigint, rmse double")
    return with_scalars(
        fold_metrics,
        mean_rmse=fmean(fold_rmse.values()),
        std_rmse=pstdev(fold_rmse.values()),
    )


def ridge_grid_search(
    spark: SparkSession, data_dir: str, *, penalties: Sequence[float] = RIDGE_PENALTIES
) -> DataFrame:
    """Cross-validate each ridge penalty on the training set, then refit the best and evaluate it on the test set."""
    train, test = DISTRICTS.split(spark, data_dir)
    fold_moments = compute_fold_moments(_folded(train), TARGET)
    cv_scores = [
        (fmean(compute_fold_rmse(fold_moments, alpha).values()), float(alpha))
        for alpha in penalties
    ]
    best_idx = cv_scores.index(min(cv_scores))
    test_rmse = regression_metrics(
        _materialize_predictions(
            _fit_scaled_model(train, FEATURES, penalties[best_idx]), test
        )
    ).first()["rmse"]
    rows = [
        (i, alpha, rmse, i == best_idx, test_rmse if i == best_idx else None)
        for i, (rmse, alpha) in enumerate(cv_scores)
    ]
    return create_local_df(
        spark,
        rows,
        "candidate int, alpha double, cv_rmse double, is_best boolean, test_rmse double",
    )


def _fit_income_model(train: DataFrame) -> PipelineModel:
    return fit_pipeline(train, FeatureAssembler(["med_inc"]), LinearRegression(TARGET))


def _fit_scaled_model(
    train: DataFrame, features: list[str], alpha: float = 0.0
) -> PipelineModel:
    return fit_pipeline(
        train, StandardScaler(features), LinearRegression(TARGET, alpha)
    )


def _materialize_predictions(
    model: PipelineModel, rows: DataFrame, *keep: str
) -> DataFrame:
    """Materialize the ``actual`` and ``predicted`` values so that downstream steps do not rescan the table."""
    return materialize(
        model.transform(rows).selectExpr(ID, *keep, f"{TARGET} AS actual", "predicted")
    )


def _compute_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = DISTRICTS.split(spark, data_dir)
    return with_residuals(
        _materialize_predictions(_fit_scaled_model(train, FEATURES), test)
    )


def _folded(rows: DataFrame) -> DataFrame:
    return assemble_vector(with_folds(rows, ID, N_FOLDS), FEATURES)
