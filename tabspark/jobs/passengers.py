"""Summary statistics, sampling and feature engineering for the passenger dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabspark.functions.numbers import cut_bins
from tabspark.ml.encoding import Imputer, sparse_design, vocabulary_table
from tabspark.operators.cleaning import coerce_types, fill_missing
from tabspark.operators.columns import union_results
from tabspark.operators.ordering import head
from tabspark.operators.sampling import sample_rows, with_test_flag
from tabspark.operators.summaries import column_stats, group_stats
from tabspark.plans.workspace import materialize
from tabspark.sources.csv_files import read_csv
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table

ID = "passenger_id"
LABEL = "survived"
TEST_FRACTION = 0.2
NUMERIC = ["age", "fare", "family_size"]
CATEGORICAL = ["sex", "travel_class", "embarked", "age_group"]

# Age bin labels and edges in years; each bin includes its upper edge.
AGE_GROUPS = ["child", "teen", "adult", "mid", "senior"]
AGE_EDGES = [0, 12, 20, 40, 60, 120]


def with_family_and_age_group(passengers: DataFrame) -> DataFrame:
    """Add ``age_group`` and ``family_size`` (the passenger plus relatives, with missing counts filled with 0)."""
    return fill_missing(passengers, {"sibsp": 0, "parch": 0}).withColumns(
        {
            "family_size": expr("1L + sibsp + parch"),
            "age_group": cut_bins(col("age"), AGE_EDGES, AGE_GROUPS),
        }
    )


def labeled_with_test_flag(passengers: DataFrame) -> DataFrame:
    """Keep passengers with a 0/1 label and add derived features and a stratified ``is_test`` flag."""
    labeled_df = passengers.filter(col(LABEL).isin(0, 1))
    return with_family_and_age_group(
        with_test_flag(labeled_df, ID, TEST_FRACTION, stratify=LABEL)
    )


def passenger_summary(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    *,
    splittable: bool = False,
) -> DataFrame:
    """Summarize a passenger CSV: mean, min and max age, survivors by sex and survival rate by class."""
    raw_df = read_csv(spark, csv_path, infer_types=True, splittable=splittable)
    with OutputWriter(spark, "passenger_summary", output_dir) as writer:
        writer.report(columns=dict(raw_df.dtypes), first_rows=head(raw_df, ID))
    column_types = {"age": "double", LABEL: "int", "pclass": "int", "sex": "string"}
    passengers = materialize(coerce_types(raw_df, column_types).select(*column_types))
    age_stats = column_stats(passengers, ["age"]).selectExpr(
        "stack(3, 'mean_age', 'all', mean_value, 'min_age', 'all', min_value, 'max_age', 'all', max_value)"
    )
    group_metrics = {
        "survivors_by_sex": group_stats(passengers, "sex", LABEL).selectExpr(
            "sex AS item", "double(total) AS amount"
        ),
        "survival_rate_by_class": group_stats(passengers, "pclass", LABEL).selectExpr(
            "string(pclass) AS item", "mean AS amount"
        ),
    }
    return union_results(group_metrics, "metric").union(age_stats)


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's family size, ``is_alone`` flag and age group."""
    return with_family_and_age_group(read_table(spark, data_dir, "passengers")).select(
        ID,
        "family_size",
        expr("int(family_size = 1) AS is_alone"),
        "age_group",
        cut_bins(col("age"), AGE_EDGES, range(len(AGE_GROUPS))).alias("age_group_no"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically flag 20% of labelled passengers as test rows, stratified by label."""
    labeled_df = (
        read_table(spark, data_dir, "passengers")
        .select(ID, LABEL)
        .filter(col(LABEL).isNotNull())
    )
    return with_test_flag(labeled_df, ID, TEST_FRACTION, stratify=LABEL)


def seeded_sample(
    spark: SparkSession, data_dir: str, *, n_rows: int = 500
) -> DataFrame:
    """Deterministically sample ``n_rows`` passengers without replacement."""
    sample_df = sample_rows(read_table(spark, data_dir, "passengers"), ID, n_rows)
    return sample_df.select(ID, "draw_no", LABEL, "sex", "travel_class")


def passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values for labelled passengers using training set medians and modes."""
    numeric_cols = ["age", "fare"]
    categorical_cols = ["sex", "travel_class", "embarked"]
    passengers = labeled_with_test_flag(read_table(spark, data_dir, "passengers"))
    imputer_model = Imputer(numeric_cols, categorical_cols).fit(
        passengers.filter("NOT is_test")
    )
    return imputer_model.transform(passengers).select(
        ID, "is_test", *numeric_cols, *categorical_cols
    )


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each index of the survival model's feature vector to a name, using the training set categories."""
    train_df = labeled_with_test_flag(read_table(spark, data_dir, "passengers")).filter(
        "NOT is_test"
    )
    return vocabulary_table(train_df, NUMERIC, CATEGORICAL)


def passenger_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed, scaled and one-hot encoded sparse design matrix, fitting on training rows only."""
    passengers = labeled_with_test_flag(read_table(spark, data_dir, "passengers"))
    return sparse_design(
        passengers, passengers.filter("NOT is_test"), ID, NUMERIC, CATEGORICAL
    )
