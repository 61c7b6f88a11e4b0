"""Read and validate Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tabspark.functions.numbers import all_finite
from tabspark.functions.sql_text import named, quoted


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"The input lacks the column(s) {', '.join(missing_cols)}")


def prepare_labeled_table(
    df: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    classes: Sequence[int] | None = None,
) -> DataFrame:
    """Select the ID, feature and label columns and filter to valid training rows.

    A row is valid if its features and label are finite and, when ``classes`` is given, its
    label is one of those classes.
    """
    numeric_cols = [*feature_cols, label_col]
    require_columns(df, [id_col, *numeric_cols])
    non_numeric_cols = [
        name
        for name in numeric_cols
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric_cols:
        raise TypeError(f"The column(s) {', '.join(non_numeric_cols)} must be numeric")
    valid_df = df.selectExpr(*map(quoted, [id_col, *numeric_cols])).filter(
        all_finite(numeric_cols)
    )
    return (
        valid_df
        if classes is None
        else valid_df.filter(named(label_col).isin(*classes))
    )
