"""Feature vectors: ``array<double>`` columns with feature names stored in the column metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from tabspark.functions.sql_text import double_sql, quoted

FEATURES = "features"
NAMES_KEY = "feature_names"
CATEGORIES_KEY = "categories"


def columns_to_vector(input_cols: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in input_cols)})")


def with_vector(
    df: DataFrame, vector: Column, names: Sequence[str], output_col: str = FEATURES
) -> DataFrame:
    """Add or replace a vector column, storing ``names`` as its feature names."""
    other_cols = [quoted(name) for name in df.columns if name != output_col]
    return df.select(
        *other_cols, vector.alias(output_col, metadata={NAMES_KEY: list(names)})
    )


def assemble_vector(
    df: DataFrame, input_cols: Sequence[str], output_col: str = FEATURES
) -> DataFrame:
    """Assemble the input columns into a vector column without scaling them."""
    return with_vector(df, columns_to_vector(input_cols), input_cols, output_col)


def feature_names(df: DataFrame, vector_col: str = FEATURES) -> list[str]:
    """Return the feature names from a vector column's metadata."""
    metadata = df.schema[vector_col].metadata
    if NAMES_KEY not in metadata:
        raise ValueError(
            f"Column {vector_col!r} has no feature names; build it with assemble() or a scaler"
        )
    return list(metadata[NAMES_KEY])


def with_coded_categories(
    df: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Record in metadata that the trailing elements of ``features`` are indices into these category lists, or -1."""
    return df.withMetadata(
        FEATURES,
        df.schema[FEATURES].metadata | {CATEGORIES_KEY: json.dumps(categories)},
    )


def coded_categories(df: DataFrame) -> dict[str, list[str]]:
    """Return the category labels for each index-encoded element of ``features``."""
    return json.loads(df.schema[FEATURES].metadata.get(CATEGORIES_KEY, "{}"))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, passed to Spark in a single call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def element_columns(names: Sequence[str], vector_col: str = FEATURES) -> list[Column]:
    """Extract the leading elements of a vector column as separate columns aliased to ``names``."""
    return [
        expr(f"{quoted(vector_col)}[{index}] AS {quoted(name)}")
        for index, name in enumerate(names)
    ]


def dot_sql(weights: Sequence[float], vector_col: str = FEATURES) -> str:
    """Build the SQL expression for the dot product of ``weights`` and a vector column."""
    return " + ".join(
        f"{double_sql(weight)} * {quoted(vector_col)}[{index}]"
        for index, weight in enumerate(weights)
    )


def explode_vector(
    df: DataFrame, keep_cols: Sequence[str], vector_col: str = FEATURES
) -> DataFrame:
    """Explode a vector into one row per element: ``keep_cols``, then ``position``, ``feature`` and ``amount``."""
    quoted_cols = [quoted(name) for name in keep_cols]
    exploded_df = df.selectExpr(
        *quoted_cols, f"posexplode_outer({quoted(vector_col)}) AS (position, amount)"
    )
    feature_name = string_array_literal(feature_names(df, vector_col))[col("position")]
    return exploded_df.select(
        *quoted_cols, "position", feature_name.alias("feature"), "amount"
    )
