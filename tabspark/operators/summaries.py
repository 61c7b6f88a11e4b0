"""Descriptive statistics. Missing values are ignored, and null keys are excluded from grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    stddev_samp,
    when,
)

from tabspark.functions.sql_text import named, quoted
from tabspark.functions.text import empty_to_null, holds_list
from tabspark.operators.cleaning import missing_to_null
from tabspark.operators.columns import reindex_by_names, unpivot_columns
from tabspark.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    finite_values,
    quantile,
    with_value_ranks,
)
from tabspark.plans.workspace import materialize


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values."""
    stats = (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_by_names(stats, columns).fillna({"n_values": 0})


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_stats`` with exact quartiles added."""
    joined = column_stats(df, columns).join(
        column_quantiles(df, columns), "column_name", "left"
    )
    return joined.select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def group_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute ``n_values``, ``total`` (0 if there are no values) and ``mean`` for each non-null key."""
    stats = (
        df.select(named(key), missing_to_null(df, value_col).alias("_value"))
        .groupBy(named(key))
        .agg(
            count(named(key)).alias("_n_keyed"),
            expr("count(_value) AS n_values"),
            expr("coalesce(sum(_value), 0) AS total"),
            expr("avg(_value) AS mean"),
        )
    )
    # Filtering on the key itself would trigger predicate pushdown and evaluate a derived key twice.
    return stats.filter("_n_keyed > 0").drop("_n_keyed")


def period_trend(df: DataFrame, period_col: str, value_col: str) -> DataFrame:
    """Return the count and mean of ``value_col`` for each period that has values, sorted by period."""
    return (
        group_stats(df, period_col, value_col)
        .filter("n_values > 0")
        .drop("total")
        .orderBy(named(period_col))
    )


def group_distribution(
    df: DataFrame, key: str, value_col: str, id_col: str
) -> DataFrame:
    """Compute each key's row and value counts, mean, exact quartiles and lowest id with the maximum value.

    Rows are pre-aggregated by key and value before any shuffle, so the cost of a skewed key is bounded
    by its number of distinct values. Those values are ranked with a prefix scan.
    """
    counts = df.groupBy(named(key), missing_to_null(df, value_col).alias("value")).agg(
        count("*").alias("n_rows"), F.min(named(id_col)).alias("first_id")
    )
    ranked = with_value_ranks(materialize(counts), "value", [key])
    return ranked.groupBy(named(key)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("rank_total").alias("n_values"),
        expr("try_divide(sum(value * n_rows), max(rank_total)) AS mean"),
        *[quantile("value", p).alias(name) for name, p in QUARTILES.items()],
        max_by("first_id", "value").alias("best_id"),
    )


def value_counts(df: DataFrame, key: str, copies: str | None = None) -> DataFrame:
    """Count the rows for each non-null value as ``n_rows``, optionally weighted by the ``copies`` column."""
    n_rows = F.sum(when(named(key).isNotNull(), named(copies) if copies else lit(1)))
    return df.groupBy(named(key)).agg(n_rows.alias("n_rows")).filter("n_rows > 0")


def top_categories(
    df: DataFrame, key: str, k: int, copies: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values with their counts, breaking ties by ascending value."""
    return value_counts(df, key, copies).orderBy(desc("n_rows"), named(key)).limit(k)


def keep_top_categories(
    df: DataFrame, key: str, k: int, copies: str | None = None
) -> DataFrame:
    """Filter to rows whose value is among the ``k`` most frequent. Only those ``k`` values are broadcast."""
    return df.join(
        broadcast(top_categories(df, key, k, copies).select(named(key))),
        key,
        "left_semi",
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each text column: missing count, exact distinct count, mode and whether it contains lists."""
    values = unpivot_columns(df, columns).withColumn(
        "value", empty_to_null(col("value"))
    )
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n"))
    profile = counts.groupBy("column_name").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n) FILTER (WHERE value IS NULL) AS n_missing"),
        expr("count(value) AS n_distinct"),
        expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
        bool_or(holds_list(col("value"))).alias("is_multivalued"),
    )
    return reindex_by_names(profile, columns).selectExpr(
        "column_name",
        *[
            f"coalesce({name}, 0L) AS {quoted(name)}"
            for name in ("n_rows", "n_missing", "n_distinct")
        ],
        "top.value AS top_value",
        "coalesce(-top.rarity, 0L) AS top_count",
        "coalesce(is_multivalued, false) AS is_multivalued",
    )
