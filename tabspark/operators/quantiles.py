"""Exact and approximate quantiles.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module counts
values first and ranks them with a prefix scan, so groups of any size are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from tabspark.functions.numbers import is_finite
from tabspark.functions.sql_text import (
    double_sql,
    finite_or_null_sql,
    finite_sql,
    named,
    quoted,
)
from tabspark.operators.columns import reindex_by_names, unpivot_columns
from tabspark.plans.bounded import collect_bounded
from tabspark.plans.prefix_scan import with_running_sums
from tabspark.plans.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# A sketch of this accuracy has a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000
# Search for each exact quantile within this relative rank margin on either side of its estimate.
BRACKET_MARGIN = 10 / SKETCH_ACCURACY


def with_value_ranks(counts: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add the cumulative ranks ``quantile`` needs to distinct values and their ``n_rows``. Nulls are not ranked."""
    weight = when(named(value_col).isNotNull(), col("n_rows"))
    return with_running_sums(counts, [named(value_col)], {"rank": weight}, by)


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate over ``with_value_ranks`` that interpolates at zero-based position p(n - 1)."""
    position = f"({double_sql(probability)} * (rank_total - 1))"
    lower = f"min(if(rank > floor({position}), {quoted(value_col)}, NULL))"
    upper = f"min(if(rank > ceil({position}), {quoted(value_col)}, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def group_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles of the finite values, one row per group. Groups with no finite values are omitted."""
    keys = [named(name) for name in by]
    counts = (
        df.filter(is_finite(named(value_col)))
        .groupBy(*keys, named(value_col))
        .agg(count("*").alias("n_rows"))
    )
    ranked = with_value_ranks(materialize(counts), value_col, by)
    return ranked.groupBy(*keys).agg(
        *[quantile(value_col, p).alias(name) for name, p in probabilities.items()]
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles for each column that has finite values, one row per ``column_name``.

    A sketch first brackets every quantile. Values outside the brackets only need to be counted, so
    they are clamped to a bracket edge and collapsed by partial aggregation before the shuffle.
    """
    bracket_probs = [
        min(1.0, max(0.0, p + sign * BRACKET_MARGIN))
        for p in sorted(probabilities.values())
        for sign in (-1, 1)
    ]
    value_sql = {name: finite_or_null_sql(name) for name in columns}
    for sketch in collect_bounded(
        _build_sketches(df, columns, bracket_probs), len(columns), "columns"
    ).to_pylist():
        if sketch["n_values"] >= SKETCH_ACCURACY:
            value_sql[sketch["column_name"]] = _collapse_outside_brackets_sql(
                sketch["column_name"], sketch["estimates"]
            )
    values = df.selectExpr(
        *[f"{sql} AS {quoted(name)}" for name, sql in value_sql.items()]
    )
    return group_quantiles(
        unpivot_columns(values, columns), "value", ["column_name"], probabilities
    )


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles in one pass using a mergeable sketch.

    Returns the columns ``column_name``, ``quantile_no``, ``n_values`` and ``estimate``.
    """
    sketches = reindex_by_names(_build_sketches(df, columns, probabilities), columns)
    return sketches.selectExpr(
        "*", f"explode(sequence(1, {len(probabilities)})) AS quantile_no"
    ).selectExpr(
        "column_name",
        "quantile_no",
        "coalesce(n_values, 0L) AS n_values",
        "estimates[quantile_no - 1] AS estimate",
    )


def sketch_quantiles(value_col: str, probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression for an array of approximate quantiles, each a value from the column."""
    probabilities_sql = ", ".join(map(double_sql, probabilities))
    return expr(
        f"percentile_approx({quoted(value_col)}, array({probabilities_sql}), {SKETCH_ACCURACY})"
    )


def finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns to ``(column_name, value)`` rows, keeping only finite values."""
    doubles = df.selectExpr(
        *map(quoted, keep),
        *[f"double({quoted(name)}) AS {quoted(name)}" for name in columns],
    )
    return unpivot_columns(doubles, columns, keep).filter(finite_sql("value"))


def _build_sketches(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    estimates = sketch_quantiles("value", probabilities).alias("estimates")
    return (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_values"), estimates)
    )


def _collapse_outside_brackets_sql(name: str, edges: Sequence[float]) -> str:
    """Build a monotonic SQL expression that clamps values outside the (low, high) pairs of ``edges`` to an edge."""
    value = quoted(name)
    when_clauses = " ".join(
        f"WHEN {value} <= {double_sql(high)} THEN greatest(double({value}), {double_sql(low)})"
        for low, high in zip(edges[::2], edges[1::2])
    )
    return f"if({finite_sql(name)}, CASE {when_clauses} ELSE {double_sql(edges[-1])} END, NULL)"
