"""Helpers for resolving, selecting and combining columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from tabspark.functions.sql_text import named, quoted
from tabspark.plans.bounded import create_local_df


def resolve_column_aliases(
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    *,
    exact_first: bool = True,
) -> dict[str, str]:
    """Map each role to the column that matches its earliest alias, omitting unmatched roles.

    With ``exact_first``, exact matches take precedence over case-insensitive ones, and ties go to the
    rightmost column. Otherwise matching is case-insensitive and ties go to the leftmost column.
    """
    resolved = {}
    for role, names in aliases.items():
        matches = [
            (
                (alias != column, rank, -position) if exact_first else (rank, position),
                column,
            )
            for rank, alias in enumerate(names)
            for position, column in enumerate(columns)
            if alias.encode().lower() == column.encode().lower()
        ]
        if matches:
            resolved[role] = min(matches)[1]
    return resolved


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot the given columns to long format, so a single query plan can process them all."""
    return df.unpivot(
        [quoted(column) for column in keep],
        [quoted(column) for column in columns],
        name,
        value,
    )


def reindex_by_names(
    results: DataFrame, names: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Ensure each of ``names`` has a row, filled with nulls if it is missing from ``results``."""
    index_df = create_local_df(
        results.sparkSession, [[key] for key in names], f"{quoted(name)} string"
    )
    agg_exprs = [
        expr(f"max({quoted(column)}) AS {quoted(column)}")
        for column in results.columns
        if column != name
    ]
    return (
        results.unionByName(index_df, allowMissingColumns=True)
        .groupBy(named(name))
        .agg(*agg_exprs)
    )


def join_results(df: DataFrame, results: DataFrame, id_col: str) -> DataFrame:
    """Left join per-row results onto ``df``. The join key ``id_col`` must be unique on both sides."""
    return df.join(results, id_col, "left")


def union_results(results: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the results, storing each one's name in a leading ``tag_col``. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in results.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
