"""Missing value handling, type coercion and detection of numbers stored as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tabspark.functions.numbers import (
    finite_or_null,
    looks_numeric,
    parse_number,
    whole_int,
)
from tabspark.functions.sql_text import named
from tabspark.functions.text import empty_to_null, tokens
from tabspark.operators.columns import unpivot_columns
from tabspark.plans.bounded import collect_bounded, create_local_df

# A string column is inferred as numeric if over 70% of its first 200 values look like numbers.
INFERENCE_SAMPLE_VALUES = 200
NUMERIC_FRACTION_THRESHOLD = 0.7
# Sampling this many rows yields enough values for any column that is at least 10% populated.
INFERENCE_SAMPLE_ROWS = 10 * INFERENCE_SAMPLE_VALUES


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with missing values (empty strings, NaN, infinities) replaced by null."""
    dtype = df.schema[name].dataType.typeName()
    if dtype == "string":
        return empty_to_null(named(name))
    return finite_or_null(named(name)) if dtype in ("double", "float") else named(name)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    for name in columns:
        is_string = df.schema[name].dataType.typeName() == "string"
        df = df.filter(
            named(name) != "" if is_string else missing_to_null(df, name).isNotNull()
        )
    return df


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace missing values in each given column with its fill value."""
    return df.withColumns(
        {
            name: coalesce(missing_to_null(df, name), lit(fill))
            for name, fill in fills.items()
        }
    )


def coerce_types(
    df: DataFrame, types: Mapping[str, str], *, drop_commas: bool = False
) -> DataFrame:
    """Cast columns to 'double', 'int' or 'string'. Values that cannot be converted become null."""

    def coerce_column(name: str, dtype: str) -> Column:
        if dtype == "string":
            return named(name).cast("string")
        if dtype not in ("double", "int"):
            raise ValueError(f"Cannot coerce {name!r} to {dtype!r}")
        if df.schema[name].dataType.typeName() == "string":
            number = parse_number(named(name), drop_commas=drop_commas)
        else:
            number = finite_or_null(named(name).cast("double"))
        return whole_int(number) if dtype == "int" else number

    return df.withColumns(
        {name: coerce_column(name, dtype) for name, dtype in types.items()}
    )


def explode_list(df: DataFrame, column: str) -> DataFrame:
    """Explode a delimited list into one row per trimmed item, keeping other columns. Null lists yield no rows."""
    return df.withColumn(column, explode(tokens(empty_to_null(named(column)))))


def estimate_numeric_fractions(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the fraction of each string column's first values by id that look numeric, or None if it is empty.

    All columns are sampled in one scan. A column is rescanned on its own only if it is too sparse in that sample.
    """
    if not columns:
        return {}
    fractions = {}
    for name, flags in zip(
        columns, _sample_numeric_flags(df, id_col, columns, INFERENCE_SAMPLE_ROWS)
    ):
        if (
            len(flags) == INFERENCE_SAMPLE_ROWS
            and len(flags.drop_null()) < INFERENCE_SAMPLE_VALUES
        ):
            (flags,) = _sample_numeric_flags(
                df.filter(named(name) != ""), id_col, [name], INFERENCE_SAMPLE_VALUES
            )
        fractions[name] = pc.mean(flags.drop_null()[:INFERENCE_SAMPLE_VALUES]).as_py()
    return fractions


def convert_numeric_text(df: DataFrame, id_col: str) -> tuple[DataFrame, list[str]]:
    """Cast mostly numeric string columns to double. Return the DataFrame and the converted column names."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != id_col
    ]
    numeric_cols = _select_mostly_numeric(
        estimate_numeric_fractions(df, id_col, string_cols)
    )
    return (
        coerce_types(df, dict.fromkeys(numeric_cols, "double"), drop_commas=True),
        numeric_cols,
    )


def numeric_text_report(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Report whether each string column would be converted, and how many values would parse or become null."""
    fractions = estimate_numeric_fractions(df, id_col, columns)
    numeric_cols = _select_mostly_numeric(fractions)
    stats = {}
    if numeric_cols:
        values = unpivot_columns(df, numeric_cols).filter("value != ''")
        parsed_df = values.select(
            "column_name", parse_number(col("value"), drop_commas=True).alias("number")
        )
        stats_df = parsed_df.groupBy("column_name").agg(
            count("number").alias("kept"),
            count_if(isnull("number")).alias("lost"),
            avg("number").alias("mean"),
        )
        for row in collect_bounded(stats_df, len(numeric_cols), "columns").to_pylist():
            stats[row["column_name"]] = (row["kept"], row["lost"], row["mean"])
    return create_local_df(
        df.sparkSession,
        [
            (name, fraction, name in numeric_cols, *stats.get(name, (None,) * 3))
            for name, fraction in fractions.items()
        ],
        "column_name string, numeric_share double, is_numeric boolean, "
        "n_converted bigint, n_lost bigint, mean_value double",
    )


def _sample_numeric_flags(
    df: DataFrame, id_col: str, columns: Sequence[str], n_rows: int
) -> list[pa.ChunkedArray]:
    """Flag each column's numeric-looking values in the first ``n_rows`` rows by id. Missing values give null."""
    flags = [
        when(named(name) != "", looks_numeric(named(name))).alias(f"c{i}")
        for i, name in enumerate(columns)
    ]
    sample_df = (
        df.orderBy(named(id_col))
        .limit(n_rows)
        .select(named(id_col).alias("id"), *flags)
    )
    return (
        collect_bounded(sample_df, n_rows, "first rows")
        .sort_by("id", null_placement="at_start")
        .columns[1:]
    )


def _select_mostly_numeric(fractions: Mapping[str, float | None]) -> list[str]:
    return [
        name
        for name, frac in fractions.items()
        if frac is not None and frac > NUMERIC_FRACTION_THRESHOLD
    ]
