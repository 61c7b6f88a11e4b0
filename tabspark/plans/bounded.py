"""Helpers for safely moving small, model-sized data between the driver and the cluster."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabspark.functions.sql_text import double_sql, quoted


class TooLargeError(ValueError):
    """Raised when data that must stay small exceeds its size limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising rather than truncating if it exceeds ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"More than {max_rows:,} {description}")
    return table


def collect_mapping(
    pairs: DataFrame, max_rows: int, description: str
) -> dict[Any, Any]:
    """Collect a two-column DataFrame as a dictionary, with the same row limit as ``collect_bounded``."""
    keys, values = collect_bounded(pairs, max_rows, description).columns
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def nan_to_none(value: float) -> float | None:
    """Convert NaN to ``None`` so that Spark treats it as null."""
    return None if math.isnan(value) else float(value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def collect_scalars(aggregate: DataFrame) -> dict[str, Any]:
    """Collect the single row of a global aggregate as a dictionary keyed by column name."""
    return aggregate.first().asDict()


def create_scalars_df(
    spark: SparkSession, scalars: Mapping[str, float | None]
) -> DataFrame:
    """Create a single-row DataFrame from scalars, with integers as bigint and everything else as double."""
    fields = [
        f"{quoted(name)} {'bigint' if isinstance(value, int) else 'double'}"
        for name, value in scalars.items()
    ]
    return create_local_df(spark, [list(scalars.values())], ", ".join(fields))


def with_scalars(df: DataFrame, **scalars: float | None) -> DataFrame:
    """Add each scalar as a constant double column."""
    return df.withColumns(
        {name: expr(double_sql(value)) for name, value in scalars.items()}
    )
