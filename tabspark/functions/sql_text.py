"""Helpers for building safe SQL fragments.

Expressions over dozens of columns are written as a single SQL string, because building them with the
Column API costs a JVM round trip for every operator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def double_sql(value: float | None) -> str:
    """Format a double as a Spark SQL literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def finite_sql(name: str) -> str:
    """Return a SQL predicate that is true for finite values. NaN is excluded because Spark orders it above infinity."""
    return f"abs({quoted(name)}) < double('inf')"


def finite_or_null_sql(name: str) -> str:
    """Return a SQL expression that casts the column to double, replacing NaN and infinite values with null."""
    return f"if({finite_sql(name)}, double({quoted(name)}), NULL)"
