"""Numeric parsing, validation and bucketing. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    pmod,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from tabspark.functions.sql_text import finite_sql
from tabspark.functions.text import strip_space

# ASCII decimal or exponent notation. A plain cast would also accept 'NaN', '1d' and '0x1p3'.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    return F.abs(value) < math.inf


def all_finite(col_names: Sequence[str]) -> Column:
    """Check whether all the given columns contain finite numbers. Never returns null."""
    return expr(f"({' AND '.join(finite_sql(name) for name in col_names)}) IS TRUE")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregations ignore them."""
    # Modulo infinity returns the value itself if finite, otherwise NaN. Referencing the value only once
    # prevents Spark from evaluating an expensive expression twice.
    return nanvl(value % math.inf, lit(None))


def parse_finite_number(text: Column) -> Column:
    """Parse text as a finite double without trimming it, returning null if invalid."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_number(text: Column, *, drop_commas: bool = False) -> Column:
    """Parse trimmed text as a finite double, returning null if invalid. Set ``drop_commas`` to accept '1,200'."""
    if drop_commas:
        text = replace(text, lit(","))
    # Trimming is slow, so only trim the few values that fail to parse as is.
    return coalesce(parse_finite_number(text), parse_finite_number(strip_space(text)))


def whole_int(value: Column) -> Column:
    """Cast a number to a 32-bit integer, returning null if the cast would be lossy."""
    return when(value % 1 == 0, value.try_cast("int"))


def looks_numeric(text: Column) -> Column:
    """Check whether digits remain after ignoring non-numeric characters, one decimal point and leading minus signs.

    The check is intentionally lenient: '$1,200' and '104 min' pass, although neither can be parsed.
    """
    return regexp_replace(text, r"[^0-9.\-]+", "").rlike(
        r"\A-*+(?:\.-*+[0-9]++|[0-9]++\.?[0-9]*+)\z"
    )


def floor_bucket(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``. With a width of 10, 1999 becomes 1990 and -1 becomes -10."""
    bigint_value = value.cast("bigint")
    return bigint_value - pmod(bigint_value, lit(width))


def cut_bins(value: Column, edges: Sequence[float], labels: Sequence[object]) -> Column:
    """Return the label of the right-closed bin containing the value, or null if it is outside all bins."""
    bins = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *[when((value > low) & (value <= high), label) for (low, high), label in bins]
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
