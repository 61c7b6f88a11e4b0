"""Aggregations for exploratory charts. Output size depends on the chart, not on the input size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    stddev_samp,
)

from tabspark.functions.numbers import all_finite, finite_or_null
from tabspark.functions.sql_text import double_sql, named, quoted
from tabspark.operators.quantiles import QUARTILES, quantile, with_value_ranks
from tabspark.operators.summaries import keep_top_categories
from tabspark.plans.batches import aggregate_batches, to_vector
from tabspark.plans.bounded import collect_mapping, create_local_df, with_scalars
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import materialize

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = "1.5"
MIN_DENSITY = 1e-12


def histogram(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Count the finite values in equal-width bins from minimum to maximum, including empty bins.

    Bins are left-closed, and the last also includes its right edge. If all values are equal, the
    range is padded by 0.5 on each side.
    """
    values = _filter_finite(df, [value_col])
    low, high = values.agg(F.min(named(value_col)), F.max(named(value_col))).first()
    rows = []
    if low is not None:
        edges = _equal_width_edges(low, high, n_bins)
        counts_df = values.groupBy(_bin_index(value_col, edges).alias("bin_no")).count()
        counts = collect_mapping(counts_df, n_bins, "bins")
        rows = [
            (bin_no, edges[bin_no], edges[bin_no + 1], counts.get(bin_no, 0))
            for bin_no in range(n_bins)
        ]
    return create_local_df(
        df.sparkSession,
        rows,
        "bin_no int, bin_low double, bin_high double, n_rows bigint",
    )


def group_histograms(df: DataFrame, key: str, value_col: str, n_bins: int) -> DataFrame:
    """Compute a ``histogram`` (``bin_no``, ``n_rows``) for each key that has finite values."""

    def compute_inner_edges(lows: pa.Array, highs: pa.Array) -> pa.Array:
        limits = zip(lows.to_pylist(), highs.to_pylist())
        return pa.array(
            [_equal_width_edges(low, high, n_bins)[1:-1] for low, high in limits],
            pa.list_(pa.float64()),
        )

    values = df.filter(all_finite([value_col])).groupBy(
        named(key).alias("key"), named(value_col).cast("double").alias("value")
    )
    counts = materialize(values.agg(count("*").alias("n_rows")))
    limits = counts.groupBy("key").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    edges = limits.select(
        "key",
        arrow_udf(compute_inner_edges, "array<double>")("low", "high").alias("edges"),
    )
    binned = lookup_join(counts, edges, ["key"]).selectExpr(
        "key", "size(filter(edges, edge -> edge <= value))", "n_rows"
    )
    all_bins = limits.selectExpr(
        "key", f"explode(sequence(0, {n_bins - 1})) AS bin_no", "0L AS n_rows"
    )
    return (
        all_bins.union(binned)
        .groupBy(col("key").alias(key), "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def scatter_grid(df: DataFrame, x: str, y: str, n_bins: int) -> DataFrame:
    """Bin scatter plot points into a square 2D histogram with the same limits on both axes."""
    points = _filter_finite(df, [x, y])
    low, high = get_shared_limits(points, [x, y])
    if low == high:
        bins = [lit(0), lit(0)]
    else:
        edges = _equal_width_edges(low, high, n_bins)
        bins = [_bin_index(x, edges), _bin_index(y, edges)]
    cells = points.groupBy(bins[0].alias(f"{x}_bin"), bins[1].alias(f"{y}_bin")).agg(
        count("*").alias("n_rows")
    )
    return with_scalars(cells, axis_low=low, axis_high=high)


def get_shared_limits(
    df: DataFrame, columns: Sequence[str]
) -> tuple[float | None, float | None]:
    """Return the overall minimum and maximum across two or more columns."""
    values = [named(name) for name in columns]
    return tuple(df.agg(F.min(least(*values)), F.max(greatest(*values))).first())


def density_curve(
    df: DataFrame, value_col: str, n_points: int = 200, n_bins: int = 40
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) on a uniform grid from minimum to maximum.

    ``scaled_count`` scales the curve to match a histogram with ``n_bins`` bins. The result is empty
    if there are fewer than two distinct values.
    """
    values = _filter_finite(df, [value_col])
    column = named(value_col)
    n, stddev, low, high = values.agg(
        count("*"), stddev_samp(column), F.min(column), F.max(column)
    ).first()
    rows = []
    if low != high:
        grid = np.linspace(low, high, n_points)
        bandwidth = stddev * n**-0.2

        def sum_kernels(batch: pa.RecordBatch) -> np.ndarray:
            centres = to_vector(batch[value_col])
            return np.array(
                [
                    np.exp(-0.5 * np.square((centres - point) / bandwidth)).sum()
                    for point in grid
                ]
            )

        density = aggregate_batches(values, sum_kernels) / (
            n * bandwidth * math.sqrt(math.tau)
        )
        density[density < MIN_DENSITY] = 0.0
        rows = zip(range(n_points), grid, density, density * n * (high - low) / n_bins)
    schema = (
        f"point_no int, {quoted(value_col)} double, density double, scaled_count double"
    )
    return create_local_df(df.sparkSession, rows, schema)


def box_stats(
    df: DataFrame, key: str, value_col: str, n_groups: int | None = None
) -> DataFrame:
    """Compute box plot statistics per non-null key: count, exact quartiles, whiskers and outlier count.

    If ``n_groups`` is set, only the top ``n_groups`` keys by value count are included.
    """
    grouped = df.groupBy(
        named(key), finite_or_null(named(value_col).cast("double")).alias("value")
    )
    counts = materialize(grouped.agg(count("*").alias("n_rows"))).dropna()
    if n_groups is not None:
        counts = materialize(
            keep_top_categories(counts, key, n_groups, copies="n_rows")
        )
    quartiles = [quantile("value", p).alias(name) for name, p in QUARTILES.items()]
    boxes = with_value_ranks(counts, "value", [key]).groupBy(named(key)).agg(*quartiles)
    fences = boxes.withColumns(
        {
            "low_fence": _outlier_fence("q1", "q3"),
            "high_fence": _outlier_fence("q3", "q1"),
        }
    )
    within_fences = "value BETWEEN low_fence AND high_fence"
    return (
        lookup_join(counts, fences, [key])
        .groupBy(named(key))
        .agg(
            F.sum("n_rows").alias("n_values"),
            *[F.max(name).alias(name) for name in QUARTILES],
            expr(f"min(value) FILTER (WHERE {within_fences}) AS whisker_low"),
            expr(f"max(value) FILTER (WHERE {within_fences}) AS whisker_high"),
            expr(f"sum(if({within_fences}, 0L, n_rows)) AS n_outliers"),
        )
    )


def _filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(all_finite(columns)).selectExpr(
        *[f"double({quoted(name)}) AS {quoted(name)}" for name in columns]
    )


def _equal_width_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Compute bin edges exactly from the decimal limits, so a value on an edge compares equal to it."""
    padding = Fraction(low == high, 2)
    start = Fraction(repr(low)) - padding
    end = Fraction(repr(high)) + padding
    return [float(start + (end - start) * step / n_bins) for step in range(n_bins + 1)]


def _bin_index(value_col: str, edges: Sequence[float]) -> Column:
    """Find the bin index by binary search on the edges, so rounding cannot put a value in the wrong bin."""

    def build_search_sql(first: int, last: int) -> str:
        if first == last:
            return str(first)
        middle = (first + last + 1) // 2
        is_below = f"{quoted(value_col)} < {double_sql(edges[middle])}"
        return f"if({is_below}, {build_search_sql(first, middle - 1)}, {build_search_sql(middle, last)})"

    return expr(f"int({build_search_sql(0, len(edges) - 2)})")


def _outlier_fence(near: str, far: str) -> Column:
    """Return the Tukey outlier fence beyond the quartile ``near``.

    Uses decimal arithmetic when both quartiles are representable as decimals, so a value exactly on
    the fence is not counted as an outlier.
    """
    decimals = {name: f"try_cast({name} AS decimal(28, 10))" for name in (near, far)}
    fits_decimal = " AND ".join(
        f"abs(double({decimals[name]}) - {name}) <= 1e-14 * abs({name})"
        for name in decimals
    )
    decimal_fence = f"double({decimals[near]} + {WHISKER_IQR_MULTIPLIER} * ({decimals[near]} - {decimals[far]}))"
    return expr(
        f"if({fits_decimal}, {decimal_fence}, {near} + {WHISKER_IQR_MULTIPLIER} * ({near} - {far}))"
    )
