"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabspark.functions.vectors import columns_to_vector
from tabspark.plans.batches import aggregate_batches, to_matrix
from tabspark.plans.bounded import create_local_df, nan_to_none

# Pairwise moments are stored as six square matrices. Entry (a, b) of each describes column a over the
# rows where both a and b are finite: count, mean, sum of squared deviations, sum of centred
# cross-products with b, minimum, maximum.
COUNT, MEAN, SQUARES, PRODUCTS, LOW, HIGH = range(6)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair. The correlation is null if either is constant on the pair's rows."""
    counts, correlations = _compute_correlations(df, columns)
    rows = [
        (columns[a], columns[b], counts[a, b], nan_to_none(correlations[a, b]))
        for a, b in product(range(len(columns)), repeat=2)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Return the unique pairs with an absolute correlation of at least ``threshold``, in column order."""
    counts, correlations = _compute_correlations(df, columns)
    rows = [
        (columns[a], columns[b], counts[a, b], correlations[a, b])
        for a, b in combinations(range(len(columns)), 2)
        if abs(correlations[a, b]) >= threshold
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def _compute_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute row counts and correlations in one pass; hundreds of SQL aggregates would be far slower."""
    moments = aggregate_batches(
        df.select(columns_to_vector(columns).alias("values")),
        _batch_moments,
        _merge_moments,
    )
    if moments is None:
        moments = _empty_moments(len(columns))
    has_variance = moments[LOW] < moments[HIGH]
    norms = np.sqrt(moments[SQUARES])
    with np.errstate(all="ignore"):
        correlations = np.clip(
            (moments[PRODUCTS] + moments[PRODUCTS].T) / 2 / (norms * norms.T), -1, 1
        )
    return moments[COUNT].astype(np.int64), np.where(
        has_variance & has_variance.T, correlations, np.nan
    )


def _empty_moments(n_columns: int) -> np.ndarray:
    moments = np.zeros((6, n_columns, n_columns))
    moments[LOW], moments[HIGH] = np.inf, -np.inf
    return moments


def _batch_moments(batch: pa.RecordBatch) -> np.ndarray:
    values = to_matrix(batch["values"])
    is_complete = np.isfinite(values).all(axis=1)
    partial_moments = (
        [_complete_row_moments(values[is_complete])] if is_complete.any() else []
    )
    return reduce(
        _merge_moments, partial_moments, _incomplete_row_moments(values[~is_complete])
    )


def _complete_row_moments(values: np.ndarray) -> np.ndarray:
    """Compute moments for complete rows. They contribute to every pair, so one matrix product suffices."""
    moments = _empty_moments(values.shape[1])
    mean = values.mean(axis=0)
    centred = values - mean
    moments[COUNT], moments[MEAN], moments[PRODUCTS] = (
        len(values),
        mean[:, None],
        centred.T @ centred,
    )
    moments[SQUARES] = np.diag(moments[PRODUCTS])[:, None]
    moments[LOW], moments[HIGH] = (
        values.min(axis=0)[:, None],
        values.max(axis=0)[:, None],
    )
    return moments


def _incomplete_row_moments(values: np.ndarray) -> np.ndarray:
    """Compute moments for rows with missing values one column at a time, since valid rows differ by pair."""
    moments = _empty_moments(values.shape[1])
    finite_mask = np.isfinite(values)
    filled = np.where(finite_mask, values, 0.0)
    for b in range(values.shape[1]):
        pair_mask = finite_mask & finite_mask[:, [b]]
        count = pair_mask.sum(axis=0)
        mean = filled.sum(axis=0, where=pair_mask) / np.maximum(count, 1)
        mean_b = filled[:, b] @ pair_mask / np.maximum(count, 1)
        centred = np.where(pair_mask, filled - mean, 0.0)
        moments[:, :, b] = (
            count,
            mean,
            np.square(centred).sum(axis=0),
            (centred * (filled[:, [b]] - mean_b)).sum(axis=0),
            filled.min(axis=0, where=pair_mask, initial=np.inf),
            filled.max(axis=0, where=pair_mask, initial=-np.inf),
        )
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge centred moments without catastrophic cancellation (Chan, Golub and LeVeque 1983)."""
    count = left[COUNT] + right[COUNT]
    right_fraction = right[COUNT] / np.maximum(count, 1)
    delta = right[MEAN] - left[MEAN]
    weight = left[COUNT] * right_fraction
    return np.stack(
        [
            count,
            left[MEAN] + delta * right_fraction,
            left[SQUARES] + right[SQUARES] + weight * delta * delta,
            left[PRODUCTS] + right[PRODUCTS] + weight * delta * delta.T,
            np.minimum(left[LOW], right[LOW]),
            np.maximum(left[HIGH], right[HIGH]),
        ]
    )
