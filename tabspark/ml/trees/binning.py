"""Quantization of features into single-byte bin indices for tree training."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabspark.functions.hashing import seeded_hash
from tabspark.functions.vectors import FEATURES, coded_categories
from tabspark.ml.stage import FOLD
from tabspark.ml.trees.nodes import Trees
from tabspark.plans.batches import to_matrix, to_vector
from tabspark.plans.blocks import Block, CachedBlocks
from tabspark.plans.value_cells import ValueCells, compute_value_cells

# Sentinel threshold for leaves while thresholds are bin indices: no bin index exceeds it.
LEAF_BIN = 255


def bin_edges(df: DataFrame, n_bins: int) -> np.ndarray:
    """Return the upper edges of approximate quantile bins for each feature, padded with infinity.

    Uses all rows without sampling. Except for ties, each edge is within half a bin of its target rank.
    A feature with at most ``n_bins`` distinct values gets one bin per value, regardless of frequency.
    """
    if not 2 <= n_bins <= LEAF_BIN:
        raise ValueError(f"n_bins must lie between 2 and {LEAF_BIN}, not {n_bins}")
    return np.stack(
        [
            _compute_bin_edges(cells, n_bins)
            for cells in compute_value_cells(df, 2 * n_bins)
        ]
    )


def build_binned_blocks(
    df: DataFrame,
    class_counts: Mapping[int, int],
    edges: np.ndarray,
    seed: int,
    min_rows_per_task: int | None,
    *,
    by_column: bool = False,
) -> CachedBlocks:
    """Build blocks of ``bins``, the class index ``label``, ``fold``, 32 ``random`` bits and any category ``codes``."""
    classes = np.array(list(class_counts))
    n_numeric = len(edges) - len(coded_categories(df))

    def to_block(table: pa.Table) -> Block:
        features = to_matrix(table[FEATURES])
        if not np.isfinite(features).all():
            raise ValueError(
                "Trees need finite features; drop or fill the missing values first"
            )
        bins = [
            np.searchsorted(upper_edges, column).astype(np.uint8)
            for upper_edges, column in zip(edges, features.T)
        ]
        return {
            "bins": np.stack(bins).T if by_column else np.column_stack(bins),
            "codes": features[:, n_numeric:].astype(np.int32),
            "label": np.searchsorted(classes, to_vector(table["label"])).astype(
                np.uint8
            ),
            FOLD: to_vector(table[FOLD]).astype(np.int16),
            "random": to_vector(table["random"]).astype(np.uint32),
        }

    hashed_df = df.withColumn("random", seeded_hash(col("id"), seed=seed))
    return CachedBlocks(
        hashed_df, "id", to_block, sum(class_counts.values()), min_rows_per_task
    )


def unbin_thresholds(trees: Trees, edges: np.ndarray) -> Trees:
    """Convert split thresholds from bin indices to raw feature values."""
    return trees._replace(
        threshold=edges[trees.feature, np.minimum(trees.threshold, edges.shape[1] - 1)]
    )


def _compute_bin_edges(cells: ValueCells, n_bins: int) -> np.ndarray:
    """Place edges at the midpoints between adjacent cells. A constant feature uses its value as the only edge."""
    split_indices = np.arange(len(cells.counts) - 1)
    if len(cells.counts) > n_bins:
        ranks = np.arange(1, n_bins) * cells.counts.sum() / n_bins
        split_indices = np.unique(
            np.searchsorted(np.cumsum(cells.counts), ranks).clip(max=split_indices[-1])
        )
    edges = (
        cells.highs[split_indices] / 2 + cells.lows[split_indices + 1] / 2
        if len(split_indices)
        else cells.highs
    )
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)
