"""Per-feature value histograms over all rows, independent of row order and partitioning.

Values with the same leading bits are bucketed into one cell, which stores its exact count, min and max. The
sketch drops as few trailing bits as its size limit allows (Epicoco et al. 2020), so low-cardinality features
stay exact. Oversized cells are refined in further passes, which bounds the rank error.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabspark.functions.vectors import FEATURES
from tabspark.plans.batches import aggregate_batches, to_matrix

# Each pass allows this many cells per potentially oversized cell, so refinement always makes progress.
CELLS_PER_PART = 32

# The number of dropped bits, followed by the fields of ``ValueCells``.
_Sketch = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class ValueCells(NamedTuple):
    """Disjoint value ranges in ascending order, each with its min, max and row count."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def take(self, selector: np.ndarray) -> ValueCells:
        return ValueCells(*(field[selector] for field in self))

    def union(self, other: ValueCells) -> ValueCells:
        combined = ValueCells(*map(np.concatenate, zip(self, other)))
        return combined.take(np.argsort(combined.lows, kind="stable"))

    def hold(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, values, "right") > np.searchsorted(
            self.highs, values
        )


def compute_value_cells(df: DataFrame, n_parts: int) -> list[ValueCells]:
    """Bucket each feature's finite values into cells with one distinct value or at most 1 / ``n_parts`` of the rows.

    Usually takes one pass, or a few more for a dense cluster in a wide value range. Returns ``[]`` for empty input.
    """

    def is_oversized(cells: ValueCells) -> np.ndarray:
        return (cells.counts * n_parts > cells.counts.sum()) & (
            cells.lows < cells.highs
        )

    sketches = _sketch_features(df, CELLS_PER_PART * n_parts)
    while any(is_oversized(cells).any() for cells in sketches):
        refined = _sketch_features(
            df,
            CELLS_PER_PART * n_parts,
            [cells.take(is_oversized(cells)) for cells in sketches],
        )
        sketches = [
            cells.take(~is_oversized(cells)).union(subcells)
            for cells, subcells in zip(sketches, refined)
        ]
    return sketches


def _sketch_features(
    df: DataFrame, max_cells: int, ranges: Sequence[ValueCells] | None = None
) -> list[ValueCells]:
    """Sketch every feature's finite values in one pass, optionally restricted to per-feature ``ranges``."""

    def summarize(batch: pa.RecordBatch) -> list[_Sketch]:
        # Adding zero normalizes -0.0 to 0.0, since their bit patterns differ.
        columns = np.sort(
            to_matrix(batch[FEATURES]).T.astype(np.float64, order="C") + 0.0
        )
        masks = (
            np.isfinite(columns)
            if ranges is None
            else map(ValueCells.hold, ranges, columns)
        )
        filtered = (column[mask] for column, mask in zip(columns, masks))
        return [
            _compact_cells(
                ValueCells(col, col, np.ones(len(col), np.int64)), 0, max_cells
            )
            for col in filtered
        ]

    def merge(left: Sequence[_Sketch], right: Sequence[_Sketch]) -> list[_Sketch]:
        return [
            _compact_cells(
                ValueCells(*left_cells).union(ValueCells(*right_cells)),
                max(left_bits, right_bits),
                max_cells,
            )
            for (left_bits, *left_cells), (right_bits, *right_cells) in zip(left, right)
        ]

    return [
        ValueCells(*fields)
        for _, *fields in aggregate_batches(df.select(FEATURES), summarize, merge) or []
    ]


def _compact_cells(cells: ValueCells, dropped_bits: int, max_cells: int) -> _Sketch:
    """Merge adjacent cells that differ only in the last ``dropped_bits`` bits, dropping more to fit ``max_cells``."""
    if not len(cells.lows):
        return dropped_bits, *cells
    bits = cells.lows.view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if len(bit_diffs) >= max_cells:
        dropped_bits = max(
            dropped_bits,
            int(np.partition(bit_diffs, -max_cells)[-max_cells]).bit_length(),
        )
    starts = np.flatnonzero(np.append(True, bit_diffs >> np.uint64(dropped_bits) > 0))
    highs = np.maximum.reduceat(cells.highs, starts)
    counts = np.add.reduceat(cells.counts, starts)
    return dropped_bits, cells.lows[starts], highs, counts
