"""Hashed text features stored as sparse matrices."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabspark.llm.texts import (
    flatten_code_points,
    list_array,
    list_values,
    run_starts,
    span_hashes,
    struct_array,
)
from tabspark.plans.batches import splitmix64

SPARSE_TYPE = "struct<features: array<long>, values: array<float>>"
SPACE = ord(" ")
_FEATURE_BITS = 40


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row i holds entries ``offsets[i]:offsets[i + 1]``, sorted by feature."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, occurrences: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int
    ) -> SparseRows:
        """Build a feature count matrix from paired arrays of row indices and 64-bit feature hashes."""
        keys = np.concatenate(
            [
                row_ids << _FEATURE_BITS | (hashes >> 64 - _FEATURE_BITS).view(np.int64)
                for row_ids, hashes in occurrences
            ]
        )
        keys.sort()
        starts = np.flatnonzero(run_starts(keys))
        counts = np.diff(starts, append=len(keys)).astype(np.float32)
        keys = keys[starts]
        return cls(
            np.searchsorted(keys, np.arange(n_rows + 1) << _FEATURE_BITS),
            keys & 2**_FEATURE_BITS - 1,
            counts,
        )

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> SparseRows:
        (features, offsets), (values, _) = map(list_values, column.flatten())
        return cls(offsets, features, values)

    def to_arrow(self) -> pa.StructArray:
        return struct_array(
            features=list_array(self.features, self.offsets),
            values=list_array(self.values, self.offsets),
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return sums

    def within(self, vocabulary: np.ndarray) -> SparseRows:
        """Keep only features in the sorted ``vocabulary`` and remap them to their vocabulary indices."""
        vocab_indices = pc.index_in(
            pa.array(self.features), value_set=pa.array(vocabulary, pa.int64())
        )
        matched = np.flatnonzero(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        return SparseRows(
            np.searchsorted(matched, self.offsets),
            vocab_indices.drop_null().to_numpy(),
            self.values[matched],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        return self.row_sums(
            weights.astype(np.float32).take(self.features) * self.values
        )

    def transposed_times(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(
            self.features, self.per_entry(row_values) * self.values, n_features
        )


def character_ngrams(texts: pa.Array, longest: int = 3) -> SparseRows:
    """Extract lowercase character n-grams up to length ``longest``, including word boundaries.

    Values are square roots of relative frequencies, so each row has unit L2 norm, except that a text
    without letters yields an empty row.
    """
    chars, row_ids, has_letter = _normalize_texts(texts)
    hashes = np.zeros(len(chars) + 1, np.uint64)
    occurrences = []
    for shift in range(longest):
        hashes = (hashes[:-1] + chars[shift:]) * np.uint64(0x9E3779B97F4A7C15)
        start_row_ids = row_ids[: len(hashes)]
        # N-grams that cross a text boundary go to a sentinel row, which is dropped below.
        occurrences.append(
            (
                np.where(start_row_ids == row_ids[shift:], start_row_ids, len(texts)),
                hashes,
            )
        )
    counts = SparseRows.counting(occurrences, len(texts))
    keep_indices = np.flatnonzero(counts.per_entry(has_letter))
    counts = SparseRows(
        np.searchsorted(keep_indices, counts.offsets),
        counts.features[keep_indices],
        counts.values[keep_indices],
    )
    totals = counts.row_sums(counts.values).astype(np.float32)
    return replace(counts, values=np.sqrt(counts.values / counts.per_entry(totals)))


def word_counts(texts: pa.Array, stem_length: int = 6) -> tuple[SparseRows, np.ndarray]:
    """Return counts of lowercase words and of longer words' prefix stems, plus each text's total word count."""
    chars, row_ids, _ = _normalize_texts(texts)
    boundaries = np.flatnonzero(np.diff(chars == SPACE)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    stem_starts = starts[ends - starts > stem_length]
    span_starts = np.concatenate([starts, stem_starts])
    hashes = span_hashes(
        splitmix64(chars),
        span_starts,
        np.concatenate([ends + 1, stem_starts + stem_length]),
    )
    return SparseRows.counting(
        [(row_ids[span_starts], hashes)], len(texts)
    ), np.bincount(row_ids[starts], minlength=len(texts))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each text and reduce it to runs of letters and marks, separated and padded by single spaces.

    Returns the flattened code points, the row index of each code point, and whether each text has a letter.
    """
    code_points, offsets = flatten_code_points(texts)
    code_points = np.insert(
        code_points, np.concatenate([offsets[:-1], offsets[1:]]), SPACE
    ).astype(np.intp)
    offsets = offsets + 2 * np.arange(len(offsets))
    counts = np.bincount(code_points)
    lowercase_map = np.full(len(counts), SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    chars = lowercase_map.take(code_points)
    keep = chars != SPACE
    keep[1:] |= chars[:-1] != SPACE
    keep[offsets[:-1]] = True
    keep = np.flatnonzero(keep)
    row_ids = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(keep, offsets)))
    return (
        chars.take(keep),
        row_ids,
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
    )
