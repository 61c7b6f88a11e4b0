"""Word shingling and MinHash signatures, used as LSH forest labels (Bawa, Condie and Ganesan 2005)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabspark.llm.texts import (
    WordSpans,
    binary_array,
    map_values,
    lengths_to_offsets,
    segment_local_indices,
    span_hashes,
    struct_array,
    with_fields,
)
from tabspark.plans.batches import splitmix64

SKETCH_SCHEMA = "digest binary, size long, labels binary, shingles binary"
# A label is the tree index followed by 16 bits of one MinHash value per level; big-endian preserves sort order.
LEVEL_TYPE = ">u2"
LEVEL_BYTES = 2
_BYTES_PER_STEP = 2**19


@dataclass(frozen=True)
class LSHForest:
    """``n_trees`` prefix trees of ``depth`` levels, built over shingles of ``shingle_words`` consecutive words."""

    shingle_words: int
    n_trees: int
    depth: int

    def with_sketch(self, df: DataFrame) -> DataFrame:
        """Add the ``sketch`` fields computed from the ``text`` column, which must be non-null."""
        return with_fields(
            df,
            map_values(self.sketch, col("text"), SKETCH_SCHEMA, _BYTES_PER_STEP),
            SKETCH_SCHEMA,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's sorted unique 64-bit ``shingles``, their count and 128-bit ``digest``, and per-tree labels.

        A text shorter than the shingle size yields one shingle of all its words. A text without words yields none.
        """
        words = WordSpans.of(texts)
        n_shingles = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        starts = np.repeat(words.offsets[:-1], n_shingles) + segment_local_indices(
            n_shingles
        )
        ends = np.minimum(
            starts + self.shingle_words, np.repeat(words.offsets[1:], n_shingles)
        )
        shingles, offsets = span_hashes(
            words.hashes(), starts, ends
        ), lengths_to_offsets(n_shingles)
        for start, stop in zip(offsets, offsets[1:]):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        shingles, offsets = shingles[unique_indices], np.searchsorted(
            unique_indices, offsets
        )
        labels = self._labels(shingles, offsets)
        return struct_array(
            digest=[
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            size=np.diff(offsets),
            labels=binary_array(
                labels.ravel(), np.arange(len(texts) + 1) * labels[0].size
            ),
            shingles=binary_array(shingles, offsets),
        )

    def _labels(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash label in every tree.

        Shingles are already hashed, so multiplying by a random odd number is a sufficient permutation.
        """
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[nonempty_rows]
        multipliers = (
            splitmix64(np.arange(self.n_trees * self.depth)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        labels = np.zeros((len(offsets) - 1, self.n_trees, 1 + self.depth), LEVEL_TYPE)
        labels[:, :, 0] = np.arange(self.n_trees)
        labels[nonempty_rows, :, 1:] = np.column_stack(minhashes).reshape(
            -1, self.n_trees, self.depth
        )
        return labels
