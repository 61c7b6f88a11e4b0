"""Executor-side text utilities: size-bounded batching, word splitting and hashing, vectorized over Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tabspark.functions.sql_text import named
from tabspark.plans.batches import splitmix64, to_vector

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BYTES_PER_BATCH = 5 * 2**19
# Limit the chunk size because NumPy needs tens of bytes of working memory per byte of text.
BYTES_PER_STEP = 2**20
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    Spark's default is 64 MB, and both the JVM and the worker hold several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BYTES_PER_BATCH)


def sanitize_text(col_name: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(named(col_name).cast("string"), lit("")))


def map_values(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    chunk_size: int = BYTES_PER_STEP,
) -> Column:
    """Apply a function to texts or arrays in chunks of about ``chunk_size`` bytes or elements. Rows are never split."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for chunk_slice in slice_by_size(to_vector(sizes.fill_null(0)), chunk_size):
                yield func(batch[chunk_slice])

    limit_arrow_batches(SparkSession.active())
    return arrow_udf(apply_in_chunks, result_type)(column)


def with_fields(df: DataFrame, struct: Column, schema_ddl: str) -> DataFrame:
    """Add the struct fields listed in ``schema_ddl`` as top-level columns."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema_ddl).names}
    )


def struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``max_size``. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return to_vector(lists.flatten()), lengths_to_offsets(
        to_vector(pc.list_value_length(lists).fill_null(0))
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(to_vector(pc.utf8_length(texts)))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. Text i contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordSpans:
        data, text_offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, reading eight bytes at a time. The few words over 32 bytes use xxHash."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pending: slice | np.ndarray = slice(None)
        for byte_offset in range(0, 32, 8):
            chunk = uint64_view[self.starts[pending] + byte_offset]
            chunk &= _LOW_BYTE_MASKS[np.minimum(lengths[pending] - byte_offset, 8)]
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > byte_offset + 8)
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a position-independent 64-bit hash for each span of a hash sequence. Spans may have any length.

    Uses a polynomial rolling hash modulo 2**64, with the base derived from the seed.
    """
    base = int(splitmix64(np.array([seed]))[0]) & ~7 | 5
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64)
    )
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )
