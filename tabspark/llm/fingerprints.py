"""Document fingerprints based on polynomial prefix hashes.

A text's code points are treated as polynomial coefficients and evaluated modulo two primes. Prefix sums
give the hash of any span in constant time, so span comparison is O(1) and the longest common extension
can be found by binary search. All operations are exposed as column functions and require no shuffle.
Null texts are treated as empty, and positions are zero-based code point offsets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

from tabspark.llm.texts import (
    slice_by_size,
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    segment_local_indices,
    struct_array,
)
from tabspark.plans.batches import to_vector

# The two largest 32-bit primes, each paired with its polynomial hash base.
PRIMES_AND_BASES = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))
MAX_CHECKPOINTS = 32
BYTES_PER_STEP = 2**18
_CHECKPOINT_DIGITS = 8


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods take vectors of text indices and positions within them."""

    def __init__(self, texts: pa.Array, powers: np.ndarray | None = None) -> None:
        """Build the prefix sums. Pass ``powers`` from a previous instance to avoid recomputing them."""
        code_points, offsets = flatten_code_points(texts)
        self.lengths = np.diff(offsets)
        self._origins = offsets[:-1]
        self.powers = (
            powers
            if powers is not None and powers.shape[1] > len(code_points)
            else _compute_base_powers(len(code_points) + 1)
        )
        self._sums = np.zeros((len(PRIMES_AND_BASES), len(code_points) + 1), np.uint64)
        coefficients = code_points + np.uint64(1)
        for (prime, _), base_powers, prefix_sums in zip(
            PRIMES_AND_BASES, self.powers, self._sums
        ):
            terms = coefficients * base_powers[: len(code_points)]
            terms -= terms // prime * prime
            np.cumsum(terms, out=prefix_sums[1:])

    def span(
        self, text_indices: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span. Spans must be within the bounds of their text."""
        offsets = self._origins[text_indices] + start
        hashes = np.zeros(len(offsets), np.uint64)
        for (prime, base), base_powers, prefix_sums in zip(
            PRIMES_AND_BASES, self.powers, self._sums
        ):
            max_exponent = len(base_powers) - 1
            aligned = (
                (prefix_sums[offsets + length] - prefix_sums[offsets])
                % prime
                * base_powers[max_exponent - offsets]
                % prime
            )
            hashes = hashes << 32 | aligned * pow(base, -max_exponent, prime) % prime
        return hashes

    def common_extension(
        self, a: np.ndarray, start_a: np.ndarray, b: np.ndarray, start_b: np.ndarray
    ) -> np.ndarray:
        """Return the number of consecutive code points that match in texts ``a`` and ``b`` from the given offsets."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.lengths[a] - start_a, self.lengths[b] - start_b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            matches = self.span(a, start_a, middle) == self.span(b, start_b, middle)
            low = np.where(matches, middle, low)
            high = np.where(matches, high, middle - 1)
        return low

    def fingerprints(self) -> list[str]:
        """Return ``<length>:<text hash>:<checkpoints>`` per text. Checkpoints are prefix hashes at a fixed stride."""
        text_indices = np.arange(len(self.lengths))
        strides = np.array([*map(_checkpoint_stride, self.lengths.tolist())], np.int64)
        n_checkpoints = self.lengths // strides
        parent_indices = np.repeat(text_indices, n_checkpoints)
        checkpoints = (
            self.span(
                parent_indices,
                0,
                (segment_local_indices(n_checkpoints) + 1) * strides[parent_indices],
            )
            .astype(">u4")
            .tobytes()
            .hex()
        )
        hex_offsets = (lengths_to_offsets(n_checkpoints) * _CHECKPOINT_DIGITS).tolist()
        records = zip(
            self.lengths.tolist(),
            self.span(text_indices, 0, self.lengths).tolist(),
            hex_offsets,
            hex_offsets[1:],
        )
        return [
            f"{length}:{text_hash:016x}:{checkpoints[start:stop]}"
            for length, text_hash, start, stop in records
        ]


def fingerprint(text: Column) -> Column:
    """Return a deterministic fingerprint, under 300 characters, that ``likeness`` can compare without the text."""
    return _map_prefix_hashes(
        lambda hashes, *_: pa.array(hashes.fingerprints()), [text], [], "string"
    )


def compare_texts(text: Column, *others: Column) -> Column:
    """Compare ``text`` with itself and then with each of ``others``, returning one struct per comparison.

    Each struct holds the compared text's ``fingerprint``, the fingerprint similarity (``likeness``) and the
    exact position of the first difference (``common_prefix``).
    """

    def compare(hashes: PrefixHashes, texts: np.ndarray) -> pa.Array:
        reference_indices = np.repeat(texts[0], len(texts))
        other_indices = texts.T.ravel()
        fingerprints = np.array(hashes.fingerprints(), object)
        comparisons = struct_array(
            fingerprint=pa.array(fingerprints[other_indices], pa.string()),
            likeness=list(
                map(
                    _fingerprint_similarity,
                    fingerprints[reference_indices],
                    fingerprints[other_indices],
                )
            ),
            common_prefix=hashes.common_extension(
                reference_indices, 0, other_indices, 0
            ),
        )
        return list_array(comparisons, np.arange(0, texts.size + 1, len(texts)))

    result_type = (
        "array<struct<fingerprint: string, likeness: double, common_prefix: long>>"
    )
    return _map_prefix_hashes(compare, [text, *others], [], result_type)


def likeness(left: Column, right: Column) -> Column:
    """Estimate the common prefix length from two fingerprints, as a fraction of the longer text.

    Returns null if either input is null. The result is 1 only for equal texts, and is otherwise rounded
    down by less than 1/16.
    """

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            [
                x and y and _fingerprint_similarity(x, y)
                for x, y in zip(a.to_pylist(), b.to_pylist())
            ],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def spans_equal(
    a: Column, start_a: Column, b: Column, start_b: Column, length: Column
) -> Column:
    """Check whether two spans of the given length are equal. Returns false if either is null or out of bounds."""

    def compare_spans(
        hashes: PrefixHashes, texts: np.ndarray, *int_args: np.ndarray
    ) -> pa.Array:
        starts = np.stack(int_args[:2])
        span_length = int_args[2]
        in_bounds = (span_length >= 0) & (
            (starts >= 0) & (starts <= hashes.lengths[texts] - span_length)
        ).all(axis=0)
        left, right = (
            hashes.span(text_indices, start * in_bounds, span_length * in_bounds)
            for text_indices, start in zip(texts, starts)
        )
        return pa.array(in_bounds & (left == right))

    return _map_prefix_hashes(
        compare_spans, [a, b], [start_a, start_b, length], "boolean"
    )


def longest_common_extension(
    a: Column, start_a: Column, b: Column, start_b: Column
) -> Column:
    """Return the match length in code points from the given offsets, or 0 if an offset is null or out of bounds."""

    def compute_extension(
        hashes: PrefixHashes, texts: np.ndarray, *int_args: np.ndarray
    ) -> pa.Array:
        starts = np.stack(int_args)
        ends = hashes.lengths[texts]
        starts = np.where(starts < 0, ends, np.minimum(starts, ends))
        return pa.array(
            hashes.common_extension(texts[0], starts[0], texts[1], starts[1])
        )

    return _map_prefix_hashes(compute_extension, [a, b], [start_a, start_b], "long")


def _map_prefix_hashes(
    func: Callable[..., pa.Array],
    texts: list[Column],
    int_cols: list[Column],
    result_type: str,
) -> Column:
    """Apply ``func`` to chunks of rows in an Arrow UDF.

    ``func`` receives the chunk's prefix hashes, a matrix with one row of text indices per text column, and
    one vector per integer column.
    """
    n_texts = len(texts)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = None
        for batch in batches:
            columns = batch.flatten()
            row_bytes = sum(
                to_vector(pc.binary_length(column)).astype(np.int64)
                for column in columns[:n_texts]
            )
            for chunk in slice_by_size(row_bytes, BYTES_PER_STEP * n_texts):
                hashes = PrefixHashes(
                    pa.concat_arrays([column[chunk] for column in columns[:n_texts]]),
                    powers,
                )
                powers = hashes.powers
                text_indices = np.arange(len(hashes.lengths)).reshape(n_texts, -1)
                yield func(
                    hashes,
                    text_indices,
                    *[to_vector(column[chunk]) for column in columns[n_texts:]],
                )

    inputs = [make_valid_utf8(coalesce(text, lit(""))) for text in texts]
    inputs += [coalesce(int_col.cast("long"), lit(-1)) for int_col in int_cols]
    return arrow_udf(process_batches, result_type)(struct(*inputs))


def _compute_base_powers(count: int) -> np.ndarray:
    """Compute at least the first ``count`` powers of each base by repeatedly doubling the table."""
    primes = np.array([[prime] for prime, _ in PRIMES_AND_BASES], np.uint64)
    powers = np.ones_like(primes)
    while (n_computed := powers.shape[1]) < count:
        factors = np.array(
            [[pow(base, n_computed, prime)] for prime, base in PRIMES_AND_BASES],
            np.uint64,
        )
        powers = np.hstack([powers, powers * factors % primes])
    return powers


def _checkpoint_stride(length: int) -> int:
    """Return the distance between checkpoints. It is a power of two so that checkpoints align across fingerprints."""
    return 1 << (max(length - 1, 0) // MAX_CHECKPOINTS).bit_length()


def _fingerprint_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    parsed = [
        (int(length), checkpoints)
        for length, _, checkpoints in (left.split(":"), right.split(":"))
    ]
    min_length, max_length = sorted(length for length, _ in parsed)
    stride = _checkpoint_stride(max_length)

    def prefixes_differ(prefix_length: int) -> bool:
        ends = [
            (
                checkpoints,
                prefix_length // _checkpoint_stride(length) * _CHECKPOINT_DIGITS,
            )
            for length, checkpoints in parsed
        ]
        return (
            len(
                {
                    checkpoints[end - _CHECKPOINT_DIGITS : end]
                    for checkpoints, end in ends
                }
            )
            > 1
        )

    return (
        bisect_left(range(stride, min_length + 1, stride), True, key=prefixes_differ)
        * stride
        / max_length
    )
