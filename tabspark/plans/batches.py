"""Helpers for running NumPy on executors: Arrow conversions, vectorized UDFs and tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

# Maximum number of summaries merged by one task or the driver, provided the summary count is known.
FAN_IN = 32


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy vector."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null arrays to a matrix. Null doubles become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return to_vector(column.flatten()).reshape(len(column), -1 if len(column) else 0)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each integer key to 64 pseudorandom bits (the SplitMix64 step of Steele, Lea and Flood 2014)."""
    bits = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def serialize_value(value: object) -> pa.Array:
    """Pickle an array, or a plain container of arrays, into a single-row binary column."""
    return pa.array([pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary())


def deserialize_values(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Unpickle the values in a column written by ``serialize_value`` earlier in the same run."""
    return (pickle.loads(payload.as_buffer()) for payload in column)


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray], vectors: Column, result_type: str
) -> Column:
    """Apply a matrix function to a vector column in batches. Rows with a non-finite element return null."""

    def apply(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column)
        is_finite = np.isfinite(matrix).all(axis=1)
        result = function(
            matrix if is_finite.all() else np.where(is_finite[:, None], matrix, 0.0)
        )
        values = pa.array(result) if result.ndim == 1 else to_arrays(result)
        return (
            values
            if is_finite.all()
            else values.take(pa.array(np.arange(len(is_finite)), mask=~is_finite))
        )

    return arrow_udf(apply, result_type)(vectors)


def add(left: Any, right: Any) -> Any:
    """Add two summaries element-wise. Supports numbers, arrays, and lists or tuples of them."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def plan_merge_stages(
    n_summaries: int, max_summaries: int | None = None
) -> Iterator[int]:
    """Yield each merge stage's task count until at most ``FAN_IN`` (or ``max_summaries``, if lower) remain."""
    while n_summaries > min(FAN_IN, max_summaries or FAN_IN):
        n_summaries = math.ceil(n_summaries / FAN_IN)
        yield n_summaries


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Any],
    merge: Callable[[Any, Any], Any] = add,
    n_partitions: int | None = None,
    max_fetched: int | None = None,
) -> Any:
    """Tree-aggregate a DataFrame into one fixed-size summary, or return ``None`` if it is empty.

    Each task merges the summaries of its own batches. Further stages merge those until at most ``FAN_IN``
    (or ``max_fetched``) remain to be collected. Passing ``n_partitions`` lets small inputs skip those stages.
    """
    collected = list(
        deserialize_values(
            partial_summaries(
                df, summarize, merge, n_partitions, max_fetched
            ).toArrow()["summary"]
        )
    )
    return reduce(merge, collected) if collected else None


def partial_summaries(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Any],
    merge: Callable[[Any, Any], Any],
    n_partitions: int | None,
    max_summaries: int | None = None,
) -> DataFrame:
    """Return the partial results of ``aggregate_batches`` uncollected, with one serialized ``summary`` per row."""

    def merge_to_batch(summaries: Iterable[Any]) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": serialize_value(reduce(merge, summaries, first))}
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(summarize(batch) for batch in batches if batch.num_rows)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(
            summary
            for batch in batches
            for summary in deserialize_values(batch["summary"])
        )

    summaries = df.mapInArrow(summarize_partition, "summary binary")
    estimated_partitions = FAN_IN * max(
        2, df.sparkSession.sparkContext.defaultParallelism // 4
    )
    for n_tasks in plan_merge_stages(
        n_partitions or estimated_partitions, max_summaries
    ):
        summaries = (
            summaries.withColumn("source", spark_partition_id())
            .repartitionById(n_tasks, "source")
            .sortWithinPartitions("source")
            .mapInArrow(merge_partition, "summary binary")
        )
    return summaries
