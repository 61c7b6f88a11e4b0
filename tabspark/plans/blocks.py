"""Training data converted once to cached NumPy blocks, for iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabspark.functions.sql_text import named
from tabspark.plans.batches import (
    add,
    aggregate_batches,
    serialize_value,
    partial_summaries,
    deserialize_values,
)
from tabspark.plans.workspace import materialize, choose_task_count

Block = dict[str, np.ndarray]

ROWS_PER_BLOCK = 32_768
MAX_ROWS_PER_TASK = 1_000_000
INDEXED_VALUE_SCHEMA = "number int, value binary"


class CachedBlocks:
    """A cached DataFrame with one block of rows per record.

    The cache is backed by a checkpoint, so losing an executor only requires re-reading its blocks.
    Use it as a context manager to release the cache.
    """

    def __init__(
        self,
        df: DataFrame,
        id_col: str | None,
        to_block: Callable[[pa.Table], Block],
        n_rows: int,
        min_rows_per_task: int | None,
    ) -> None:
        """Repartition the ``n_rows`` rows of ``df`` by id and convert consecutive rows into blocks.

        Without ``min_rows_per_task``, a single partition is used, which is meant for bounded samples. Without
        ``id_col``, partitions are coalesced instead of shuffled, so they must already be balanced.
        """
        self.n_partitions = 1
        if min_rows_per_task:
            row_limits = {"min_rows": min_rows_per_task, "max_rows": MAX_ROWS_PER_TASK}
            self.n_partitions = choose_task_count(df.sparkSession, n_rows, **row_limits)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches, ROWS_PER_BLOCK):
                yield pa.record_batch({"block": serialize_value(to_block(table))})

        if id_col is None:
            partitioned = df.coalesce(self.n_partitions)
        else:
            partitioned = df.repartition(
                self.n_partitions, named(id_col)
            ).sortWithinPartitions(named(id_col))
        self._frame = materialize(
            partitioned.mapInArrow(build_blocks, "block binary")
        ).persist()

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._frame.unpersist()

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace every block with ``transform(block)`` and checkpoint the result."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield pa.record_batch({"block": serialize_value(transform(block))})

        previous = self._frame
        self._frame = materialize(
            previous.mapInArrow(transform_partition, "block binary")
        ).persist()
        previous.unpersist()

    def aggregate(
        self,
        summarize: Callable[[Block], Any],
        merge: Callable[[Any, Any], Any] = add,
        max_fetched: int | None = None,
    ) -> Any:
        """Reduce all blocks to a small summary in one pass, collecting at most ``max_fetched`` partial results."""
        summarize_batch = partial(_summarize_batch, summarize, merge)
        return aggregate_batches(
            self._frame, summarize_batch, merge, self.n_partitions, max_fetched
        )

    def decide(
        self,
        summarize: Callable[[Block], Any],
        step: Callable[..., tuple[Any, Any]],
        state_df: DataFrame | None,
    ) -> tuple[Any, DataFrame]:
        """Sum the block summaries in one pass and run ``step`` on an executor, collecting only its decision.

        ``step(summary)`` returns ``(decision, state)``. This method returns the decision and a DataFrame holding
        the state. Pass that as ``state_df`` in a later call to give ``step`` the state as its second argument.
        """
        has_state = state_df is not None

        def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = deserialize_values(
                pa.Table.from_batches(batches).sort_by("source")["summary"]
            )
            state_args = [next(values)] if has_state else []
            decision, new_state = step(reduce(add, values), *state_args)
            yield pa.record_batch(
                {
                    "decision": serialize_value(decision),
                    "remembered": serialize_value(new_state),
                }
            )

        summaries = partial_summaries(
            self._frame,
            partial(_summarize_batch, summarize, add),
            add,
            self.n_partitions,
        )
        step_inputs = summaries.selectExpr("summary", "spark_partition_id() AS source")
        if has_state:
            step_inputs = state_df.selectExpr(
                "remembered AS summary", "-1 AS source"
            ).union(step_inputs)
        result = materialize(
            step_inputs.repartition(1).mapInArrow(
                run_step, "decision binary, remembered binary"
            )
        )
        return (
            next(deserialize_values(result.select("decision").toArrow()["decision"])),
            result,
        )

    def map_copies(
        self, function: Callable[[Block, Any], Any], items: Sequence[Any]
    ) -> list[Any]:
        """Run ``function(rows, item)`` for each item, replicating all rows to each task. Requires a single partition."""
        if self.n_partitions > 1:
            raise ValueError("Only rows that fit one task can be copied to many")
        n_tasks = min(
            len(items), self._frame.sparkSession.sparkContext.defaultParallelism
        )

        def process_items(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            blocks = list(deserialize_values(table["block"]))
            rows = {
                name: np.concatenate([block[name] for block in blocks])
                for name in blocks[0]
            }
            for index in range(table["task"][0].as_py(), len(items), n_tasks):
                yield _to_indexed_batch(index, function(rows, items[index]))

        replicated = self._frame.selectExpr(
            "block", f"explode(sequence(0, {n_tasks - 1})) AS task"
        )
        results = replicated.repartitionById(n_tasks, "task").mapInArrow(
            process_items, INDEXED_VALUE_SCHEMA
        )
        return list(deserialize_values(results.toArrow().sort_by("number")["value"]))


def _summarize_batch(
    summarize: Callable[[Block], Any],
    merge: Callable[[Any, Any], Any],
    batch: pa.RecordBatch,
) -> Any:
    return reduce(merge, map(summarize, deserialize_values(batch["block"])))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (block for batch in batches for block in deserialize_values(batch["block"]))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about ``n_rows`` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= n_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _to_indexed_batch(index: int, value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"number": pa.array([index], pa.int32()), "value": serialize_value(value)}
    )
