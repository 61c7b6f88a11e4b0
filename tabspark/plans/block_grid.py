"""Block joins that process one table's rows against bounded blocks of another, as in a block matrix product."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

# Takes a task's build-side rows and returns the function that processes each probe-side batch.
ProbeFactory = Callable[
    [pa.Table], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
]


def probe_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    n_blocks: int,
    make_probe: ProbeFactory,
    schema: str,
) -> DataFrame:
    """Stream the probe rows of each ``block`` against its build rows, one block per task.

    Only the build side is held in memory, so a block may have any number of probe rows.
    """
    build_cols = build_df.columns
    probe_cols = probe_df.columns

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_batches, probe = [], None
        for batch in batches:
            n_build_rows = batch["_visits"].false_count
            if n_build_rows:
                build_batches.append(batch[:n_build_rows].select(build_cols))
            if n_build_rows < batch.num_rows and build_batches:
                probe = probe or make_probe(
                    pa.Table.from_batches(build_batches).combine_chunks()
                )
                yield from probe(batch[n_build_rows:].select(probe_cols))

    combined = build_df.withColumn("_visits", lit(False)).unionByName(
        probe_df.withColumn("_visits", lit(True)), allowMissingColumns=True
    )
    build_rows_first = combined.repartitionById(
        n_blocks, col("block").cast("int")
    ).sortWithinPartitions("_visits")
    return build_rows_first.mapInArrow(probe_partition, schema)


def cross_probe_blocks(
    build_df: DataFrame,
    n_build_blocks: int,
    probe_df: DataFrame,
    n_probe_blocks: int,
    make_probe: ProbeFactory,
    schema: str,
) -> DataFrame:
    """Process every probe-side ``block`` against every build-side ``block``, one block pair per task.

    Rows are replicated once per block of the other side; row pairs are never shuffled.
    """
    grid_width = n_probe_blocks
    n_pairs = n_build_blocks * n_probe_blocks
    build_df = _replicate_to_blocks(
        build_df, f"sequence(block * {grid_width}, (block + 1) * {grid_width} - 1)"
    )
    probe_df = _replicate_to_blocks(
        probe_df, f"sequence(int(block), {n_pairs - 1}, {grid_width})"
    )
    return probe_blocks(build_df, probe_df, n_pairs, make_probe, schema)


def map_block_pairs(
    df: DataFrame,
    n_blocks: int,
    function: Callable[[list[pa.Table]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a symmetric ``function`` to each single ``block`` and each unordered block pair, one call per task."""

    def process_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            pair_id = table["block"][0].as_py()
            upper_block_id = (math.isqrt(8 * pair_id + 1) - 1) // 2
            block_ids = sorted(
                {pair_id - upper_block_id * (upper_block_id + 1) // 2, upper_block_id}
            )
            blocks = [
                table.filter(pc.equal(table["_home"], block_id))
                for block_id in block_ids
            ]
            del buffered, table
            if all(map(len, blocks)):
                yield from function(blocks)

    pair_sql = "greatest(b, block) * (greatest(b, block) + 1) div 2 + least(b, block)"
    replicated = _replicate_to_blocks(
        df.withColumn("_home", df["block"]),
        f"transform(sequence(0, {n_blocks - 1}), b -> {pair_sql})",
    )
    return replicated.repartitionById(
        n_blocks * (n_blocks + 1) // 2, col("block").cast("int")
    ).mapInArrow(process_pair, schema)


def _replicate_to_blocks(df: DataFrame, blocks_sql: str) -> DataFrame:
    return df.withColumn("block", expr(f"explode({blocks_sql})"))
