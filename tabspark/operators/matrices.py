"""Sparse matrices in zero-indexed coordinate (COO) format ``(i, j, v)``. Missing cells are 0.

Integer results are exact: sums use 38-digit decimals, and 64-bit overflow raises an error
whether or not the session uses ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod, posexplode

from tabspark.functions.hashing import DEFAULT_SEED, seeded_hash
from tabspark.functions.sql_text import named
from tabspark.plans.batches import to_vector
from tabspark.plans.joins import salted_join
from tabspark.plans.workspace import materialize, choose_task_count

CELLS_PER_TASK = 10_000_000
# Joining a column with a row yields their cross product, so salt at a much lower threshold than other joins.
ENTRIES_PER_PIECE = 2_000


def sum_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the entries of each cell, treating null as 0, and keep only nonzero cells."""
    totals = (
        entries.filter("v != 0")
        .groupBy(*by, "i", "j")
        .agg(expr("try_cast(try_sum(CAST(v AS decimal(38, 0))) AS bigint) AS v"))
    )
    overflow = (
        "raise_error(concat('Matrix cell (', i, ', ', j, ') does not fit in 64 bits'))"
    )
    return totals.withColumn("v", expr(f"coalesce(v, {overflow})")).filter("v != 0")


def add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two matrices element-wise."""
    return sum_entries(left.select("i", "j", "v").union(right.select("i", "j", "v")))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap the rows and columns of a matrix."""
    return cells.selectExpr("j AS i", "i AS j", "v")


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices. Skewed columns of ``left`` and rows of ``right`` are salted across tasks."""
    columns = materialize(left.selectExpr("i", "j AS k", "v AS a"))
    rows = materialize(right.selectExpr("i AS k", "j", "v AS b"))
    products = salted_join(columns, rows, ["k"], rows_per_salt=ENTRIES_PER_PIECE)
    return sum_entries(
        products.selectExpr(
            "i", "j", "CAST(a AS decimal(19, 0)) * CAST(b AS decimal(19, 0)) AS v"
        )
    )


def reshape(cells: DataFrame, n_columns: int, new_n_columns: int) -> DataFrame:
    """Reshape the matrix to ``new_n_columns`` columns, preserving row-major order."""
    flat_index = f"(CAST(i AS decimal(19, 0)) * {n_columns}BD + j)"
    width = f"{new_n_columns}BD"
    return cells.selectExpr(
        f"{flat_index} div {width} AS i", f"bigint({flat_index} % {width}) AS j", "v"
    )


def infer_square_size(entries: DataFrame) -> int:
    """Return the dimension of the smallest square matrix that holds all entries."""
    max_index = entries.agg(F.max(greatest("i", "j"))).first()[0]
    return 0 if max_index is None else max_index + 1


def cell_stats(entries: DataFrame, name_col: str, size: int) -> DataFrame:
    """Compute the mean, min and max of each named ``size`` x ``size`` matrix, including implicit zeros."""
    cells = sum_entries(entries, [name_col]).select(name_col, "v")
    placeholder_rows = entries.select(name_col, lit(None).cast("bigint"))
    n_cells = f"{size * size}BD"
    implicit_zero = f"if(count(v) < {n_cells}, 0L, NULL)"
    return (
        cells.union(placeholder_rows)
        .groupBy(name_col)
        .agg(
            expr(f"bigint({size}BD) AS side"),
            expr("count(v) AS n_nonzero"),
            expr(
                f"double(coalesce(sum(CAST(v AS decimal(38, 0))), 0)) / double({n_cells}) AS mean_value"
            ),
            expr(f"least(min(v), {implicit_zero}) AS min_value"),
            expr(f"greatest(max(v), {implicit_zero}) AS max_value"),
        )
    )


def random_cells(
    spark: SparkSession,
    n_rows: int,
    n_columns: int,
    low: int,
    high: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a dense matrix of uniform integers in ``[low, high]`` by hashing each cell's position."""
    n_cells = n_rows * n_columns
    n_tasks = choose_task_count(
        spark, n_cells, min_rows=CELLS_PER_TASK // 1000, max_rows=CELLS_PER_TASK
    )
    value = pmod(seeded_hash(col("id"), seed=seed), lit(high - low + 1)) + low
    return spark.range(n_cells, numPartitions=n_tasks).select(
        expr(f"id div {n_columns} AS i"),
        expr(f"id % {n_columns} AS j"),
        value.cast("int").alias("v"),
    )


def explode_vector(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Explode an array column into one row per element: the id, position ``j`` and value ``v`` as a double."""
    return df.select(
        named(id_col),
        posexplode(named(vector_col).cast("array<double>")).alias("j", "v"),
    )


def gram(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the dense Gram matrix X^T X, where the vectors are the rows of X. Missing elements count as 0.

    Each task aggregates its partition locally, so only one small square matrix per task is shuffled.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            rows = _pad_with_zeros(batch["vector"])
            width = rows.shape[1]
            total = np.pad(total, (0, max(0, width - len(total))))
            total[:width, :width] += rows.T @ rows
        i, j = np.indices(total.shape, dtype=np.int32)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    vectors = df.select(named(vector_col).cast("array<double>").alias("vector")).filter(
        "vector IS NOT NULL"
    )
    return (
        vectors.mapInArrow(compute_partial_gram, "i int, j int, v double")
        .groupBy("i", "j")
        .agg(F.sum("v").alias("v"))
    )


def _pad_with_zeros(vectors: pa.ListArray) -> np.ndarray:
    lengths = to_vector(pc.list_value_length(vectors))
    rows = np.zeros((len(vectors), lengths.max(initial=0)))
    elements = to_vector(vectors.flatten())
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.where(
        np.isfinite(elements), elements, 0.0
    )
    return rows
