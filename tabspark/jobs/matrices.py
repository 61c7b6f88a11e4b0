"""Arithmetic on the sparse matrices in ``matrix_entries`` and the vectors in ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabspark.operators import matrices
from tabspark.operators.columns import union_results
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table


def matrix_calculator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-zero cells of A + B, A @ B and the transpose of A, and report B's mean, min and max."""
    entries = read_table(spark, data_dir, "matrix_entries")
    a_entries = _filter_matrix_entries(entries, "A")
    b_entries = _filter_matrix_entries(entries, "B")
    with OutputWriter(spark, "matrix_calculator", output_dir) as writer:
        writer.report(
            b_statistics=matrices.cell_stats(
                b_entries, "matrix_name", matrices.infer_square_size(entries)
            )
        )
    a_cells = matrices.sum_entries(a_entries)
    b_cells = matrices.sum_entries(b_entries)
    results = {
        "sum": matrices.add(a_entries, b_entries),
        "product": matrices.multiply(a_cells, b_cells),
        "transpose": matrices.transpose(a_cells),
    }
    return union_results(results, "operation")


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max of each matrix, including implicit zeros."""
    entries = read_table(spark, data_dir, "matrix_entries")
    return matrices.cell_stats(
        entries, "matrix_name", matrices.infer_square_size(entries)
    )


def matrix_reshape(spark: SparkSession, data_dir: str, *, factor: int = 3) -> DataFrame:
    """Pad matrix A to a multiple of ``factor`` and reshape it to ``factor`` times as many rows, with fewer columns."""
    entries = read_table(spark, data_dir, "matrix_entries")
    new_n_columns = max(1, -(-matrices.infer_square_size(entries) // factor))
    return matrices.reshape(
        matrices.sum_entries(_filter_matrix_entries(entries, "A")),
        new_n_columns * factor,
        new_n_columns,
    )


def random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a three-column matrix of uniform random integers from 1 to 9, with one row per stored matrix entry."""
    n_rows = read_table(spark, data_dir, "matrix_entries").count()
    return matrices.random_cells(spark, n_rows, n_columns=3, low=1, high=9)


def array_scalar_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the embeddings into indexed elements and compute ``v + 5`` and ``v * 2`` for each."""
    cells = matrices.explode_vector(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return cells.selectExpr("*", "v + 5 AS plus_five", "v * 2 AS doubled")


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``X.T @ X``, where each row of ``X`` is an embedding."""
    return matrices.gram(read_table(spark, data_dir, "embeddings"), "embedding")


def _filter_matrix_entries(entries: DataFrame, name: str) -> DataFrame:
    return entries.filter(col("matrix_name") == name)
