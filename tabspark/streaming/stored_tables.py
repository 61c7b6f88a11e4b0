"""Idempotent Parquet sinks for streaming queries.

Each micro-batch is written to its own partition directory, which is overwritten on replay. The cost of
a batch therefore scales with the rows it changes, not with the size of the table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tabspark.functions.sql_text import quoted
from tabspark.plans.bounded import create_local_df
from tabspark.sources.paths import glob_paths
from tabspark.streaming.arrivals import process_available_batches


def write_batch(path: str, rows: DataFrame, batch_no: int) -> None:
    """Write a micro-batch to its ``batch_no`` partition, overwriting any previous attempt."""
    rows.write.parquet(f"{path}/batch_no={batch_no}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return all stored rows with their ``batch_no``, or an empty DataFrame if no batch has been written yet."""
    batch_schema = f"{schema}, batch_no bigint"
    try:
        return spark.read.schema(batch_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_local_df(spark, [], batch_schema)


def update_stored_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Incrementally update a stored streaming aggregate and return its latest snapshot.

    Each micro-batch writes its updated rows to ``changes``. Once all available data is processed, the new
    batches are upserted into the previous snapshot and published as ``snapshots/<number of batches>``, a plain
    table with one row per key. Published snapshots are immutable, so concurrent readers are unaffected. There
    is no watermark, so late-arriving rows always update their key.
    """
    spark = agg_df.sparkSession
    changes_dir = f"{output_dir}/changes"
    snapshots_dir = f"{output_dir}/snapshots"
    process_available_batches(
        agg_df, partial(write_batch, changes_dir), f"{output_dir}/progress", "update"
    )
    reader = spark.read.schema(agg_df.schema)
    n_batches = 1 + _get_max_path_number(spark, f"{changes_dir}/batch_no=*")
    n_published = _get_max_path_number(spark, f"{snapshots_dir}/*/_SUCCESS")
    if n_published < n_batches:
        df = read_batches(spark, changes_dir, agg_df.schema.toNullable().toDDL())
        df = df.filter(col("batch_no") >= n_published)
        if n_published > 0:
            df = df.union(
                reader.parquet(f"{snapshots_dir}/{n_published}").withColumn(
                    "batch_no", lit(-1)
                )
            )
        value_cols = [quoted(name) for name in agg_df.columns if name not in keys]
        latest_df = df.groupBy(*map(quoted, keys)).agg(
            max_by(struct(*value_cols), "batch_no").alias("latest")
        )
        latest_df.select(*map(quoted, keys), "latest.*").write.parquet(
            f"{snapshots_dir}/{n_batches}", mode="overwrite"
        )
    return reader.parquet(f"{snapshots_dir}/{n_batches}")


def _get_max_path_number(spark: SparkSession, pattern: str) -> int:
    """Extract the last integer from each matching path and return the maximum, or -1 if no path matches."""
    return max(
        (int(re.findall("[0-9]+", path)[-1]) for path in glob_paths(spark, pattern)),
        default=-1,
    )
