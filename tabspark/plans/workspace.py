"""Helpers for checkpointing, partition sizing and running Spark actions concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def choose_task_count(
    spark: SparkSession, n_rows: int, *, min_rows: int, max_rows: int
) -> int:
    """Return a task count of one per core, adjusted so that no task is far below ``min_rows`` or above ``max_rows``."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, target_tasks, math.ceil(n_rows / max_rows))


def get_parallelism(spark: SparkSession) -> int:
    """Return the core count. On a cluster, which may still scale up, use at least the shuffle partition count."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if _is_local_mode(spark)
        else max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_scan_tasks(scan_df: DataFrame) -> int:
    """Return a task count that uses all cores and keeps post-shuffle partitions as small as the file scan's."""
    return max(get_parallelism(scan_df.sparkSession), scan_df.rdd.getNumPartitions())


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores ahead of work that is expensive relative to its input size.

    Spark sizes partitions by bytes, so it would otherwise run such work in too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def repartition_if_small(scan_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a file scan only if it has so few partitions that cores may idle, e.g. with a single row group."""
    is_small = (
        scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(scan_df, *keys) if is_small else scan_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return the results in input order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
