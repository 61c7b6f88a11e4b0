"""Read a landing directory as a stream and process all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def process_available_batches(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str,
) -> None:
    """Pass all data that has arrived since the last run to ``sink`` in micro-batches, then stop.

    Offsets and state are stored in ``checkpoint_dir``. After a failure, the last batch is replayed with
    the same batch number, so a sink that keys its writes by batch number gets exactly-once semantics.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(sink).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
