"""Count the columns and records of an RFC 4180 file of any size by reading chunks in parallel.

Whether a chunk starts inside a quoted field depends on all preceding chunks. Statistics are therefore
computed for both cases, and the parity of the cumulative quote count selects the correct one.
"""

from __future__ import annotations

import codecs
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabspark.plans.prefix_scan import with_running_sums
from tabspark.plans.workspace import materialize, choose_task_count
from tabspark.sources.file_tree import resolve_filesystem
from tabspark.sources.paths import qualify_path

BYTES_PER_CHUNK = 16 * 2**20
CHUNKS_PER_TASK = 8
CHUNK_STATS_SCHEMA = "start long, n_quotes long, ways array<struct<n_records: long, commas_before: long, commas_in_first: long>>"


def csv_shape(
    spark: SparkSession,
    root: str,
    location: str,
    bytes_per_chunk: int = BYTES_PER_CHUNK,
) -> tuple[int, int]:
    """Return the header field count and data record count, ignoring a byte-order mark and empty lines."""
    filesystem, base = resolve_filesystem(qualify_path(spark, root))
    path = posixpath.join(base, location)
    with filesystem.open_input_file(path) as file:
        size = file.size()
        bom_size = len(codecs.BOM_UTF8) * (
            file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        )
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_STATS_SCHEMA))

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with filesystem.open_input_file(path) as source:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                prev_byte = b"\n" if start == bom_size else source.read_at(1, start - 1)
                chunk = np.frombuffer(
                    prev_byte
                    + source.read_at(min(bytes_per_chunk, size - start), start),
                    np.uint8,
                )
                yield pa.RecordBatch.from_pylist(
                    [{"start": start, **_compute_chunk_stats(chunk)}], schema
                )

    n_tasks = choose_task_count(
        spark, size // bytes_per_chunk + 1, min_rows=1, max_rows=CHUNKS_PER_TASK
    )
    stats_df = materialize(
        spark.range(bom_size, size, bytes_per_chunk, n_tasks).mapInArrow(
            scan_chunks, CHUNK_STATS_SCHEMA
        )
    )
    quote_counts_df = with_running_sums(
        stats_df, [col("start")], {"quotes": col("n_quotes")}
    )
    resolved_df = materialize(
        quote_counts_df.selectExpr(
            "start", "inline(array(ways[int((quotes - n_quotes) % 2)]))"
        )
    )
    record_counts_df = with_running_sums(
        resolved_df, [col("start")], {"records": col("n_records")}
    )
    header_commas = "CASE records - n_records WHEN 0 THEN commas_in_first WHEN 1 THEN commas_before END"
    n_commas, n_records = record_counts_df.selectExpr(
        f"sum({header_commas})", "sum(n_records)"
    ).first()
    return (n_commas + 1, n_records - 1) if n_records else (0, 0)


def _compute_chunk_stats(chunk: np.ndarray) -> dict[str, object]:
    """Compute counts for both start states: outside and inside quotes. Byte 0 is the previous chunk's last byte."""
    is_quote = chunk[1:] == ord('"')
    is_newline = (chunk == ord("\n")) | (chunk == ord("\r"))
    quote_parity = np.logical_xor.accumulate(is_quote) ^ is_quote
    state_stats = []
    for is_unquoted in (~quote_parity, quote_parity):
        starts = np.flatnonzero(is_unquoted & is_newline[:-1] & ~is_newline[1:])
        commas = np.flatnonzero(is_unquoted & (chunk[1:] == ord(",")))
        n_before, n_through_first = np.searchsorted(
            commas, [*starts[:2], len(chunk), len(chunk)][:2]
        ).tolist()
        state_stats.append(
            {
                "n_records": len(starts),
                "commas_before": n_before,
                "commas_in_first": n_through_first - n_before,
            }
        )
    return {"n_quotes": int(is_quote.sum()), "ways": state_stats}
