"""Read and write a corpus as a single stream of token ids, stored in grammar-compressed shards.

``<path>/shards`` holds one Parquet row per shard of consecutive documents: the binary Re-Pair
``grammar`` of their token ids, their ``doc_ids`` and ``doc_lengths``, the partition id ``part`` (one per write
task) and the shard's token range ``part_start`` to ``part_stop`` within that partition. ``<path>/parts`` holds
each partition's start offset in the full stream; it is written last, so it also serves as a completion marker.
Writes use Spark's commit protocol, so they tolerate executor loss on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from pyspark.sql.types import StructType

from tabspark.llm.grammar import Grammar
from tabspark.llm.texts import (
    slice_by_size,
    list_array,
    list_values,
    lengths_to_offsets,
    sanitize_text,
)
from tabspark.llm.tokens import (
    BYTES_PER_CHUNK,
    END_ID,
    WordEncoder,
    ids_crc32,
    broadcast_encoder,
)
from tabspark.plans.batches import to_vector
from tabspark.plans.joins import lookup_join
from tabspark.plans.prefix_scan import with_running_sums
from tabspark.plans.workspace import materialize, estimate_scan_tasks

TOKENS_PER_SHARD = 2**18
ROW_GROUP_BYTES = 8 * 2**20
SHARDS_SCHEMA = "part int, part_start long, part_stop long, doc_ids array<long>, doc_lengths array<long>, grammar binary"
PARTS_SCHEMA = "part int, stream_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: WordEncoder,
    end_id: int = END_ID,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new directory in ascending ``doc_id`` order.

    Null and empty texts produce only ``end_id``. Duplicate rows are preserved, ties on ``doc_id`` are broken by
    text hash, and null ids sort first. A document longer than ``tokens_per_shard`` gets its own shard.
    Empty input produces an empty corpus. The texts are shuffled once.
    """
    spark = docs.sparkSession
    encode = broadcast_encoder(spark, encoder, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_offset = 0
        for batch in batches:
            for chunk_slice in slice_by_size(
                to_vector(pc.binary_length(batch["text"])), BYTES_PER_CHUNK
            ):
                chunk = batch[chunk_slice]
                encoded = encode(chunk["text"])
                for shard_slice in slice_by_size(
                    to_vector(encoded.value_lengths()), tokens_per_shard
                ):
                    ids, offsets = list_values(encoded[shard_slice])
                    yield pa.record_batch(
                        {
                            "part": chunk["part"][:1],
                            "part_start": [part_offset],
                            "part_stop": [part_offset + len(ids)],
                            "doc_ids": list_array(
                                chunk["doc_id"][shard_slice], [0, len(offsets) - 1]
                            ),
                            "doc_lengths": [np.diff(offsets)],
                            "grammar": [Grammar.of(ids).to_bytes()],
                        }
                    )
                    part_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    ordered = texts.repartitionByRange(estimate_scan_tasks(texts), "doc_id")
    ordered = ordered.withColumn("tie", xxhash64("text")).sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = ordered.select(
        spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(build_shards, SHARDS_SCHEMA)
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    shards.write.options(**write_options).parquet(f"{path}/shards", compression="none")

    token_counts = materialize(
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.max("part_stop").alias("n_tokens"))
    )
    parts = with_running_sums(
        token_counts, [col("part")], {"stream_stop": col("n_tokens")}
    )
    parts.selectExpr("part", "stream_stop - n_tokens AS stream_start").write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``with_ids=False`` omits ``ids`` but still decodes and checksums every document, so it can verify a corpus.
    """
    schema = StructType.fromDDL(
        f"doc_id long, start long, n_tokens long, ids_crc32 long{', ids array<int>' * with_ids}"
    )

    def decode_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(np.array(shard["doc_lengths"]))
            ids = list_array(Grammar.from_bytes(shard["grammar"]).expand(), offsets)
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["stream_start"] + shard["part_start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": ids_crc32(ids),
                "ids": ids,
            }
            yield pa.record_batch(columns).select(schema.names)

    return lookup_join(
        _read_shards(spark, path), _read_parts(spark, path), ["part"]
    ).mapInArrow(decode_docs, schema)


def read_token_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at stream offsets ``[start, stop)``, as one (``start``, ``ids``) row per overlapping shard.

    Other partitions are skipped using row-group statistics, and only the grammar rules covering the span are expanded.
    """

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            shard_start = shard["stream_start"] + shard["part_start"]
            ids = Grammar.from_bytes(shard["grammar"]).expand(
                start - shard_start, stop - shard_start
            )
            yield pa.record_batch(
                {
                    "start": [max(start, shard_start)],
                    "ids": list_array(ids, [0, len(ids)]),
                }
            )

    parts = _read_parts(spark, path).filter(col("stream_start") < stop)
    first, last = parts.select(
        F.max(when(col("stream_start") <= start, col("part"))), F.max("part")
    ).first()
    candidates = _read_shards(spark, path).filter(
        col("part").between(first or 0, last or 0)
    )
    overlap_expr = f"greatest(stream_start + part_start, {start}) < least(stream_start + part_stop, {stop})"
    shards = (
        lookup_join(candidates, parts, ["part"])
        .filter(overlap_expr)
        .select("stream_start", "part_start", "grammar")
    )
    return shards.mapInArrow(decode_spans, "start long, ids array<int>")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
