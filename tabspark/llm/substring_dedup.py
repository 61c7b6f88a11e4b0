"""Substring deduplication: remove passages found in an earlier document, using a count-min sketch as a prefilter.

A fixed-size sketch would saturate and flag every window, so the sketch scales with the corpus. It is
sharded by window hash and stays on the executors. Documents are hash-partitioned into blocks of a few
megabytes; each block sends each shard one message per pass and receives one bit per window.

1. Each block builds a sketch of its windows. Each shard merges its part of these sketches and flags windows
   estimated to occur in at least two documents. Count-min never underestimates, so there are no false negatives.
2. Only these candidates are sent again, with their full digest and minimum document id within the block. Each
   shard groups them exactly and flags those that occur in an earlier document in another block.
3. Each block removes the words covered by duplicate windows.

A block sends each distinct window once, so a passage shared by most documents does not become a hot key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabspark.functions.sql_text import named
from tabspark.llm.texts import (
    WordSpans,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    segment_local_indices,
    run_starts,
    span_hashes,
    struct_array,
)
from tabspark.plans.batches import splitmix64, to_vector
from tabspark.plans.workspace import get_parallelism

WINDOW_WORDS = 50
BYTES_PER_BLOCK = 3 * 2**20
BLOCKS_PER_SHARD = 6
# Above this many shards, each task processes several sequentially, holding only one in memory at a time.
MAX_TASKS = 100_000
SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 3
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
_FLAGS_SCHEMA = "block int, shard int, n_windows long, flags binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bytes_per_block: int = BYTES_PER_BLOCK
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input using digests of at least 96 bits. Matched words and their
    trailing whitespace are removed from ``text``, which is otherwise unchanged. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (word positions, stop exclusive). All rows are returned: null
    texts stay null, texts shorter than a window are unchanged, and empty input gives empty output. Rows with
    the same ``doc_id`` are not deduplicated against each other, and null ids sort last.

    A worker needs about 40 times ``bytes_per_block`` of memory. For terabyte-scale input, raise it as far as
    memory allows: fewer, larger messages avoid most of the per-row overhead.
    """
    n_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        get_parallelism(docs.sparkSession),
        math.ceil(n_bytes / bytes_per_block / BLOCKS_PER_SHARD),
    )
    n_blocks = n_shards * max(1, math.ceil(n_bytes / bytes_per_block / n_shards))

    def group_by(key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(min(n_shards, MAX_TASKS), key).groupBy(key)

    def build_sketch(block: pa.Table) -> pa.Table:
        return _Windows.of(block, window, n_shards).sketch()

    def get_candidates(block: pa.Table, flags: pa.Table) -> pa.Table:
        return _Windows.of(block, window, n_shards).suspects(_unpack_flags(flags))

    def deduplicate(block: pa.Table, flags: pa.Table) -> pa.Table:
        windows = _Windows.of(block, window, n_shards)
        return _remove_covered_words(
            block, windows.words, windows.repeated_starts(_unpack_flags(flags)), window
        )

    schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in schema.names
    ]
    rows = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(F.col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_id"),
        make_valid_utf8(F.col("text").cast("string")).alias("text"),
        struct(*map(named, passthrough_cols)).alias("row"),
    )
    # All three passes reuse the same shuffle files.
    blocks = group_by("block", rows)
    sketches = blocks.applyInArrow(
        build_sketch, "block int, shard int, cells binary, counts binary"
    )
    candidate_flags = group_by("shard", sketches).applyInArrow(
        _flag_candidate_duplicates, _FLAGS_SCHEMA
    )
    candidates = blocks.cogroup(group_by("block", candidate_flags)).applyInArrow(
        get_candidates,
        "block int, shard int, cells binary, digests binary, first_docs binary, n_windows long, flags binary",
    )
    dup_flags = group_by("shard", candidates).applyInArrow(
        _flag_confirmed_duplicates, _FLAGS_SCHEMA
    )
    deduped = blocks.cogroup(group_by("block", dup_flags)).applyInArrow(
        deduplicate, StructType([rows.schema["row"], *schema])
    )

    output_cols = [
        name
        for name in docs.columns
        if name in passthrough_cols or name.lower() == "text"
    ]
    return deduped.select(
        *[
            F.col("row")[name].alias(name) if name in passthrough_cols else name
            for name in output_cols
        ],
        *schema.names[1:],
    )


def count_min_estimates(
    cells: np.ndarray, counts: np.ndarray, width: int, depth: int = SKETCH_DEPTH
) -> np.ndarray:
    """Merge sparse sketches and return each entry's estimated count, an upper bound on its true count.

    Each 32-bit hash in ``cells`` maps to one counter in each of the sketch's ``depth`` rows.
    """
    estimates = np.full(len(cells), 2**32 - 1, np.uint32)
    counts = counts.astype(np.uint32)
    for multiplier in splitmix64(np.arange(depth)).astype(np.uint32) | 1:
        columns = ((cells * multiplier).astype(np.int64) * width) >> 32
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, columns, counts)
        np.minimum(estimates, counters[columns], out=estimates)
    return estimates


@dataclass(frozen=True)
class _Windows:
    """The sliding word windows of one block, sorted by hash so that the order is the same in every pass.

    ``starts``, ``docs`` and ``is_first`` have one entry per occurrence; the other arrays have one per distinct window.
    """

    block: int
    words: WordSpans
    starts: np.ndarray
    docs: np.ndarray
    is_first: np.ndarray
    shards: np.ndarray
    cells: np.ndarray
    digests: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int, n_shards: int) -> _Windows:
        words = WordSpans.of(block["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = np.repeat(words.offsets[:-1], n_windows) + segment_local_indices(
            n_windows
        )
        word_hashes = words.hashes()
        hashes, digests = (
            span_hashes(word_hashes, starts, starts + window, seed) for seed in (0, 1)
        )
        order = _argsort_hash_pairs(hashes, digests)
        hashes = hashes[order]
        digests = digests[order]
        doc_ids = np.repeat(to_vector(block["doc_id"]), n_windows)[order]
        is_first = run_starts(hashes, digests)
        first_indices = np.flatnonzero(is_first)
        hashes = hashes[first_indices]
        return cls(
            block=block["block"][0].as_py(),
            words=words,
            starts=starts[order],
            docs=doc_ids,
            is_first=is_first,
            shards=((hashes >> 32) * n_shards >> 32).astype(np.int32),
            cells=hashes.astype(np.uint32),
            digests=digests[first_indices],
            first_docs=_min_per_run(doc_ids, is_first),
        )

    def sketch(self) -> pa.Table:
        """Build the block's sparse sketch of document counts per window, capped at two."""
        counts = np.ones(len(self.cells), np.uint8)
        window_ids = np.cumsum(self.is_first) - 1
        counts[window_ids[self.docs > self.first_docs[window_ids]]] = 2
        keys, offsets = self._addresses()
        return pa.table(
            keys
            | {
                "cells": binary_array(self.cells, offsets),
                "counts": binary_array(counts, offsets),
            }
        )

    def suspects(self, is_candidate: np.ndarray) -> pa.Table:
        """Return the candidates' full digests and minimum document ids, with a bitmask locating them in the block."""
        keys, offsets = self._addresses()
        indices = np.flatnonzero(is_candidate)
        payload = {
            "cells": self.cells,
            "digests": self.digests,
            "first_docs": self.first_docs,
        }
        payload = {
            name: binary_array(col[indices], np.searchsorted(indices, offsets))
            for name, col in payload.items()
        }
        return pa.table(keys | payload | _pack_flag_columns(is_candidate, offsets))

    def repeated_starts(self, is_cross_block_dup: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of windows found in an earlier document, in this block or another."""
        window_ids = np.cumsum(self.is_first) - 1
        return np.sort(
            self.starts[
                is_cross_block_dup[window_ids]
                | (self.docs > self.first_docs[window_ids])
            ]
        )

    def _addresses(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        shard_starts = np.flatnonzero(run_starts(self.shards))
        keys = {
            "block": np.full(len(shard_starts), self.block, np.int32),
            "shard": self.shards[shard_starts],
        }
        return keys, np.append(shard_starts, len(self.shards))


def _flag_candidate_duplicates(sketches: pa.Table) -> pa.Table:
    cells = flatten_bytes(sketches["cells"])[0].view(np.uint32)
    counts, offsets = flatten_bytes(sketches["counts"])
    flags = (
        count_min_estimates(cells, counts, width=COUNTERS_PER_WINDOW * len(cells)) > 1
    )
    return pa.table(
        {"block": sketches["block"], "shard": sketches["shard"]}
        | _pack_flag_columns(flags, offsets)
    )


def _flag_confirmed_duplicates(suspects: pa.Table) -> pa.Table:
    dtypes = {"cells": np.uint32, "digests": np.uint64, "first_docs": np.int64}
    cells, digests, doc_ids = (
        flatten_bytes(suspects[name])[0].view(dtype) for name, dtype in dtypes.items()
    )
    order = _argsort_hash_pairs(digests, cells)
    is_first = run_starts(digests[order], cells[order])
    is_duplicate = np.zeros(len(doc_ids), bool)
    is_duplicate[order] = (
        doc_ids[order] > _min_per_run(doc_ids[order], is_first)[np.cumsum(is_first) - 1]
    )
    flags = _unpack_flags(suspects)
    flags[np.flatnonzero(flags)] = is_duplicate
    offsets = lengths_to_offsets(to_vector(suspects["n_windows"]))
    return pa.table(
        {"block": suspects["block"], "shard": suspects["shard"]}
        | _pack_flag_columns(flags, offsets)
    )


def _remove_covered_words(
    block: pa.Table, words: WordSpans, window_starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the words covered by the given windows from each row. ``window_starts`` must be in ascending order."""
    row_indices = np.searchsorted(words.offsets, window_starts, "right") - 1
    is_start = run_starts(row_indices)
    is_start[1:] |= np.diff(window_starts) > window
    starts = window_starts[is_start]
    stops = window_starts[np.roll(is_start, -1)] + window
    row_indices = row_indices[is_start]
    span_offsets = np.searchsorted(row_indices, np.arange(block.num_rows + 1))

    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops],
        words.text_offsets[row_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    texts = binary_array(
        words.data[keep_mask],
        words.text_offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    )
    spans = struct_array(
        start=starts - words.offsets[row_indices],
        stop=stops - words.offsets[row_indices],
    )
    return pa.table(
        {
            "row": block["row"],
            "text": pc.if_else(
                to_vector(block["text"].is_valid()), texts.cast(pa.string()), None
            ),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
            "removed_spans": list_array(spans, span_offsets),
        }
    )


def _argsort_hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the indices that sort hash pairs. Sorting by the first alone is much faster and nearly always enough."""
    order = np.argsort(first)
    ties = np.flatnonzero(~run_starts(first[order]))
    return (
        order
        if (second[order[ties]] == second[order[ties - 1]]).all()
        else np.lexsort((second, first))
    )


def _min_per_run(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    minimums = values[is_first]
    tail_indices = np.flatnonzero(~is_first)
    np.minimum.at(
        minimums,
        tail_indices - np.arange(1, len(tail_indices) + 1),
        values[tail_indices],
    )
    return minimums


def _pack_flag_columns(flags: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
    packed = [
        np.packbits(flags[start:stop]).tobytes()
        for start, stop in zip(offsets, offsets[1:])
    ]
    return {"n_windows": np.diff(offsets), "flags": pa.array(packed, pa.binary())}


def _unpack_flags(messages: pa.Table) -> np.ndarray:
    """Unpack and concatenate the messages' flags in ascending shard order."""
    rows = messages.select(["shard", "n_windows", "flags"]).sort_by("shard").to_pylist()
    unpacked = [
        np.unpackbits(np.frombuffer(row["flags"], np.uint8), count=row["n_windows"])
        for row in rows
    ]
    return np.concatenate([np.zeros(0, np.uint8), *unpacked]).view(bool)
