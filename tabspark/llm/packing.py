"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston 1991).

Pieces of equal length are interchangeable, so packing is planned from the corpus's length histogram,
which has at most ``capacity`` entries. Each packing pattern is repeated for as long as enough pieces
remain. Pieces are then assigned to slots by their rank among pieces of the same length, so the
result is a single global packing that does not depend on partitioning.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from tabspark.llm.texts import (
    slice_by_size,
    list_array,
    list_values,
    segment_local_indices,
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
from tabspark.plans.bounded import collect_mapping, create_local_df
from tabspark.plans.prefix_scan import with_row_numbers
from tabspark.plans.workspace import materialize

CAPACITY = 1024
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_SLOT_SCHEMA = "length long, first_place long, last_place long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    encoder: WordEncoder,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of at most ``capacity`` tokens, one per row.

    Only a document's first piece can be shorter than ``capacity``. ``piece`` is zero-based, ``start`` is the
    token offset within the document and ``ids_crc32`` is a checksum of ``ids``. A null or empty text yields
    only ``end_id``, duplicate rows yield duplicate pieces, and other input columns are dropped.
    """
    encode = broadcast_encoder(docs.sparkSession, encoder, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                to_vector(pc.binary_length(batch["text"])), BYTES_PER_CHUNK
            ):
                yield _pieces(
                    batch["doc_id"][chunk], encode(batch["text"][chunk]), capacity
                )

    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with ``doc_id``, ``piece`` and ``length`` columns.

    Sequence ids start at 0, and pieces are laid out contiguously from offset 0. Duplicate rows each get
    their own slot, and empty input gives empty output. Raises an error if a length is null or outside
    1 to ``capacity``. If only the layout is needed, drop ``ids`` first to avoid shuffling it.
    """
    rows = materialize(
        pieces.select(
            col("length").cast("long"), "doc_id", "piece", struct("*").alias("row")
        )
    )
    histogram = collect_mapping(
        rows.groupBy("length").count(), capacity, "piece lengths"
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots = create_local_df(
        pieces.sparkSession, _slots(best_two_fit(histogram, capacity)), _SLOT_SCHEMA
    )

    ranked = with_row_numbers(rows, [col("doc_id"), col("piece")], by=["length"])
    assigned = ranked.join(broadcast(slots), "length").filter(
        "place BETWEEN first_place AND last_place"
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        expr("first_sequence + (place - first_place) div per_sequence AS sequence_id"),
        expr("first_offset + (place - first_place) % per_sequence * length AS offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Plan a packing from a length histogram, yielding each pattern (piece counts by length) and its repeat count.

    Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced
    by two unpacked pieces for as long as doing so reduces the unused space.
    """
    remaining = _RemainingPieces(histogram, capacity)
    while remaining.lengths:
        selected: list[int] = []
        free_space = capacity
        while length := remaining.longest_within(free_space):
            remaining.change(length, -1)
            selected.append(length)
            free_space -= length
        while free_space and (
            pair := remaining.tightest_two(
                above=selected[-1], within=selected[-1] + free_space
            )
        ):
            free_space += selected[-1] - sum(pair)
            remaining.change(selected.pop(), 1)
            for length in pair:
                remaining.change(length, -1)
            selected = sorted([*selected, *pair], reverse=True)
        pattern = Counter(selected)
        n_extra = min(
            int(remaining.counts[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining.change(length, -count * n_extra)
        yield pattern, 1 + n_extra


class _RemainingPieces:
    """Tracks unpacked pieces: ``counts`` by length, and the available ``lengths`` in ascending order."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.lengths: list[int] = np.flatnonzero(self.counts).tolist()

    def change(self, length: int, delta: int) -> None:
        if delta > 0 and not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if delta < 0 and not self.counts[length]:
            self.lengths.remove(length)

    def longest_within(self, max_length: int) -> int | None:
        n_fitting = bisect_right(self.lengths, max_length)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def tightest_two(self, above: int, within: int) -> tuple[int, int] | None:
        """Return the pair of piece lengths with the largest sum in ``(above, within]``, or None.

        Ties are broken to save short pieces for filling later gaps.
        """
        lengths = np.flatnonzero(self.counts[:within])
        shorter = np.flatnonzero(2 * lengths <= within)
        longer = np.searchsorted(lengths, within - lengths[shorter], "right") - 1
        sums = (lengths[shorter] + lengths[longer]) * (
            (longer > shorter) | (self.counts[lengths[shorter]] > 1)
        )
        if sums.max(initial=0) <= above:
            return None
        best = np.flatnonzero(sums == sums.max())[-1]
        return int(lengths[longer[best]]), int(lengths[shorter[best]])


def _pieces(doc_ids: pa.Array, encoded: pa.ListArray, capacity: int) -> pa.RecordBatch:
    values, offsets = list_values(encoded)
    n_tokens = np.diff(offsets)
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = segment_local_indices(n_pieces)
    stop = (
        n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    ids = list_array(values, np.append(offsets[doc_indices] + start, len(values)))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids_crc32": ids_crc32(ids),
            "ids": ids,
        }
    )


def _slots(plan: Iterator[tuple[Counter[int], int]]) -> Iterator[tuple[int, ...]]:
    """Convert the plan to ``_SLOT_SCHEMA`` rows that map each length's rank ranges to ranges of sequences."""
    n_assigned: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, n_assigned[length] + 1, n_assigned[
                length
            ] + count * n_sequences, count, first_sequence, offset
            n_assigned[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
