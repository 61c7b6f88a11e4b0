"""Byte-level BPE tokenizer built from merge ranks, with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged pair by pair using a heap over a linked list of their bytes, which takes O(n log n) time even
for multi-megabyte pre-tokens. Token ids match tiktoken's for the same ranks.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabspark.functions.sql_text import named
from tabspark.llm.perfect_hash import PerfectHash
from tabspark.llm.texts import (
    binary_array,
    flatten_bytes,
    list_array,
    list_values,
    map_values,
    lengths_to_offsets,
    struct_array,
    sanitize_text,
    with_fields,
)
from tabspark.llm.tokens import (
    BYTES_PER_CHUNK,
    WordEncoder,
    broadcast_encoder,
    with_token_ids,
)
from tabspark.plans.batches import to_vector

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe(WordEncoder):
    """Byte-level BPE tokenizer in which a token's id is also its merge rank. There are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        super().__init__()
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = pattern
        self._whole = PerfectHash(list(ranks))
        self._id_by_slot = np.zeros(len(ranks), np.int32)
        self._id_by_slot[self._whole.find(list(ranks))] = list(ranks.values())

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def with_ids(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of the full ``text``, without a shuffle. Null or empty text yields no tokens."""
        return with_token_ids(docs, self)

    def with_decoded(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Null yields empty bytes; an unknown id raises an error."""
        return df.withColumn(
            "decoded", map_values(self._decoder(), named("ids"), "binary")
        )

    def with_round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``decoded`` in a single UDF, using one Python worker per task instead of two."""
        encode = broadcast_encoder(docs.sparkSession, self)
        decode = self._decoder()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return struct_array(ids=ids, decoded=decode(ids))

        output_schema = "ids array<int>, decoded binary"
        return with_fields(
            docs,
            map_values(
                encode_and_decode, sanitize_text(), output_schema, BYTES_PER_CHUNK
            ),
            output_schema,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Encode word by word only with the default pattern; other patterns may match across word boundaries.
        return (
            super().encode(texts)
            if self._pattern == SPLIT_PATTERN
            else self.encode_each(texts)
        )

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        matches = list(map(regex.compile(self._pattern).findall, to_vector(texts)))
        pre_tokens = [
            match.encode() for text_matches in matches for match in text_matches
        ]
        slots = self._whole.find(pre_tokens)
        vocab_ids = np.where(slots < 0, -1, self._id_by_slot[slots]).tolist()
        ids = pa.array(
            [
                [vocab_id] if vocab_id >= 0 else self._merged(pre_token)
                for pre_token, vocab_id in zip(pre_tokens, vocab_ids)
            ],
            pa.list_(pa.int32()),
        )
        return list_array(
            ids.values,
            to_vector(ids.offsets)[
                lengths_to_offsets(np.array([*map(len, matches)], np.int64))
            ],
        )

    def _decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        token_by_id = {rank: token for token, rank in self._ranks.items()}
        vocab = pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary())

        def decode(ids: pa.ListArray) -> pa.Array:
            tokens = vocab.take(ids.flatten())
            if tokens.null_count:
                raise ValueError("An id is not in the vocabulary")
            data, offsets = flatten_bytes(tokens)
            return binary_array(data, offsets[list_values(ids)[1]])

        return decode

    def _merged(self, pre_token: bytes) -> list[int]:
        """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids.

        Segments are indexed by start offset; ``end`` and ``previous`` form a doubly linked list. The heap
        holds candidate pairs as (rank, start, middle, stop), and stale entries are skipped when popped.
        """
        get_rank = self._ranks.get
        n_bytes = len(pre_token)
        end = list(range(1, n_bytes + 1))
        previous = list(range(-1, n_bytes))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(n_bytes - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, stop = heappop(heap)
            if end[start] != middle or end[middle] != stop:
                continue
            end[start], end[middle], previous[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(pre_token[previous[start] : stop])) is not None
            ):
                heappush(heap, (rank, previous[start], start, stop))
            if (
                stop < n_bytes
                and (rank := get_rank(pre_token[start : end[stop]])) is not None
            ):
                heappush(heap, (rank, start, stop, end[stop]))
        return [
            get_rank(pre_token[start:stop]) for start, stop in enumerate(end) if stop
        ]
