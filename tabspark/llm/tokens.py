"""Text tokenization with a per-worker cache, so that each distinct word is encoded once."""

from __future__ import annotations

import os
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabspark.llm.texts import (
    binary_array,
    flatten_bytes,
    limit_arrow_batches,
    list_array,
    list_values,
    map_values,
    lengths_to_offsets,
    sanitize_text,
)
from tabspark.plans.batches import to_vector

END_ID = 2
BYTES_PER_CHUNK = 3 * 2**20
MAX_REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_BATCH = 256
PLAIN_WORD_PATTERN = r"\A \pL+\z"
# The characters that byte-level and SentencePiece vocabularies use for a word's leading space.
WORD_START_MARKERS = ("\u0120", "\u2581")
# Edge cases used to check that word-by-word and whole-text tokenization produce the same ids.
PROBE_TEXT = "It's  a test,\tisn't it...  \n\n  Déjà vu. A.B.C, 3.14 x.,y a-b c/d(e) 1,000\r\nΟΔΟΣ. 東京 é   a!\nb.\n\n(end) "


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


class WordEncoder(ABC):
    """Encodes texts word by word, using a size-bounded LRU cache of encoded words."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text independently, bypassing the word cache."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, offsets = _split_at_pretoken_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(ids.values, to_vector(ids.offsets)[offsets])

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, value_set=words)
        is_hit = to_vector(word_indices.is_valid())
        hit_indices = to_vector(word_indices.drop_null())
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_ids = self.encode_each(words.filter(is_miss).cast(pa.string()))
        take_indices = len(hit_indices) + np.cumsum(is_miss) - 1
        take_indices[hit_indices] = np.arange(len(hit_indices))
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids]).take(take_indices)

        all_words = pa.concat_arrays([words, self._words.filter(~is_hit)])
        all_ids = pa.concat_arrays([ids, self._ids.filter(~is_hit)])
        cumulative_bytes = (
            flatten_bytes(all_words)[1]
            + 4 * to_vector(all_ids.offsets)
            + 8 * np.arange(len(all_ids) + 1)
        )
        n_cached = (
            int(np.searchsorted(cumulative_bytes, MAX_REMEMBERED_BYTES, "right")) - 1
        )
        self._words, self._ids = all_words[:n_cached], all_ids[:n_cached]
        return ids


class HuggingFaceEncoder(WordEncoder):
    """Encoder backed by a ``tokenizers`` JSON file. Special tokens are neither added nor recognized in the input."""

    def __init__(self, path: str | Path) -> None:
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")
        self._parsed: tuple[Tokenizer, np.ndarray] | None = None
        self._splits_at_words = True
        expected_ids = (
            self._loaded()[0].encode(PROBE_TEXT, add_special_tokens=False).ids
        )
        self._splits_at_words = (
            self.encode(pa.array([PROBE_TEXT]))[0].as_py() == expected_ids
        )

    def __getstate__(self) -> dict:
        return vars(self) | {"_parsed": None}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            super().encode(texts) if self._splits_at_words else self.encode_each(texts)
        )

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text. Plain words are concatenated to halve tokenizer time, then split at word-boundary tokens."""
        tokenizer, is_boundary = self._loaded()
        is_plain = (
            to_vector(pc.match_substring_regex(texts, PLAIN_WORD_PATTERN))
            & self._splits_at_words
        )
        joined = [
            "".join(batch) for batch in _iter_text_batches(texts.filter(is_plain))
        ]
        ids = _flatten_ids(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in joined
        )
        bounds = np.flatnonzero(is_boundary[ids])
        lengths = (
            np.diff(bounds, prepend=-1)
            if _get_end_of_word_suffix(tokenizer)
            else np.diff(bounds, append=len(ids))
        )
        if len(lengths) != is_plain.sum() or lengths.sum() != len(ids):
            is_plain, ids, lengths = np.zeros_like(is_plain), ids[:0], lengths[:0]

        chunks = [list_array(ids, lengths_to_offsets(lengths))]
        for batch in _iter_text_batches(texts.filter(~is_plain)):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                _flatten_ids([encoding.word_ids]), minlength=len(batch)
            )
            chunks.append(
                list_array(_flatten_ids([encoding.ids]), lengths_to_offsets(lengths))
            )
        take_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(chunks).take(take_indices)

    def _loaded(self) -> tuple[Tokenizer, np.ndarray]:
        """Lazily load the tokenizer and a mask of ids that end a word (or start one, without an end-of-word suffix)."""
        if self._parsed is None:
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            vocabulary = tokenizer.get_vocab()
            suffix = _get_end_of_word_suffix(tokenizer)
            is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
            for token, token_id in vocabulary.items():
                is_boundary[token_id] = (
                    token.endswith(suffix)
                    if suffix
                    else token.startswith(WORD_START_MARKERS)
                )
            self._parsed = tokenizer, is_boundary
        return self._parsed


def broadcast_encoder(
    spark: SparkSession, encoder: WordEncoder, end_id: int | None = None
) -> Callable[[pa.Array], pa.ListArray]:
    """Broadcast the encoder and return an executor-side function that encodes texts and appends ``end_id``, if given.

    The broadcast is about the size of the vocabulary. Each worker deserializes the encoder once and
    reuses its word cache across tasks, and executors do not need access to the vocabulary file.
    """
    limit_arrow_batches(spark)
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(encoder)})

    def encode(texts: pa.Array) -> pa.ListArray:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cloudpickle.loads(broadcast.value["pickled"])
        encoded = broadcast.value["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        if end_id is None:
            return encoded
        ids, offsets = list_values(encoded)
        return list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


def with_token_ids(
    docs: DataFrame, encoder: WordEncoder, end_id: int | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, followed by ``end_id`` if given. No shuffle."""
    encode = broadcast_encoder(docs.sparkSession, encoder, end_id)
    return docs.withColumn(
        "ids", map_values(encode, sanitize_text(), "array<int>", BYTES_PER_CHUNK)
    )


def ids_crc32(ids: pa.ListArray) -> pa.Array:
    """Compute the CRC-32 of each array, serialized as little-endian unsigned 32-bit integers."""
    values, offsets = list_values(ids)
    values, offsets = values.astype("<u4"), offsets.tolist()
    return pa.array(
        [zlib.crc32(values[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def _get_end_of_word_suffix(tokenizer: Tokenizer) -> str | None:
    return getattr(tokenizer.model, "end_of_word_suffix", None)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    return (
        to_vector(texts[start : start + WORDS_PER_BATCH]).tolist()
        for start in range(0, len(texts), WORDS_PER_BATCH)
    )


def _flatten_ids(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), np.int32)


def _split_at_pretoken_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries. Return the segments and each text's segment offsets.

    Splits occur before a space or line feed that follows a visible character, and before any of ``!"#$%&()*+,-./``
    that follows an ASCII letter. No split is made after a character that could be non-ASCII whitespace.
    """
    data, text_offsets = flatten_bytes(texts)
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = prev_byte > 0x20
    # The second-to-last byte of every non-ASCII whitespace character is one of these values.
    lead = prev_byte[:-1]
    is_visible[1:] &= (prev_byte[1:] < 0x80) | (
        (lead != 0xC2) & (lead != 0x9A) & (lead != 0x80) & (lead != 0x81)
    )
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= (
        is_letter
        & (next_byte >= ord("!"))
        & (next_byte <= ord("/"))
        & (next_byte != ord("'"))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
