import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tabspark.llm import jobs
from tabspark.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tabspark.llm.perfect_hash import PerfectHash
from tabspark.llm.tokens import HuggingFaceEncoder, resolve_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, reference_token_ids
from tests.support import assert_rows, load_table

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("asT'1.,!- \n\t\r\x1c\x85  　́éΣ東\U0001f600<|", max_size=25),
    min_size=200,
    max_size=200,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(resolve_tokenizer_file(jobs.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    entries = map(
        bytes.split,
        resolve_tokenizer_file(jobs.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("n_keys", [1, 2, 3, 1_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_keys):
    keys = [b"", *[f"key{i}".encode() for i in range(n_keys - 1)]]
    hash_table = PerfectHash(keys)
    assert sorted(hash_table.find(keys)) == list(range(n_keys))
    assert (hash_table.find([key + b"\x00" for key in keys]) == -1).all()


@settings(max_examples=5, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_byte_bpe_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


@pytest.mark.parametrize("name", [jobs.PACKING_VOCABULARY, jobs.STORAGE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding_under_cache_eviction(
    name, monkeypatch
):
    monkeypatch.setattr("tabspark.llm.tokens.MAX_REMEMBERED_BYTES", 2_000)
    alphabet = list("asT'1.,!-   \n\t\r\x1c\x85  　́éΣ東<|")
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *map("".join, np.random.default_rng(0).choice(alphabet, (900, 20))),
    ]
    encoder = HuggingFaceEncoder(resolve_tokenizer_file(name))
    actual = [
        ids
        for start in range(0, len(texts), 50)
        for ids in encoder.encode(pa.array(texts[start:][:50])).to_pylist()
    ]
    assert actual == reference_token_ids(name, texts)


def test_falls_back_to_full_text_encoding_when_tokens_cross_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    assert HuggingFaceEncoder(tmp_path / "spanning.json").encode(
        pa.array(["a a"])
    ).to_pylist() == [[2, 0]]


def test_edge_cases_round_trip_and_preserve_extra_columns(
    spark, vocabulary, expected_ids
):
    rows = [(None, text, "replaced", "kept") for text in [*EDGE_CASE_TEXTS, "one"]]
    docs_df = create_documents_df(spark, rows, "ids string, other string")
    expected = [
        (None, text, expected_ids(text or ""), "kept", (text or "").encode())
        for _, text, *_ in rows
    ]
    assert_rows(vocabulary.with_decoded(vocabulary.with_ids(docs_df)), expected)
    assert vocabulary.with_decoded(
        vocabulary.with_ids(create_documents_df(spark, []))
    ).isEmpty()


def test_round_trip_job(spark, data_dir, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return len(ids), *[
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]

    docs = load_table(data_dir, "documents")
    assert_rows(
        jobs.bpe_round_trip(spark, data_dir),
        [
            (row.doc_id, *compute_count_and_digests(row.text))
            for row in docs.itertuples()
        ],
    )
