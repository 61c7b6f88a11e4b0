import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tabspark.llm import jobs
from tabspark.llm.grammar import Grammar
from tabspark.llm.token_files import (
    read_token_files,
    read_token_span,
    write_token_files,
)
from tabspark.llm.tokens import END_ID, HuggingFaceEncoder, resolve_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_rows, load_table, collect_rows


@pytest.fixture(scope="module")
def encoder():
    return HuggingFaceEncoder(resolve_tokenizer_file(jobs.STORAGE_VOCABULARY))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000])),
    st.integers(1, 20),
    st.integers(-3, 90),
    st.integers(0, 200),
)
def test_deserialized_grammar_expands_any_span(motif, n_repeats, start, stop):
    ids = motif * n_repeats + motif[::-1]
    grammar = Grammar.from_bytes(Grammar.of(np.array(ids, np.int32)).to_bytes())
    assert list(grammar.expand()) == ids
    assert list(grammar.expand(start, stop)) == ids[max(start, 0) : stop]


def test_most_frequent_pair_is_merged_before_overlapping_pair():
    grammar = Grammar.of(
        np.array(
            [
                token
                for n in range(9)
                for token in (0, 1, 2 if n < 4 else 10 + n, 20 + n)
            ]
        )
    )
    first_rule_id = len(grammar.alphabet)
    assert list(zip(grammar.left, grammar.right, grammar.rule_lengths)) == [
        (0, 1, 2),
        (first_rule_id, 2, 3),
    ]


@pytest.mark.parametrize("motif", [[7], list(range(500))])
def test_repetitive_input_compresses_to_few_symbols(motif):
    ids = np.resize(motif, 100_000)
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) < 40 and np.array_equal(grammar.expand(), ids)


def test_from_bytes_rejects_invalid_format():
    with pytest.raises(ValueError, match="not a stored grammar"):
        Grammar.from_bytes(b"PAR1")


def test_edge_cases_round_trip_in_order_and_spans_cross_shards(
    spark, encoder, tmp_path
):
    rows = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, *[generate_text(30, seed) for seed in range(40)]]
        ),
        (99, "twice"),
        (99, "twice"),
    ]
    ids = [
        [*tokens, END_ID]
        for tokens in reference_token_ids(
            jobs.STORAGE_VOCABULARY, [text for _, text in rows]
        )
    ]
    docs_df = create_documents_df(spark, [(*row, 0) for row in rows[::-1]], "part int")
    output_dir = str(tmp_path / "tokens")
    write_token_files(docs_df, output_dir, encoder, tokens_per_shard=200)
    starts = accumulate(map(len, ids), initial=0)
    stored_df = read_token_files(spark, output_dir).select("doc_id", "start", "ids")
    assert_rows(
        stored_df,
        [(row[0], start, tokens) for row, start, tokens in zip(rows, starts, ids)],
    )

    token_stream = [token for tokens in ids for token in tokens]
    chunks = sorted(
        collect_rows(
            read_token_span(
                spark, output_dir, len(token_stream) - 1_500, len(token_stream) - 7
            )
        )
    )
    assert (
        len(chunks) > 3
        and [token for _, chunk in chunks for token in chunk] == token_stream[-1_500:-7]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, output_dir, encoder)


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), encoder)
    assert (
        read_token_files(spark, str(tmp_path)).isEmpty()
        and read_token_span(spark, str(tmp_path), 0, 5).isEmpty()
    )


def test_index_job(spark, data_dir):
    docs = load_table(data_dir, "documents")
    ids = [
        np.array([*tokens, END_ID], "<u4")
        for tokens in reference_token_ids(jobs.STORAGE_VOCABULARY, docs.text)
    ]
    expected = zip(
        docs.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(jobs.token_file_index(spark, data_dir), expected)
