import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm import jobs
from tabspark.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tabspark.llm.tokens import END_ID, HuggingFaceEncoder, resolve_tokenizer_file
from tabspark.plans.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import load_table, to_pandas


def assert_contiguous(layout, capacity):
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        layout.offset + layout.length == end_offsets
    ).all() and end_offsets.max() <= capacity


def test_best_two_fit_swaps_smallest_piece_for_two_when_greedy_is_suboptimal():
    assert list(best_two_fit({5: 4, 4: 4, 3: 8}, 11))[:1] == [({5: 1, 3: 2}, 4)]
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 3) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_and_has_bounded_size(histogram):
    plan = list(best_two_fit(histogram, 30))
    packed_counts = Counter()
    for pattern, n_sequences in plan:
        assert sum(length * count for length, count in pattern.items()) <= 30
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) <= 4 * len(histogram)


def test_split_pack_and_assemble_are_lossless_for_edge_cases(spark, tiny_tasks):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *[generate_text(seed, seed) for seed in range(40)]]
        ),
        (None, "same"),
        (None, "same"),
    ]
    encoder = HuggingFaceEncoder(resolve_tokenizer_file(jobs.PACKING_VOCABULARY))
    docs_df = create_documents_df(spark, [(*row, -1) for row in rows], "length int")
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, encoder, capacity=32).selectExpr(
            "*", "7 AS place", "-1 AS offset"
        ),
        32,
    )
    pieces = to_pandas(packed_df, "doc_id", "piece")
    sequences = to_pandas(assemble_sequences(packed_df))
    assert_contiguous(pieces, 32)
    assert (pieces.length[pieces.piece > 0] == 32).all() and (pieces.place == 7).all()
    unpacked = [
        sequences.ids[row.sequence_id][row.offset :][: row.length]
        for row in pieces.itertuples()
    ]
    expected = reference_token_ids(jobs.PACKING_VOCABULARY, [text for _, text in rows])
    assert list(np.concatenate(unpacked)) == [
        token for ids in expected for token in (*ids, END_ID)
    ]
    assert pack_pieces(
        tokenize_and_split(create_documents_df(spark, []), encoder)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_layout_job_uses_near_optimal_sequence_count(spark, data_dir):
    docs = load_table(data_dir, "documents")
    layout = to_pandas(jobs.packing_layout(spark, data_dir), "doc_id", "piece")
    ids_by_doc = {
        doc_id: [*ids, END_ID]
        for doc_id, ids in zip(
            docs.doc_id, reference_token_ids(jobs.PACKING_VOCABULARY, docs.text)
        )
    }
    assert layout.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for row in layout.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
    assert_contiguous(layout, 1024)
    lower_bound = max(
        math.ceil(layout.length.sum() / 1024), (layout.length > 512).sum()
    )
    assert layout.sequence_id.nunique() <= 1.015 * lower_bound
