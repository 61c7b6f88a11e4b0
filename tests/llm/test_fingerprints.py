from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabspark.llm.fingerprints import (
    PrefixHashes,
    compare_texts,
    fingerprint,
    likeness,
    longest_common_extension,
    spans_equal,
)
from tabspark.plans.bounded import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows

TEXT = st.text("a\x00\U0010ffff", max_size=12)


@settings(deadline=None, database=None)
@given(TEXT, TEXT)
def test_binary_search_finds_every_longest_common_extension(a, b):
    starts_a, starts_b = np.indices((len(a) + 1, len(b) + 1)).reshape(2, -1)
    row_indices = np.zeros_like(starts_a)
    actual = PrefixHashes(pa.array([a, b])).common_extension(
        row_indices, starts_a, row_indices + 1, starts_b
    )
    assert list(actual) == [
        len(commonprefix([a[i:], b[j:]])) for i, j in zip(starts_a, starts_b)
    ]


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], "\x00", "\x00\x00", generate_text(60_000, 0)]
    batch_fingerprints = PrefixHashes(pa.array(texts)).fingerprints()
    assert batch_fingerprints == [
        PrefixHashes(pa.array([text])).fingerprints()[0] for text in texts
    ]
    assert (
        len(set(batch_fingerprints)) == len(texts)
        and max(map(len, batch_fingerprints)) < 300
    )


def test_similarity_approximates_common_prefix_ratio(spark):
    text = generate_text(500, 0)
    pairs = [
        (text, text[:end] + suffix)
        for end in (0, 700, 2_000, len(text) - 1)
        for suffix in ("", "?" * 900)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        ("", "x"),
        ("abcd", "abcx"),
    ]
    result_df = create_local_df(spark, pairs, "a string, b string").select(
        "*",
        compare_texts(col("a"), col("b"))[1].alias("compared"),
        likeness(fingerprint(col("a")), fingerprint(col("b"))).alias("from_stored"),
    )
    for row in result_df.collect():
        a, b = row.a or "", row.b or ""
        assert row.compared.common_prefix == len(commonprefix([a, b]))
        prefix_ratio = (
            1.0 if a == b else row.compared.common_prefix / max(len(a), len(b))
        )
        assert (
            prefix_ratio - 1 / 16
            < row.compared.likeness
            == row.from_stored
            <= prefix_ratio
        )
    assert create_documents_df(spark, []).select(fingerprint(col("text"))).isEmpty()


def test_span_queries_handle_out_of_bounds_and_null_inputs(spark):
    cases = {
        ("banana", 1, "cabana", 3, 3): (True, 3),
        ("banana", 0, "bandit", 0, 4): (False, 3),
        ("banana", 3, "banana", 3, 4): (False, 3),
        ("banana", -1, "banana", 9, 1): (False, 0),
        (None, 0, "", 0, 0): (True, 0),
        ("a", None, "a", 0, None): (False, 0),
    }
    df = create_local_df(spark, cases, "a string, i int, b string, j int, n int")
    result_df = df.select(
        "*",
        spans_equal(*map(col, "aibjn")),
        longest_common_extension(*map(col, "aibj")),
    )
    assert_rows(result_df, [(*case, *expected) for case, expected in cases.items()])
