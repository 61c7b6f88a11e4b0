import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm.texts import (
    BYTES_PER_BATCH,
    WordSpans,
    slice_by_size,
    limit_arrow_batches,
    span_hashes,
)
from tests.llm.corpus import extract_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab \n\x0b\x00 é", max_size=60)
        | st.text("ab", min_size=30, max_size=35),
        max_size=6,
    )
)
def test_word_spans_match_reference_and_hash_without_collisions(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts])[1:])
    words = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert words == [word for text in texts for word in extract_words(text)]
    assert list(spans.counts) == [len(extract_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(spans.hashes()))
        == len(set(zip(words, spans.hashes())))
    )


def test_span_hashes_depend_on_content_and_order_but_not_position():
    word_hashes = WordSpans.of(pa.array(["a b c a b c b a"])).hashes()
    starts = np.array([0, 3, 6, 1])
    first_hash, duplicate_hash, reversed_hash, other_hash = span_hashes(
        word_hashes, starts, starts + 2
    )
    assert (
        first_hash == duplicate_hash
        and len({first_hash, reversed_hash, other_hash}) == 3
    )


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batches(session)
    assert int(session.conf.get(config_key)) == BYTES_PER_BATCH
    session.conf.set(config_key, "9m")
    limit_arrow_batches(session)
    assert session.conf.get(config_key) == "9m"
