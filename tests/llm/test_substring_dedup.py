import numpy as np
import pytest

from tabspark.llm import jobs, statements
from tabspark.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    extract_words,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows


def reference_substring_dedup(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = extract_words(text)
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if first_doc_by_ngram.setdefault((*words[start : start + window],), doc_id)
            < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(words), len(removed_positions)


@pytest.mark.parametrize("width, most_false_alarms", [(50, 1.0), (30_000, 0.04)])
def test_count_min_sketch_never_underestimates_and_limits_false_positives_when_wide(
    width, most_false_alarms
):
    hashes = np.random.default_rng(0).integers(2**32, size=9_000).astype(np.uint32)
    estimates = count_min_estimates(
        np.concatenate([hashes, hashes[:1_000]]), np.ones(10_000), width
    )
    assert (estimates[:1_000] >= 2).all() and (estimates >= 1).all()
    assert (estimates[1_000:9_000] > 1).mean() <= most_false_alarms


@pytest.mark.parametrize("window", [3, 50])
def test_multi_block_dedup_matches_reference(spark, window, tiny_batches):
    passage = generate_text(60, "shared")
    texts = [
        f"{generate_text(seed, seed)}\n{passage if seed % 3 else generate_text(49, 'short')} {generate_text(20, -seed)}"
        for seed in range(90)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, *texts[:5]], start=-4),
        (6, texts[1]),
    ]
    deduped_rows = collect_rows(
        remove_repeated_passages(
            create_documents_df(spark, rows[::-1]), window, bytes_per_block=2_000
        )
    )
    assert sorted(
        (row[0], extract_words(row[1]), row[2], row[3]) for row in deduped_rows
    ) == sorted(reference_substring_dedup(rows, window))


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    rows = [
        (1, "a b c", 7, 0),
        (2, " x\ta b\nc  y\n\nz a b c", 8, 0),
        (None, "a b c", None, 0),
        (3, None, 9, 0),
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows, "block int, n_words int"), window=3
    )
    expected = [
        (1, "a b c", 7, 3, 0, []),
        (2, " x\ty\n\nz ", 8, 9, 6, [{"start": 1, "stop": 4}, {"start": 6, "stop": 9}]),
        (None, "", None, 3, 3, [{"start": 0, "stop": 3}]),
        (3, None, 9, 0, 0, []),
    ]
    assert_rows(deduped_df, expected)
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_report_matches_sql_and_shuffles_texts_once(spark, data_dir, capsys):
    report_df = jobs.repeated_passage_report(spark, data_dir)
    assert_matches_sql(report_df, statements.REPEATED_PASSAGES_SQL, data_dir)
    report_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
