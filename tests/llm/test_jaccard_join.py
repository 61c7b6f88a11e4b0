import numpy as np
import pyarrow as pa
import pytest

from tabspark.llm import jaccard_join, jobs
from tabspark.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from tabspark.llm.minhash import LEVEL_TYPE, LSHForest
from tabspark.plans.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_classes,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_rows, load_table


@pytest.fixture
def searched_depths(monkeypatch):
    depths = []
    original_verified_links = jaccard_join.verified_links

    def record_depth(tiles, forest, threshold, depth, deeper):
        depths.append(depth)
        return original_verified_links(tiles, forest, threshold, depth, deeper)

    monkeypatch.setattr(jaccard_join, "verified_links", record_depth)
    return depths


def test_label_prefix_collision_rate_matches_jaccard_prediction():
    word_lists = [[f"w{seed}x{n}" for n in range(100)] for seed in range(300)]
    texts = [
        " ".join(subset) for words in word_lists for subset in (words[:90], words[10:])
    ]
    labels = (
        LSHForest(shingle_words=1, n_trees=32, depth=8)
        .sketch(pa.array(texts))
        .field("labels")
        .to_pylist()
    )
    levels = np.frombuffer(b"".join(labels), LEVEL_TYPE).reshape(300, 2, 32, 9)
    collision_rates = np.logical_and.accumulate(
        levels[:, 0] == levels[:, 1], axis=2
    ).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(0.8 ** np.arange(9), abs=0.02)


def test_matches_brute_force_with_skewed_nodes_and_near_threshold_pairs(
    spark, searched_depths, tiny_batches
):
    cluster = [
        replace_words(generate_text(120, "crowd"), seed % 4, seed) for seed in range(70)
    ]
    chain = [
        " ".join(generate_text(400, "chain").split()[start:][:94])
        for start in range(0, 200, 10)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *cluster,
                *chain,
                *EDGE_CASE_TEXTS,
                *cluster[:9],
                *[generate_text(50, n) for n in range(20)],
            ],
            -5,
        )
    )
    assert_rows(
        jaccard_classes(create_documents_df(spark, texts.items()), docs_per_block=16),
        brute_force_duplicate_classes(texts),
    )
    assert len(searched_depths) > 1 and searched_depths == sorted(
        searched_depths, reverse=True
    )


def test_links_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    tile_row_counts = []
    original_verified_links = jaccard_join.verified_links

    def count_tile_rows(tiles, *args):
        tile_row_counts.extend(row["count"] for row in tiles.count().collect())
        return original_verified_links(tiles, *args)

    monkeypatch.setattr(jaccard_join, "verified_links", count_tile_rows)
    near_duplicates = [
        (n, f"{generate_text(200, 'page')} visitor {n % 400}") for n in range(600)
    ]
    assert_rows(
        jaccard_classes(create_documents_df(spark, near_duplicates), docs_per_block=16),
        [(n, 0, 599) for n in range(600)],
    )
    assert not tile_row_counts


def test_search_stops_early_on_high_similarity_and_dedup_keeps_one_row_per_class(
    spark, searched_depths
):
    text = generate_text(2_000, 0)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 1, 0)),
        (3, "alone"),
        (3, "alone"),
        (4, None),
        (None, text),
    ]
    docs_df = create_documents_df(
        spark, [(*row, "kept") for row in rows], "count string"
    )
    classes_df = materialize(
        jaccard_classes(
            docs_df.union(create_documents_df(spark, [(2, "", None)], "count string"))
        )
    )
    assert_rows(classes_df, [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)])
    assert_rows(
        deduplicate_by_class(docs_df, classes_df),
        [(*rows[i], "kept") for i in (0, 3, 5, 6)],
    )
    assert len(searched_depths) == 1


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert jaccard_classes(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cannot reach a recall"):
        jaccard_classes(create_documents_df(spark, []), threshold=0.1, n_trees=4)


def test_job_matches_brute_force(spark, data_dir):
    docs = load_table(data_dir, "documents")
    assert_rows(
        jobs.near_duplicate_classes(spark, data_dir),
        brute_force_duplicate_classes(dict(zip(docs.doc_id, docs.text))),
    )
