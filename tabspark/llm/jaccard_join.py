"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further work.
2. The labels of all trees are sorted to form implicit tries: a node is a run of labels with a common
   prefix, and a leaf's longest match is with one of its two neighbours.
3. The search runs bottom-up. At each level, pairs that collide for the first time are verified against
   their exact shingle sets. The observed similarities give an estimate of how many links are still
   missing, and the prefix depth is reduced accordingly until the estimate meets the target recall.

Candidate pairs exist only within a task. In an oversized node, documents close to the same pivot are linked
without pairwise comparison. The remaining pairs are partitioned into tiles of bounded size, and each tile
returns one row per document, so neither shuffles nor results contain a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from tabspark.llm.cliques import build_clique_links, find_clique_members
from tabspark.llm.minhash import LEVEL_BYTES, LEVEL_TYPE, LSHForest
from tabspark.llm.texts import flatten_bytes, sanitize_text
from tabspark.llm.tile_links import verified_links
from tabspark.plans.components import connected_components
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import (
    materialize,
    repartition_if_small,
    repartition_across_cores,
    estimate_scan_tasks,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
N_TREES = 32
TARGET_RECALL = 0.99999
# Recall can only be estimated from the observed links once even the weakest is found with this probability.
INITIAL_COLLISION_PROBABILITY = 0.99
MAX_DEPTH = 16
DOCS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 2**19
_NODE_MEMBERSHIP_COLUMNS = ["n_docs", "lowest_id", "membership"]


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    n_trees: int = N_TREES,
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``doc_id`` with its link count (``n_links``) and connected component (``class_id``).

    Two documents are linked if their similarity is at least ``threshold``; there are no false positives.
    ``class_id`` is the smallest id in the class. Words are not normalized. A text shorter than one shingle
    only matches texts with the same words, and a text that is null or has no words has no links. Rows with
    the same id are treated as one document, using one of their texts; rows with a null id are dropped.
    Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall < 1):
        raise ValueError("The threshold and the target recall must lie between 0 and 1")
    forest = LSHForest(
        shingle_words,
        n_trees,
        _max_prefix_depth(
            threshold, n_trees, min(INITIAL_COLLISION_PROBABILITY, target_recall)
        ),
    )
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    texts = repartition_if_small(texts, "doc_id")
    sketches = materialize(
        forest.with_sketch(texts).select("doc_id", "digest", "size", "labels")
    )
    doc_digests = materialize(
        sketches.groupBy("doc_id").agg(
            expr("min(if(size > 0, digest, NULL)) AS digest")
        )
    )
    unique_docs = (
        doc_digests.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    unique_docs = materialize(unique_docs)

    min_depth = _max_prefix_depth(threshold, n_trees, target_recall)
    unique_sketches = sketches.join(unique_docs, ["digest", "doc_id"]).dropDuplicates(
        ["digest", "doc_id"]
    )
    leaves = materialize(
        _find_matching_leaves(
            unique_sketches, forest, min_depth, estimate_scan_tasks(sketches)
        )
    )
    leaves, links = _with_cliques(leaves, texts, forest, threshold, docs_per_block)

    depth = forest.depth
    prev_depth = None
    visited = []
    while depth != prev_depth:
        node_leaves = _assign_leaves_to_nodes(leaves, depth)
        visited.append(
            materialize(_find_unvisited_nodes(node_leaves, visited, docs_per_block))
        )
        tiles = _group_into_tiles(texts, node_leaves, visited[-1], forest)
        links.append(
            materialize(verified_links(tiles, forest, threshold, depth, prev_depth))
        )
        all_links = reduce(DataFrame.union, links)
        prev_depth = depth
        depth = _estimate_required_depth(
            all_links, n_trees, range(depth, min_depth - 1, -1), target_recall
        )
    return _assign_document_classes(doc_digests, unique_docs, all_links)


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row per class, with ``doc_id == class_id``, even if that id repeats. Keep all rows with a null id."""
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    ids_to_drop = classes.filter("doc_id != class_id").select(
        "doc_id", lit(True).alias("beaten")
    )
    duplicate_ids = (
        rows.dropna(subset="doc_id").groupBy("doc_id").count().filter("count > 1")
    )
    retained = lookup_join(
        rows, ids_to_drop.join(duplicate_ids, "doc_id", "full"), ["doc_id"], "left"
    ).filter("beaten IS NULL")
    return (
        retained.filter("count IS NULL")
        .union(retained.filter("count > 1").dropDuplicates(["doc_id"]))
        .select("row.*")
    )


def _collision_probability(
    similarity: float | Column, depth: int, n_trees: int
) -> float | Column:
    """Return the probability that a pair shares a prefix of the given depth in at least one tree."""
    return 1 - (1 - similarity**depth) ** n_trees


def _max_prefix_depth(similarity: float, n_trees: int, min_recall: float) -> int:
    depths = [
        depth
        for depth in range(1, MAX_DEPTH + 1)
        if _collision_probability(similarity, depth, n_trees) >= min_recall
    ]
    if not depths:
        raise ValueError(
            f"{n_trees} trees cannot reach a recall of {min_recall} at a similarity of {similarity}"
        )
    return depths[-1]


def _estimate_required_depth(
    links: DataFrame, n_trees: int, depths: range, target_recall: float
) -> int:
    """Return the first of the descending ``depths`` whose estimated recall meets the target.

    The estimate uses the links found at ``depths[0]``, each weighted by the inverse of its collision
    probability. The last depth meets the target for any set of links.
    """
    min_similarity = col("weakest")
    estimated_links = col("n_partners") / _collision_probability(
        min_similarity, depths[0], n_trees
    )
    total, *expected_counts = links.select(
        F.sum(estimated_links),
        *[
            F.sum(
                estimated_links * _collision_probability(min_similarity, depth, n_trees)
            )
            for depth in depths
        ],
    ).first()
    return next(
        (
            depth
            for depth, n in zip(depths, expected_counts)
            if not total or n >= target_recall * total
        ),
        depths[-1],
    )


def _find_matching_leaves(
    sketches: DataFrame, forest: LSHForest, min_depth: int, n_tasks: int
) -> DataFrame:
    """Return the trie leaves that share at least ``min_depth`` levels with another leaf, with their match depth."""

    def match_adjacent_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            levels = (
                flatten_bytes(batch["label"])[0]
                .view(LEVEL_TYPE)
                .reshape(batch.num_rows, -1)
            )
            prefix_lengths = (
                np.logical_and.accumulate(levels[1:] == levels[:-1], axis=1).sum(axis=1)
                - 1
            )
            # Assume a full match at batch boundaries, since a neighbour in another batch may match to any depth.
            prefix_lengths = np.concatenate(
                [[forest.depth], prefix_lengths, [forest.depth]]
            ).astype(np.int32)
            match_depths = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            yield batch.append_column("matched", pa.array(match_depths)).filter(
                match_depths >= min_depth
            )

    width = LEVEL_BYTES * (1 + forest.depth)
    labels = array(
        *[
            substring("labels", 1 + tree * width, width)
            for tree in range(forest.n_trees)
        ]
    )
    leaves = sketches.select(explode(labels).alias("label"), "doc_id", "size", "copies")
    sorted_leaves = leaves.repartitionByRange(
        n_tasks, "label", "doc_id"
    ).sortWithinPartitions("label")
    return sorted_leaves.mapInArrow(
        match_adjacent_labels,
        "label binary, doc_id long, size long, copies long, matched int",
    )


def _assign_leaves_to_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    node = substring("label", 1, LEVEL_BYTES * (1 + depth))
    return (
        leaves.filter(col("matched") >= depth)
        .withColumn("node", node)
        .drop("label", "matched")
    )


def _with_cliques(
    leaves: DataFrame,
    texts: DataFrame,
    forest: LSHForest,
    threshold: float,
    docs_per_block: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the leaves with a nullable ``clique`` column, and the links within cliques.

    Each oversized node uses its lowest document id as the pivot.
    """
    node_leaves = _assign_leaves_to_nodes(leaves, forest.depth)
    oversized_nodes = node_leaves.groupBy("node").agg(
        count("*").alias("n_docs"), F.min("doc_id").alias("pivot")
    )
    oversized_nodes = materialize(
        oversized_nodes.filter(col("n_docs") > docs_per_block)
    )
    if not oversized_nodes.count():
        return leaves.withColumn("clique", lit(None).cast("long")), []
    candidates = (
        lookup_join(node_leaves, oversized_nodes, ["node"])
        .groupBy("doc_id", "copies")
        .agg(F.min("pivot").alias("clique"))
    )
    members = materialize(find_clique_members(candidates, texts, forest, threshold))
    return lookup_join(leaves, members.drop("copies"), ["doc_id"], "left"), [
        build_clique_links(members)
    ]


def _find_unvisited_nodes(
    node_leaves: DataFrame, visited: Sequence[DataFrame], docs_per_block: int
) -> DataFrame:
    """Return nodes that may contain new pairs, skipping leaf sets already seen in an earlier tree or deeper level.

    A node's ``core`` is its largest clique. Core blocks are numbered after the ``n_open`` blocks of other leaves.
    """
    load = least(
        count("*"),
        greatest(count("*") / docs_per_block, F.sum("size") / SHINGLES_PER_BLOCK),
    )
    clique_stats = node_leaves.groupBy("node", "clique").agg(
        count("*").alias("n_docs"),
        F.min("doc_id").alias("lowest_id"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
        load.alias("load"),
    )
    nodes = clique_stats.groupBy("node").agg(
        F.sum("n_docs").alias("n_docs"),
        F.min("lowest_id").alias("lowest_id"),
        bit_xor("membership").alias("membership"),
        F.sum("load").alias("load"),
        expr("max(load) FILTER (WHERE clique IS NOT NULL) AS core_load"),
        expr("max_by(clique, load) FILTER (WHERE clique IS NOT NULL) AS core"),
    )
    layout = """struct(node, core, ceil(load - coalesce(core_load, 0)) AS n_open,
        coalesce(ceil(core_load), 0) AS n_core)"""
    distinct_nodes = (
        nodes.filter("n_docs > 1")
        .groupBy(_NODE_MEMBERSHIP_COLUMNS)
        .agg(expr(f"min({layout}) AS first"))
    )
    for visited_nodes in visited:
        distinct_nodes = distinct_nodes.join(
            visited_nodes.select(_NODE_MEMBERSHIP_COLUMNS),
            _NODE_MEMBERSHIP_COLUMNS,
            "left_anti",
        )
    return distinct_nodes.select(*_NODE_MEMBERSHIP_COLUMNS, "first.*").filter(
        "n_open > 0"
    )


def _group_into_tiles(
    texts: DataFrame, node_leaves: DataFrame, nodes: DataFrame, forest: LSHForest
) -> GroupedData:
    """Group document shingles by node and block pair. Each pair includes at least one non-core block."""
    assignments = lookup_join(
        node_leaves, nodes.drop(*_NODE_MEMBERSHIP_COLUMNS), ["node"]
    ).selectExpr(
        "*",
        "if(clique = core, n_open + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_open)) AS block",
        "if(clique = core, n_open, n_open + n_core) AS n_met",
    )
    assignment_list = collect_list(struct("node", "block", "n_met")).alias("places")
    assignments_by_doc = assignments.groupBy("doc_id", "copies", "clique").agg(
        assignment_list
    )
    columns = ["doc_id", "copies", "clique", "digest", "labels", "shingles"]
    tile_rows = (
        forest.with_sketch(lookup_join(texts, assignments_by_doc, ["doc_id"]))
        .select(*columns, inline("places"))
        .selectExpr("*", "explode(sequence(0L, n_met - 1)) AS other")
        .selectExpr(
            *columns,
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
    return repartition_across_cores(tile_rows, "node", "low", "high").groupBy(
        "node", "low", "high"
    )


def _assign_document_classes(
    doc_digests: DataFrame, unique_docs: DataFrame, links: DataFrame
) -> DataFrame:
    components = materialize(
        connected_components(links.selectExpr("doc_id AS a", "hub AS b"))
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    classes = lookup_join(components, class_ids, ["component"]).selectExpr(
        "node AS doc_id", "class_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    digest_classes = unique_docs.join(
        classes.join(link_counts, "doc_id"), "doc_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return lookup_join(
        doc_digests, digest_classes.filter("n_links > 0"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
