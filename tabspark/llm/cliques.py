"""Detect cliques of near-duplicate documents without comparing every pair.

Jaccard distance satisfies the triangle inequality, so all documents within half the maximum distance of
a pivot are near-duplicates of each other, and each only needs to be compared with the pivot. This keeps
the cost linear in the number of versions of a page that differ only by a date or counter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tabspark.llm.minhash import LSHForest
from tabspark.plans.joins import lookup_join
from tabspark.plans.workspace import materialize


def find_clique_members(
    candidates: DataFrame, texts: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return the candidates within half the maximum Jaccard distance of their pivot.

    The output columns are ``doc_id``, ``copies`` and ``clique``, which is the pivot's document id.
    """
    candidates = materialize(candidates)
    pivot_ids = candidates.selectExpr("clique AS doc_id").distinct()
    pivots = forest.with_sketch(lookup_join(texts, pivot_ids, ["doc_id"]))
    pivots = pivots.groupBy(col("doc_id").alias("clique")).agg(
        F.max("shingles").alias("pivot")
    )
    pivot_pairs = lookup_join(
        forest.with_sketch(lookup_join(texts, candidates, ["doc_id"])),
        pivots,
        ["clique"],
    )
    scored_pairs = pivot_pairs.withColumn(
        "similarity", arrow_udf(_compute_similarity, "double")("shingles", "pivot")
    )
    min_similarities = scored_pairs.groupBy("doc_id", "copies", "clique").agg(
        F.min("similarity").alias("similarity")
    )
    return min_similarities.filter(col("similarity") > (1 + threshold) / 2).drop(
        "similarity"
    )


def build_clique_links(members: DataFrame) -> DataFrame:
    """Build the links within each clique, using the same schema as verified tiles.

    These links are guaranteed by the triangle inequality, so ``n_partners`` is 0.
    """
    cliques = members.groupBy("clique").agg(
        F.min("doc_id").alias("hub"), F.sum("copies").alias("all_copies")
    )
    return lookup_join(members, cliques, ["clique"]).selectExpr(
        "doc_id",
        "hub",
        "0L AS n_partners",
        "all_copies - copies AS n_links",
        "1D AS weakest",
    )


def _compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    def compute_jaccard(*shingle_sets: pa.BinaryScalar) -> float:
        a, b = (np.frombuffer(shingles.as_py(), np.uint64) for shingles in shingle_sets)
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size / (len(a) + len(b) - intersection_size)

    return pa.array(map(compute_jaccard, left, right), pa.float64())
