"""Train linear models on sparse text features from a bounded sample of labeled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    create_map,
    desc,
    explode,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tabspark.llm.sparse_features import SPARSE_TYPE, SparseRows
from tabspark.llm.texts import map_values, sanitize_text
from tabspark.plans.batches import to_vector
from tabspark.plans.blocks import Block, CachedBlocks
from tabspark.plans.bounded import collect_bounded, collect_mapping
from tabspark.plans.workspace import materialize

MAX_LABELS = 256
MIN_ROWS_PER_TASK = 500
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-3

# Maps (parameters, feature rows, label indices) to (total loss, gradient).
Loss = Callable[[np.ndarray, SparseRows, np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class TrainingExamples:
    """A materialized training sample with columns ``label`` (an index into ``labels``) and ``x`` (sparse features)."""

    rows: DataFrame
    labels: list[Any]
    counts: np.ndarray

    @classmethod
    def drawn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        featurize: Callable[[pa.Array], SparseRows],
        max_per_label: int,
    ) -> TrainingExamples:
        """Sample up to ``max_per_label`` (``doc_id``, ``label``) rows per label, selected by a hash of the id.

        Rows with a null id or label, no matching document or no features are dropped. Texts are deduplicated per label.
        """
        sampled_ids = _sample_ids_per_label(
            labels.select("doc_id", "label").dropna(), max_per_label
        )
        texts = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(sampled_ids), "doc_id"
        )
        # Each task deduplicates locally before the shuffle, so heavily duplicated rows do not cause skew.
        texts = texts.select(
            xxhash64("text", "label").alias("key"), "label", "text"
        ).dropDuplicates(["key"])
        features = map_values(
            lambda batch: featurize(batch).to_arrow(), col("text"), SPARSE_TYPE
        )
        rows = materialize(texts.select("label", features.alias("x")))
        rows = rows.filter("size(x.features) > 0")
        counts = collect_mapping(rows.groupBy("label").count(), MAX_LABELS, "labels")
        label_names = sorted(counts)
        position = array_position(
            lit(label_names).cast(ArrayType(rows.schema["label"].dataType)),
            col("label"),
        )
        return cls(
            rows.withColumn("label", position - 1),
            label_names,
            np.array([counts[name] for name in label_names]),
        )

    def best_features(
        self, score_fn: Callable[[DataFrame], DataFrame], max_features: int
    ) -> pa.Table:
        """Return the top ``max_features`` features by ``merit``, sorted by ``feature``.

        ``score_fn`` aggregates rows of ``feature``, ``label`` and ``n_docs`` into one ``merit`` score per feature.
        """
        occurrences = self.rows.select("label", explode("x.features").alias("feature"))
        scored = score_fn(
            occurrences.groupBy("feature", "label").agg(count("*").alias("n_docs"))
        )
        top_features = scored.orderBy(desc("merit"), "feature").limit(max_features)
        return collect_bounded(top_features, max_features, "features").sort_by(
            "feature"
        )

    def per_label(self, values: np.ndarray) -> Column:
        """Return a column that looks up each row's ``label`` index in ``values``."""
        return get(lit(values.tolist()), col("label").cast("int"))

    def blocks(self, vocabulary: np.ndarray) -> CachedBlocks:
        """Restrict the sample's features to ``vocabulary`` and cache it on the executors for repeated passes."""

        def to_block(table: pa.Table) -> Block:
            rows = SparseRows.from_arrow(table["x"].combine_chunks()).within(vocabulary)
            return vars(rows) | {"labels": to_vector(table["label"])}

        return CachedBlocks(
            self.rows, None, to_block, int(self.counts.sum()), MIN_ROWS_PER_TASK
        )


def sum_over_blocks(
    blocks: CachedBlocks, summarize: Callable[[SparseRows, np.ndarray], Any]
) -> Any:
    """Apply ``summarize`` to each block's rows and labels and sum the results in a single pass."""
    return blocks.aggregate(
        lambda block: summarize(
            SparseRows(block["offsets"], block["features"], block["values"]),
            block["labels"],
        )
    )


def fit_parameters(
    blocks: CachedBlocks,
    loss_fn: Loss,
    initial_params: np.ndarray,
    penalties: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize the total loss plus the L2 penalty ``sum(penalties * params**2) / 2`` using L-BFGS.

    Each evaluation is one pass on the executors; only parameters and gradients are sent over the network.
    """

    def evaluate(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = sum_over_blocks(
            blocks, lambda rows, labels: loss_fn(candidate, rows, labels)
        )
        return (
            loss + penalties * candidate @ candidate / 2,
            gradient + penalties * candidate,
        )

    params, (loss, gradient) = initial_params, evaluate(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    step = -gradient / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_iterations):
        new_loss, new_gradient = evaluate(params + step)
        if not new_loss <= loss + 1e-4 * gradient @ step:
            step = step / 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= TOLERANCE * new_loss
        params, loss, gradient = params + step, new_loss, new_gradient
        if not history or (converged and len(history) == LBFGS_HISTORY_SIZE):
            break
        step = -_apply_inverse_hessian(gradient, history)
    return params


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past steps and gradient differences (Nocedal 1980)."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sample_ids_per_label(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Select up to ``max_per_label`` distinct ids with the lowest hashes for each label.

    Ids are first downsampled to about twice the target size, so no task collects all ids of a large label.
    That margin far exceeds the error of the approximate distinct count.
    """
    counts = collect_mapping(
        labels.groupBy("label").agg(approx_count_distinct("doc_id")),
        MAX_LABELS,
        "labels",
    )
    if not counts:
        return labels
    fractions = create_map(
        *[
            lit(item)
            for label, n in counts.items()
            for item in (label, (2 * max_per_label + 50) / max(n, 1))
        ]
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = labels.filter(uniform_hash <= fractions[col("label")])
    bottom_k = F.slice(
        sort_array(collect_set(struct(uniform_hash, "doc_id"))), 1, max_per_label
    )
    return (
        downsampled.groupBy("label")
        .agg(bottom_k.alias("ids"))
        .select(explode("ids.doc_id").alias("doc_id"), "label")
    )
