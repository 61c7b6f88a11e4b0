"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh 1980).

A linear model over word features scores each text, and increasing thresholds map the score to a grade:
P(grade > k) = sigmoid(score - threshold k). Any number of ordered grades is supported; binary 0/1
labels are the special case with a single threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, sqrt

from tabspark.functions.sql_text import finite_or_null_sql
from tabspark.llm.sparse_features import SparseRows, word_counts
from tabspark.llm.sparse_training import TrainingExamples, fit_parameters, sigmoid
from tabspark.llm.stored_models import StoredModel
from tabspark.llm.texts import map_values, struct_array, sanitize_text, with_fields
from tabspark.plans.batches import to_arrays, to_vector

MAX_EXAMPLES_PER_GRADE = 4000
MAX_FEATURES = 2**14
# Words need at least MIN_Z_SCORE to be selected; their penalty stops decreasing at SURE_Z_SCORE.
MIN_Z_SCORE, SURE_Z_SCORE = 3.0, 7.0
REG_PARAM = 0.01
MAX_ITERATIONS = 40
# Added to the text length when normalizing counts, so that a single word cannot dominate a short text.
SMOOTHING_WORDS = 100
RESULT_SCHEMA = (
    "severity double, grade double, toxic boolean, grade_probabilities array<double>"
)
_BYTES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class SeverityModel(StoredModel):
    """Ordinal model with ascending ``grades``, ``thresholds`` between them, and one shared set of ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str = "toxic",
        max_examples_per_grade: int = MAX_EXAMPLES_PER_GRADE,
    ) -> SeverityModel:
        """Fit on the full text of up to ``max_examples_per_grade`` documents per value of the numeric ``grade_col``.

        Only words associated with higher grades are selected. Class weights are balanced, so probabilities
        assume a uniform prior over grades. Null labels and texts are ignored. With a single grade the
        model always predicts that grade, and with no labels it predicts 0.
        """
        grades_df = labels.select(
            "doc_id", expr(finite_or_null_sql(grade_col)).alias("label")
        )
        examples = TrainingExamples.drawn(
            docs, grades_df, _compute_term_frequencies, max_examples_per_grade
        )
        grades = np.array(examples.labels or [0.0])
        counts = examples.counts
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))

        selected = examples.best_features(
            lambda occurrences: _compute_z_scores(occurrences, counts), MAX_FEATURES
        )
        vocabulary = to_vector(selected["feature"])
        z_scores = to_vector(selected["merit"])
        # Words with higher z-scores are penalized less, as in the adaptive lasso.
        clipped_z_scores = np.minimum(z_scores, SURE_Z_SCORE)
        scales = (clipped_z_scores / clipped_z_scores.max(initial=1.0)) ** 3
        class_weights = counts.mean() / counts
        n_features = len(vocabulary)

        def compute_loss(
            parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
        ) -> tuple[float, np.ndarray]:
            steps = parameters[n_features:]
            scores = rows.times(parameters[:n_features] * scales)
            loss, score_grad, threshold_grad = ordinal_loss(
                scores, _to_ordered_thresholds(steps), labels, class_weights[labels]
            )
            step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1.0, sigmoid(steps[1:])
            )
            return loss, np.append(
                rows.transposed_times(score_grad, n_features) * scales, step_grad
            )

        penalties = np.append(np.full(n_features, REG_PARAM), np.zeros(len(grades) - 1))
        with examples.blocks(vocabulary) as blocks:
            fitted = fit_parameters(
                blocks,
                compute_loss,
                np.zeros(len(penalties)),
                penalties,
                MAX_ITERATIONS,
            )
        return cls(
            grades,
            _to_ordered_thresholds(fitted[n_features:]),
            vocabulary,
            fitted[:n_features] * scales,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the expected ``severity``, median ``grade`` and ``grade_probabilities`` of the full ``text``.

        A text is flagged ``toxic`` if its grade is above the lowest. Null texts and texts without words
        get the lowest grade with probability 1. Rows are scored independently, without a shuffle.
        """

        def predict(texts: pa.Array) -> pa.Array:
            rows = _compute_term_frequencies(texts)
            scores = np.where(
                np.diff(rows.offsets) > 0,
                rows.within(self.vocabulary).times(self.weights),
                -np.inf,
            )
            exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
            probabilities = np.abs(np.diff(exceedance_probs, prepend=1.0, append=0.0))
            return struct_array(
                severity=probabilities @ self.grades,
                grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)],
                toxic=(exceedance_probs > 0.5).any(axis=1),
                grade_probabilities=to_arrays(probabilities),
            )

        return with_fields(
            docs,
            map_values(predict, sanitize_text(), RESULT_SCHEMA, _BYTES_PER_CHUNK),
            RESULT_SCHEMA,
        )


def ordinal_loss(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood of zero-based grades and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = cutpoints[labels + 1] - scores
    lower = cutpoints[labels] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
    width = -np.expm1(lower - upper)
    loss = row_weights @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
    )
    upper_grad = row_weights * (-sigmoid(-upper) - (1 - width) / width)
    lower_grad = row_weights * (sigmoid(lower) + (1 - width) / width)
    cutpoint_grad = np.bincount(labels + 1, upper_grad, len(cutpoints)) + np.bincount(
        labels, lower_grad, len(cutpoints)
    )
    return loss, -upper_grad - lower_grad, cutpoint_grad[1:-1]


def _to_ordered_thresholds(steps: np.ndarray) -> np.ndarray:
    """Accumulate steps into increasing thresholds, using softplus to make all but the first step positive."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _compute_term_frequencies(texts: pa.Array) -> SparseRows:
    counts, n_words = word_counts(texts)
    scale = np.sqrt(SMOOTHING_WORDS / (n_words + SMOOTHING_WORDS)).astype(np.float32)
    return replace(counts, values=np.sqrt(counts.values) * counts.per_entry(scale))


def _compute_z_scores(occurrences: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return features significantly associated with higher grades, with their maximum z-score across thresholds."""
    n_total = int(counts.sum())
    n_docs = F.sum("n_docs")
    z_scores = [
        F.sum(col("n_docs") * ((col("label") > threshold).cast("int") - base_rate))
        / sqrt(base_rate * (1 - base_rate) * (n_docs * (1 - n_docs / n_total) + 1))
        for threshold, base_rate in enumerate(
            (1 - np.cumsum(counts[:-1]) / n_total).tolist()
        )
    ]
    scored_df = occurrences.groupBy("feature").agg(
        array_max(array(*z_scores)).alias("merit")
    )
    return scored_df.filter(col("merit") >= MIN_Z_SCORE)
