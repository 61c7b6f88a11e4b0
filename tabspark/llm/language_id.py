"""Language identification using error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over character
n-grams. A text is labeled with the language of the nearest codeword under loss-weighted decoding: each
bit's loss is weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabspark.llm.sparse_features import SparseRows, character_ngrams
from tabspark.llm.sparse_training import (
    TrainingExamples,
    fit_parameters,
    sigmoid,
    sum_over_blocks,
)
from tabspark.llm.stored_models import StoredModel
from tabspark.llm.texts import map_values, struct_array, sanitize_text, with_fields
from tabspark.plans.batches import to_vector

UNDETERMINED = "und"
MAX_EXAMPLES_PER_LANGUAGE = 1000
MAX_FEATURES = 2**15
L2_PENALTY = 0.05
MAX_PASSES = 20
MIN_SCORE_GAP = 0.2
RESULT_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_BYTES_PER_STEP = 2**18


@dataclass(frozen=True)
class LanguageModel(StoredModel):
    """Language classifier based on error-correcting output codes.

    ``codewords`` (entries of 1 or -1) and ``reliabilities`` have one row per language; ``weights`` has one row per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliabilities: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE
    ) -> LanguageModel:
        """Train on the full ``text`` and ``lang`` of up to ``max_examples_per_language`` documents per language.

        Rows with a null id, a null language or no letters are ignored. If no rows remain, the model has
        no languages. Raises an error if there are more than 256 languages.
        """
        labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
        examples = TrainingExamples.drawn(
            docs, labels, character_ngrams, max_examples_per_language
        )
        codebook = codewords(len(examples.labels))
        n_bits = codebook.shape[1]
        if len(codebook) < 2:
            return cls(
                examples.labels,
                codebook,
                np.ones(codebook.shape),
                np.zeros(0, np.int64),
                np.zeros((n_bits, 0)),
            )

        def score_by_doc_frequency(counts: DataFrame) -> DataFrame:
            doc_frequency = col("n_docs") / examples.per_label(examples.counts)
            return counts.groupBy("feature").agg(F.max(doc_frequency).alias("merit"))

        vocabulary = to_vector(
            examples.best_features(score_by_doc_frequency, MAX_FEATURES)["feature"]
        )
        # Balance the classes so each language has the same total weight regardless of its sample size.
        class_weights = examples.counts.mean() / examples.counts

        def compute_loss(
            parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
        ) -> tuple[float, np.ndarray]:
            signed_margins = codebook[labels] * _compute_margins(
                rows, parameters.reshape(n_bits, -1)
            )
            margin_grads = (
                -codebook[labels]
                * sigmoid(-signed_margins)
                * class_weights[labels, None]
            )
            gradient = np.concatenate(
                [
                    rows.transposed_times(grad, len(vocabulary))
                    for grad in margin_grads.T
                ]
            )
            return (
                class_weights[labels] @ np.logaddexp(0, -signed_margins).sum(axis=1),
                gradient,
            )

        def count_correct_bits(rows: SparseRows, labels: np.ndarray) -> np.ndarray:
            return np.eye(len(codebook))[labels].T @ (
                codebook[labels] * _compute_margins(rows, weights) > 0
            )

        initial_weights = np.zeros(n_bits * len(vocabulary))
        with examples.blocks(vocabulary) as blocks:
            weights = fit_parameters(
                blocks,
                compute_loss,
                initial_weights,
                np.full(len(initial_weights), L2_PENALTY),
                MAX_PASSES,
            )
            weights = weights.reshape(n_bits, -1).astype(np.float32)
            accuracy = (sum_over_blocks(blocks, count_correct_bits) + 1) / (
                examples.counts[:, None] + 2
            )
        return cls(
            examples.labels,
            codebook,
            accuracy / accuracy.mean(axis=1, keepdims=True),
            vocabulary,
            weights,
        )

    def transform(
        self, docs: DataFrame, min_score_gap: float = MIN_SCORE_GAP
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, using only the full ``text`` column.

        A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties resolve to
        the first language in sort order. Null texts and texts without letters are labeled ``und`` with
        score 0 and marked ambiguous, as are all texts if the model has no languages. Does not shuffle.
        """

        def predict(texts: pa.Array) -> pa.Array:
            rows = character_ngrams(texts)
            scores = self.decode(
                _compute_margins(rows.within(self.vocabulary), self.weights)
            )
            # Prepend two zero columns for "undetermined"; argmax picks the first if all scores are zero.
            scores = np.hstack(
                [
                    np.zeros((len(texts), 2)),
                    scores * (np.diff(rows.offsets) > 0)[:, None],
                ]
            )
            second, best = np.sort(scores)[:, -2:].T
            predictions = pa.array(
                [UNDETERMINED, UNDETERMINED, *map(str, self.languages)]
            ).take(scores.argmax(axis=1))
            return struct_array(
                lang_pred=predictions,
                score=best,
                ambiguous=(best - second < min_score_gap) | (best == 0),
            )

        return with_fields(
            docs,
            map_values(predict, sanitize_text(), RESULT_SCHEMA, _BYTES_PER_STEP),
            RESULT_SCHEMA,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins (one row per text) to language scores via a softmax of the negated weighted losses."""
        pos_weights, neg_weights = (
            self.reliabilities * (self.codewords == bit) for bit in (1, -1)
        )
        distances = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Codewords differ in half their bits, so this scaling converts a distance gap to a mean margin.
        gaps = (
            (distances - distances.min(axis=1, keepdims=True, initial=np.inf))
            * 2
            / (margins.shape[1] + 1)
        )
        return np.exp(-gaps) / np.exp(-gaps).sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Return rows of a Hadamard matrix without its constant column; any two differ in over half their bits.

    For up to five languages the code is exhaustive: it covers every binary split of the languages.
    """
    size = 2 ** max(1, min(n_languages - 1, 4), (n_languages - 1).bit_length())
    row_indices = np.array(
        sorted(range(size), key=int.bit_count)[:n_languages], np.int64
    )
    return np.where(
        np.bitwise_count(row_indices[:, None] & np.arange(1, size)) % 2, -1, 1
    )


def _compute_margins(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([rows.times(bit_weights) for bit_weights in weights])
