"""Test the language ID and toxicity classifiers. The languages and toxic terms defined here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabspark.llm import jobs
from tabspark.llm.language_id import LanguageModel, codewords
from tabspark.llm.toxicity import SeverityModel, ordinal_loss
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows, approx_array, load_table, to_pandas


class TestLanguageId:
    @pytest.mark.parametrize(
        "n_languages, n_bits", [(2, 1), (4, 7), (5, 15), (16, 15), (100, 127)]
    )
    def test_hamming_distance_exceeds_half_codeword_length(self, n_languages, n_bits):
        codebook = codewords(n_languages)
        distances = (codebook[:, None] != codebook).sum(axis=2)[
            np.triu_indices(n_languages, 1)
        ]
        assert (
            codebook.shape == (n_languages, n_bits) and (2 * distances > n_bits).all()
        )
        assert (np.abs(codebook.sum(axis=0)) < n_languages).all()

    def test_decode_corrects_bit_errors_and_downweights_unreliable_bits(self):
        codebook = codewords(5)
        margins = 4.0 * codebook * np.where(np.arange(15) < 3, -1, 1)
        assert list(
            LanguageModel([], codebook, np.ones(codebook.shape), None, None)
            .decode(margins)
            .argmax(axis=1)
        ) == [*range(5)]
        reliable_mask = np.where(codebook[0] != codebook[1], np.arange(15) > 9, 1.0)
        noisy_margins = 4.0 * np.where(reliable_mask, codebook[0], codebook[1])[None]
        for reliabilities, expected in (
            (np.ones(codebook.shape), 1),
            (np.tile(reliable_mask, (5, 1)), 0),
        ):
            assert (
                LanguageModel([], codebook, reliabilities, None, None)
                .decode(noisy_margins)
                .argmax()
                == expected
            )

    def test_classifies_multiple_languages_and_flags_edge_cases(self, spark, tmp_path):
        syllables = [
            consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"
        ]
        languages = {f"l{i}": random.Random(i).sample(syllables, 12) for i in range(7)}
        rows = [
            (n, generate_text(40, n, languages[f"l{n % 7}"]), f"l{n % 7}")
            for n in range(420)
        ]
        dirty_rows = [
            (None, "no id", "x"),
            (-1, None, "x"),
            (-2, "123", "x"),
            (-3, "no language", None),
            rows[0],
        ]
        model = LanguageModel.fit(
            create_documents_df(spark, rows[:350] + dirty_rows, "lang string"),
            max_examples_per_language=30,
        )
        model.save(spark, str(tmp_path / "model"))
        model = LanguageModel.load(spark, str(tmp_path / "model"))
        assert list(model.languages) == list(languages)
        holdout = to_pandas(
            model.transform(create_documents_df(spark, rows[350:], "lang string"))
        )
        assert (holdout.lang_pred == holdout.lang).all() and not holdout.ambiguous.any()

        texts = [*EDGE_CASE_TEXTS, "жук щи"]
        edge_cases = to_pandas(
            model.transform(
                create_documents_df(
                    spark,
                    [(*row, "replaced") for row in enumerate(texts)],
                    "score string",
                )
            )
        )
        assert list(edge_cases.lang_pred == "und") == [
            not any(map(str.isalpha, text or "")) for text in texts
        ]
        assert (
            edge_cases.score.between(0, 1).all()
            and edge_cases.ambiguous[edge_cases.lang_pred == "und"].all()
            and edge_cases.ambiguous.iloc[-1]
        )

    @pytest.mark.parametrize(
        "known, expected",
        [([], ("und", 0.0, True)), ([(1, "word", "en")], ("en", 1.0, False))],
    )
    def test_handles_zero_or_one_training_language(self, spark, known, expected):
        model = LanguageModel.fit(create_documents_df(spark, known, "lang string"))
        assert_rows(
            model.transform(create_documents_df(spark, [(1, "text")])),
            [(1, "text", *expected)],
        )
        assert model.transform(create_documents_df(spark, [])).isEmpty()

    def test_job_is_accurate_on_holdout_set(self, spark, data_dir):
        predictions = to_pandas(jobs.language_predictions(spark, data_dir)).merge(
            load_table(data_dir, "documents")
        )
        holdout = predictions[predictions.held_out]
        assert (
            0.28 < len(holdout) / len(predictions) < 0.39
            and (holdout.lang_pred == holdout.lang).mean() > 0.97
        )
        assert predictions.ambiguous[predictions.n_chars > 300].mean() < 0.01


class TestToxicity:
    def test_loss_is_negative_log_likelihood_and_gradients_match_finite_differences(
        self,
    ):
        labels = np.array([0, 1, 2, 3, 1])
        weights = np.array([1.0, 2.0, 1.0, 0.5, 1.0])
        params = np.array([0.3, -1.0, 2.0, 0.0, 9.0, -1.0, 0.5, 2.0])

        def compute_loss(x):
            return ordinal_loss(x[:5], x[5:], labels, weights)

        cumulative_probs = 1 / (1 + np.exp(params[:5, None] - params[5:]))
        assert compute_loss(params)[0] == pytest.approx(
            -weights
            @ np.log(np.diff(cumulative_probs, prepend=0, append=1)[range(5), labels])
        )
        gradients = [
            (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-6
            for step in 1e-6 * np.eye(8)
        ]
        assert np.concatenate(compute_loss(params)[1:]) == approx_array(gradients, 1e-6)

    def test_learns_four_ordinal_grades(self, spark, tmp_path):
        toxic_terms = {0: "", 1: "Grumph,", 2: "BLARG", 5: "zonk!"}
        rows = [
            (n, f"{generate_text(40, n)} {word} {word}", grade)
            for n, (grade, word) in enumerate([*toxic_terms.items()] * 130)
        ]
        dirty_rows = [(-1, None, 5), (-2, "zonk", None), (None, "zonk", 0), rows[0]]
        train_df = create_documents_df(spark, rows[:440] + dirty_rows, "level int")
        model = SeverityModel.fit(
            train_df, train_df, "level", max_examples_per_grade=100
        )
        model.save(spark, str(tmp_path / "model"))
        model = SeverityModel.load(spark, str(tmp_path / "model"))
        assert (
            list(model.grades) == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
        )

        holdout = to_pandas(
            model.transform(create_documents_df(spark, rows[440:], "level int"))
        )
        probabilities = np.stack(holdout.grade_probabilities)
        assert (holdout.grade == holdout.level).mean() > 0.95 and list(
            holdout.toxic
        ) == list(holdout.grade > 0)
        assert holdout.severity.to_numpy() == approx_array(probabilities @ model.grades)
        assert probabilities.sum(axis=1) == approx_array(np.ones(len(holdout)))

        edge_cases = to_pandas(
            model.transform(
                create_documents_df(
                    spark,
                    [(*row, "replaced") for row in enumerate(EDGE_CASE_TEXTS)],
                    "toxic string",
                )
            )
        )
        assert not edge_cases.toxic.any() and (edge_cases.severity[:3] == 0).all()

    @pytest.mark.parametrize("known", [[], [(1, "word")], [(0, "word"), (1, "word")]])
    def test_predicts_non_toxic_when_training_data_is_uninformative(self, spark, known):
        docs_df = create_documents_df(spark, known)
        model = SeverityModel.fit(docs_df, docs_df.withColumn("toxic", col("doc_id")))
        assert (
            not model.transform(create_documents_df(spark, [(1, "word")])).first().toxic
        )
        assert model.transform(create_documents_df(spark, [])).isEmpty()

    def test_high_recall_and_low_false_positive_rate_on_holdout_set(
        self, spark, data_dir
    ):
        large_data_dir = data_dir.replace("sf0.01", "sf0.1")
        docs_df, labels_df = (
            spark.read.parquet(f"{large_data_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
        model = SeverityModel.fit(docs_df, labels_df.where("doc_id % 4 > 0"))
        holdout_df = docs_df.join(
            labels_df.where("doc_id % 4 = 0").withColumnRenamed("toxic", "actual"),
            "doc_id",
        )
        positive_rates = (
            to_pandas(model.transform(holdout_df).select("actual", "toxic"))
            .groupby("actual")
            .toxic.mean()
        )
        assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
