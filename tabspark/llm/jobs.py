"""Jobs that run each operator on the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tabspark.llm import quality
from tabspark.llm.byte_bpe import ByteBpe
from tabspark.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD, jaccard_classes
from tabspark.llm.language_id import MAX_EXAMPLES_PER_LANGUAGE, LanguageModel
from tabspark.llm.packing import (
    CAPACITY,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tabspark.llm.page_differencing import extract_main_text
from tabspark.llm.substring_dedup import remove_repeated_passages
from tabspark.llm.token_files import read_token_files, write_token_files
from tabspark.llm.tokens import HuggingFaceEncoder, resolve_tokenizer_file
from tabspark.llm.toxicity import MAX_EXAMPLES_PER_GRADE, SeverityModel
from tabspark.plans.workspace import new_scratch_path, repartition_if_small
from tabspark.sources.tables import read_table

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
STORAGE_VOCABULARY = "word_bpe_49k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing template content shared with neighbouring pages."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out),
        max_examples_per_language,
    )
    predictions = model.transform(_load_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_examples_per_grade: int = MAX_EXAMPLES_PER_GRADE,
) -> DataFrame:
    """Return each document's expected severity and toxicity flag, using a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = SeverityModel.fit(docs, labels, "toxic", max_examples_per_grade).transform(
        _load_texts(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "severity", "grade", "grade_probabilities")


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining text.

    Words are removed if they are part of a 50-word passage that appears in an earlier document.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def packing_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk's length, checksum and position in the packed training sequences."""
    encoder = HuggingFaceEncoder(
        resolve_tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    )
    return pack_pieces(
        tokenize_and_split(_load_texts(spark, data_dir), encoder, capacity).drop("ids"),
        capacity,
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the packed training sequences as token ids, with the source document and length of each chunk."""
    encoder = HuggingFaceEncoder(
        resolve_tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    )
    return assemble_sequences(
        pack_pieces(
            tokenize_and_split(_load_texts(spark, data_dir), encoder, capacity),
            capacity,
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and standard policies."""
    evaluated = quality.apply_policy(
        quality.evaluate_rules(_load_texts(spark, data_dir)), quality.STANDARD
    )
    evaluated = evaluated.withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE, col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, "policy", "failed_bits", "n_lines", "n_letters", "n_capitals"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the failing documents and the documents and words dropped by that rule alone."""
    return quality.rule_ablations(quality.evaluate_rules(_load_texts(spark, data_dir)))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(
        resolve_tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return tokenizer.with_round_trip(_load_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a new ``tokens`` directory, then read back each document's location and checksum."""
    tokens_dir = f"{output_dir or new_scratch_path(spark, 'token_file_index')}/tokens"
    encoder = HuggingFaceEncoder(
        resolve_tokenizer_file(STORAGE_VOCABULARY, tokenizer_dir)
    )
    write_token_files(read_table(spark, data_dir, "documents"), tokens_dir, encoder)
    return read_token_files(spark, tokens_dir, with_ids=False)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
