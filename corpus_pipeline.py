"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and returns a
DataFrame. All stages except the last preserve the input columns. The two classifiers are trained on the
``documents`` and ``labels`` tables in ``sf_dir``. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tabspark.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from tabspark.llm.jobs import PACKING_VOCABULARY
from tabspark.llm.language_id import LanguageModel
from tabspark.llm.packing import tokenize_and_split, pack_pieces
from tabspark.llm.substring_dedup import remove_repeated_passages
from tabspark.llm.tokens import HuggingFaceEncoder, resolve_tokenizer_file
from tabspark.llm.toxicity import SeverityModel
from tabspark.plans.workspace import new_scratch_path, repartition_if_small
from tabspark.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language prediction."""
    model = LanguageModel.fit(read_table(spark, sf_dir, "documents"))
    return (
        model.transform(repartition_if_small(_nest_input_row(docs), "doc_id"))
        .filter("NOT ambiguous")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents above the lowest severity level. Keep null and empty texts, and all rows if no labels exist."""
    model = SeverityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.transform(repartition_if_small(_nest_input_row(docs), "doc_id"))
        .filter("NOT toxic")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate class and deduplicate repeated rows. Texts with no words are all kept."""
    return deduplicate_by_class(docs, jaccard_classes(docs))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and recompute ``n_chars`` for modified texts.

    Documents that lose all their words are dropped; those that had no words to begin with are kept.
    """
    cleaned_df = remove_repeated_passages(
        _nest_input_row(docs).withColumn("row", col("row").dropFields("text"))
    )
    updated_cols = {
        "text": col("text"),
        "n_chars": expr("if(n_removed > 0, length(text), row.n_chars)"),
    }
    retained_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(
        *[updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a 1,024-token sequence. Null text is treated as empty."""
    encoder = HuggingFaceEncoder(resolve_tokenizer_file(PACKING_VOCABULARY))
    return pack_pieces(
        tokenize_and_split(
            repartition_if_small(docs.select("doc_id", "text"), "doc_id"), encoder
        ).drop("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new Parquet directory and reading it back."""
    base_dir = output_dir or new_scratch_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in a struct to avoid name collisions with output columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
