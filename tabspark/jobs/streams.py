"""Streaming jobs that incrementally update tables from Parquet files in a landing directory.

Each run processes the files added since the last run with the same ``output_dir`` and returns the
stored result. A run can be interrupted at any point; the next resumes without losing or duplicating rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tabspark.functions.numbers import parse_number
from tabspark.functions.text import first_token
from tabspark.jobs.datasets import BIOPSIES
from tabspark.jobs.movies import TEXT_COLUMNS
from tabspark.ml.trees.leaf_table import LeafEnsemble
from tabspark.operators.cleaning import drop_missing
from tabspark.plans.workspace import run_concurrently, new_scratch_path, materialize
from tabspark.streaming.arrivals import process_available_batches, read_landing_stream
from tabspark.streaming.stored_tables import (
    update_stored_aggregate,
    read_batches,
    write_batch,
)

MOVIE_SCHEMA = ", ".join(
    [
        "movie_id bigint",
        *(f"{name} string" for name in TEXT_COLUMNS),
        "listed_at timestamp",
    ]
)
BIOPSY_SCHEMA = ", ".join(
    [
        "biopsy_id bigint",
        *(f"{name} double" for name in BIOPSIES.features),
        "diagnosis int",
    ]
)
CONFUSION_SCHEMA = "actual int, prediction int, n_rows bigint, probability_sum double"
FILES_PER_BATCH = 1_000
MICROS_PER_DAY = 86_400_000_000


def stream_genre_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the stored movie count per first genre, skipping rows with a missing title or genre."""
    films = drop_missing(
        read_landing_stream(spark, landing_dir, MOVIE_SCHEMA, files_per_batch),
        ["title", "genre"],
    )
    counts = films.groupBy(first_token(col("genre")).alias("first_genre")).agg(
        count("*").alias("n_movies")
    )
    return update_stored_aggregate(
        counts,
        ["first_genre"],
        output_dir or new_scratch_path(spark, "stream_genre_counts"),
    )


def stream_daily_ratings(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the movie count and mean rating per UTC listing date. Late-arriving rows are never dropped."""
    films = drop_missing(
        read_landing_stream(spark, landing_dir, MOVIE_SCHEMA, files_per_batch),
        ["listed_at"],
    )
    # Derive the date from epoch microseconds, because casting to a date would use the session time zone.
    micros_sql = "unix_micros(listed_at)"
    utc_date = expr(
        f"date_from_unix_date(int(({micros_sql} - pmod({micros_sql}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )
    daily_stats = (
        films.select(
            utc_date.alias("listed_on"), parse_number(col("rating")).alias("rating")
        )
        .groupBy("listed_on")
        .agg(
            count("*").alias("n_movies"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
        )
    )
    return update_stored_aggregate(
        daily_stats,
        ["listed_on"],
        output_dir or new_scratch_path(spark, "stream_daily_ratings"),
    )


def stream_forest_scoring(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    leaves_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming biopsy once with a saved leaf table and return the cumulative confusion matrix.

    Rows that cannot be scored are written to ``unscored``. A null or invalid diagnosis is counted as -1.
    """
    base_dir = output_dir or new_scratch_path(spark, "stream_forest_scoring")
    ensemble = LeafEnsemble(spark.read.parquet(leaves_path), BIOPSIES.features)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        biopsies = materialize(ensemble.score(batch_df, BIOPSIES.id_col))
        scored_df = biopsies.filter("probability IS NOT NULL")
        confusion_groups = scored_df.groupBy(
            expr("if(diagnosis IN (0, 1), diagnosis, -1) AS actual"), "prediction"
        )
        tables = {
            "predictions": scored_df.select(
                BIOPSIES.id_col, "probability", "prediction"
            ),
            "unscored": biopsies.filter("probability IS NULL").drop(
                "probability", "prediction"
            ),
            "confusion": confusion_groups.agg(
                count("*").alias("n_rows"),
                F.sum("probability").alias("probability_sum"),
            ),
        }
        run_concurrently(
            spark,
            [
                partial(write_batch, f"{base_dir}/{name}", df, batch_id)
                for name, df in tables.items()
            ],
        )

    process_available_batches(
        read_landing_stream(spark, landing_dir, BIOPSY_SCHEMA, files_per_batch),
        process_batch,
        f"{base_dir}/progress",
        "append",
    )
    batch_counts = read_batches(spark, f"{base_dir}/confusion", CONFUSION_SCHEMA)
    return batch_counts.groupBy("actual", "prediction").agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(probability_sum) / sum(n_rows) AS mean_probability"),
    )
