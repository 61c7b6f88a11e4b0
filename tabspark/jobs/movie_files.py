"""CSV discovery and ingestion jobs for ``movie_files``, a directory tree stored as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from tabspark.functions.text import empty_to_null
from tabspark.jobs.movies import (
    CHART_ALIASES,
    CLEANING_ALIASES,
    KEYWORD,
    YEAR_AND_RATING,
)
from tabspark.operators.cleaning import coerce_types
from tabspark.plans.workspace import new_scratch_path, materialize
from tabspark.sources.csv_shape import csv_shape
from tabspark.sources.csv_text import (
    parse_csv_records,
    find_position_ignore_case,
    parse_header,
    infer_column_types,
    match_header_alias,
)
from tabspark.sources.file_tree import (
    choose_csv,
    list_files,
    filename_contains,
    decode_path,
    write_file_tree,
)
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table


def csv_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the files to a scratch directory, list the CSVs and report the shape of the most likely film catalog."""
    root = new_scratch_path(spark, "movie_files")
    write_file_tree(
        read_table(spark, data_dir, "movie_files"), "file_path", "file_text", root
    )
    return _build_file_inventory(
        list_files(spark, root).withColumn("file_path", decode_path(col("location"))),
        root,
    )


def csv_discovery_in_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the CSV files in an existing directory tree and report the shape of the most likely film catalog."""
    return _build_file_inventory(
        list_files(spark, root).withColumn("file_path", col("location")), root
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and missing value count of every column in each CSV file."""
    return infer_column_types(_load_csv_files(spark, data_dir), "file_id", "file_text")


def column_role_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each role to a header field in each CSV file and report whether the match was exact."""
    headers = _load_csv_files(spark, data_dir).select(
        "file_id", parse_header(col("file_text")).alias("header")
    )
    aliases_by_role = create_map(
        *[lit(part) for entry in CHART_ALIASES.items() for part in entry]
    )
    return (
        headers.select("*", explode(aliases_by_role).alias("role_name", "aliases"))
        .withColumn("match", match_header_alias(col("header"), col("aliases")))
        .select("file_id", "role_name", "match.*")
    )


def movie_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load film lists with differing headers into one typed table.

    Records with the wrong field count are quarantined, and files with no recognized columns are reported.
    """
    positions = [
        find_position_ignore_case(col("header"), aliases).alias(role)
        for role, aliases in CLEANING_ALIASES.items()
    ]
    files = (
        _load_csv_files(spark, data_dir)
        .withColumn("header", parse_header(col("file_text")))
        .withColumns({"width": size("header"), "at": struct(*positions)})
    )
    is_film_list = coalesce(*[f"at.{role}" for role in CLEANING_ALIASES]).isNotNull()
    film_lists = files.filter(is_film_list).select(
        "file_id", "file_text", "width", "at"
    )
    records = materialize(
        parse_csv_records(film_lists, "file_id", "file_text").filter("record_no > 0")
    )

    key_cols = ["file_id", col("record_no").cast("bigint")]
    role_cols = [
        empty_to_null(expr(f"get(fields, at.{role} - 1)")).alias(role)
        for role in CLEANING_ALIASES
    ]
    films = coerce_types(
        records.filter("size(fields) = width").select(*key_cols, *role_cols),
        YEAR_AND_RATING,
    )
    with OutputWriter(spark, "movie_files_ingest", output_dir) as writer:
        writer.table("films", films)
        writer.table(
            "malformed_records",
            records.filter("size(fields) != width").select(
                *key_cols, "width", "fields"
            ),
        )
        writer.csv(
            "unrecognized_files",
            files.filter(~is_film_list).select("file_id", "file_path"),
        )
    return spark.read.schema(films.schema).parquet(writer.path("films"))


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in '.csv' (case-sensitive)."""
    return files.filter(col("file_path").endswith(".csv"))


def _load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_csv_files(read_table(spark, data_dir, "movie_files"))


def _build_file_inventory(files: DataFrame, root: str) -> DataFrame:
    """Flag the first CSV with 'movie' in its name, falling back to the first CSV, and count its columns and records."""
    csv_files = filter_csv_files(files)
    selected_location = choose_csv(csv_files, "file_path", KEYWORD)
    is_selected = col("location") == selected_location
    n_columns, n_records = csv_shape(files.sparkSession, root, selected_location)
    return csv_files.select(
        "file_path",
        filename_contains(col("file_path"), KEYWORD).alias("has_keyword"),
        is_selected.alias("selected"),
        when(is_selected, n_columns).alias("n_columns"),
        when(is_selected, n_records).cast("bigint").alias("n_records"),
    )
