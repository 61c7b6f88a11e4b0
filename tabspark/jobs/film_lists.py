"""Clean and chart all CSV film lists in ``movie_files`` in one query plan, resolving columns from each header."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from tabspark.functions.numbers import floor_bucket, looks_numeric, parse_number
from tabspark.functions.text import empty_to_null, first_token
from tabspark.jobs.movie_files import filter_csv_files
from tabspark.jobs.movies import (
    CHART_ALIASES,
    CHART_ROLES,
    CLEANING_ALIASES,
    YEAR_AND_RATING,
)
from tabspark.operators.charts import box_stats, group_histograms
from tabspark.operators.cleaning import (
    NUMERIC_FRACTION_THRESHOLD,
    INFERENCE_SAMPLE_VALUES,
    coerce_types,
    explode_list,
)
from tabspark.operators.columns import union_results
from tabspark.plans.workspace import run_concurrently, materialize
from tabspark.sources.csv_text import (
    format_csv_line,
    parse_csv_records,
    find_position_ignore_case,
    parse_header,
    find_alias_position,
)
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table

ID = "file_id"


def film_list_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each film list and write it out with its mean rating per decade and row counts by first genre.

    No ID column is required. Records whose field count differs from the header's are dropped, as are
    records with a missing title if the file has a title column.
    """
    positions = {
        role: find_position_ignore_case(col("header"), aliases)
        for role, aliases in CLEANING_ALIASES.items()
    }
    files, records = _load_film_lists(spark, data_dir, positions)
    films = coerce_types(
        records.filter("at.title IS NULL OR title IS NOT NULL"), YEAR_AND_RATING
    ).withColumns(
        {
            "decade": floor_bucket(col("release_year"), 10),
            "first_genre": first_token(col("genre")),
        }
    )
    films = materialize(films)
    decade_ratings = _mean_rating_by_item(films, "decade")
    genre_counts = _count_by_item(films, "first_genre")
    with OutputWriter(spark, "film_list_cleaning", output_dir) as writer:
        writer.csv(
            "files",
            _build_file_report(files, positions).join(
                _count_rows_per_file(files, records), ID
            ),
        )
        writer.lines(
            "cleaned_lists",
            _build_cleaned_csv_lines(files, films),
            by=ID,
            order="record_no",
        )
        writer.csv(
            "rating_by_decade",
            decade_ratings.toDF(ID, "decade", "mean_rating").orderBy(ID, "decade"),
        )
        writer.csv(
            "genre_counts",
            genre_counts.orderBy(ID, desc("amount"), "item").toDF(
                ID, "first_genre", "n_rows"
            ),
        )
    valid_counts = _count_rows_per_file(files, films).selectExpr(
        ID, "'all' AS item", "n_rows AS amount"
    )
    return _union_results(
        {
            "kept": valid_counts,
            "decade_rating": decade_ratings,
            "genre_count": genre_counts,
        },
        "metric",
    )


def film_list_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exploratory chart data for each film list, skipping and reporting charts that lack required columns."""
    roles = sorted(set.union(*CHART_ROLES.values()))
    positions = {
        role: find_alias_position(col("header"), lit(CHART_ALIASES[role]))
        for role in roles
    }
    files, records = _load_film_lists(spark, data_dir, positions)
    films = coerce_types(
        records.select(ID, *roles),
        {"rating": "double", "year": "double"},
        drop_commas=True,
    )
    films = materialize(films.withColumn("year", col("year").try_cast("bigint")))
    genres = explode_list(films, "genre")
    builders = {
        "rating_histogram": lambda: group_histograms(films, ID, "rating", 20).toDF(
            ID, "item", "amount"
        ),
        "top_genres": lambda: _get_top_k_items(genres, "genre", 10),
        "top_directors": lambda: _get_top_k_items(films, "director", 10),
        "movies_per_year": lambda: _count_by_item(films, "year"),
        "rating_by_year": lambda: _mean_rating_by_item(films, "year"),
        "genre_boxes": partial(_compute_genre_box_stats, genres),
        "correlations": partial(_correlate_numeric_columns, files, records),
    }
    charts = dict(
        zip(
            builders,
            run_concurrently(
                spark,
                [
                    lambda build=build: materialize(build())
                    for build in builders.values()
                ],
            ),
        )
    )

    def get_name_if_skipped(chart: str) -> Column:
        return when(
            expr(" OR ".join(f"{role}_column IS NULL" for role in CHART_ROLES[chart])),
            chart,
        )

    with OutputWriter(spark, "film_list_chart_tables", output_dir) as writer:
        skipped_charts = concat_ws(" ", *map(get_name_if_skipped, CHART_ROLES))
        writer.csv(
            "files",
            _build_file_report(files, positions).withColumn(
                "skipped_charts", skipped_charts
            ),
        )
        for name, table in charts.items():
            writer.csv(name, table)
    return _union_results(
        {name: table for name, table in charts.items() if "amount" in table.columns},
        "chart",
    )


def _load_film_lists(
    spark: SparkSession, data_dir: str, positions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the files with their ``header`` and role positions (``at``), and their parsed, well-formed records."""
    files = filter_csv_files(read_table(spark, data_dir, "movie_files"))
    files = files.withColumn("header", parse_header(col("file_text")))
    files = files.withColumn(
        "at", struct(*[position.alias(role) for role, position in positions.items()])
    )
    records = parse_csv_records(
        files.select(ID, "file_text", "at", size("header").alias("width")),
        ID,
        "file_text",
    )
    role_cols = [
        empty_to_null(expr(f"get(fields, at.{role} - 1)")).alias(role)
        for role in positions
    ]
    records = (
        materialize(records)
        .filter("record_no > 0 AND size(fields) = width")
        .select("*", *role_cols)
    )
    return materialize(files.drop("file_text")), records


def _build_file_report(files: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
    matched_cols = [
        f"get(header, at.{role} - 1) AS {role}_column" for role in positions
    ]
    return files.selectExpr(ID, "file_path", "size(header) AS n_columns", *matched_cols)


def _count_rows_per_file(files: DataFrame, records: DataFrame) -> DataFrame:
    increments = files.selectExpr(ID, "0L AS n").union(records.selectExpr(ID, "1L"))
    return increments.groupBy(ID).agg(F.sum("n").alias("n_rows"))


def _build_cleaned_csv_lines(files: DataFrame, films: DataFrame) -> DataFrame:
    """Build each file's CSV lines: original columns with numeric year and rating, plus available derived columns."""

    def build_line(fields_sql: str, decade_sql: str, genre_sql: str) -> Column:
        derived_exprs = [
            f"if(at.{role} IS NULL, array(), array({value}))"
            for role, value in (("release_year", decade_sql), ("genre", genre_sql))
        ]
        return format_csv_line(
            expr(f"concat({fields_sql}, {', '.join(derived_exprs)})")
        ).alias("line")

    numeric_cases = " ".join(
        f"WHEN at.{role} THEN string({role})" for role in YEAR_AND_RATING
    )
    headers = files.filter("size(header) > 0").select(
        ID, lit(0), build_line("header", "'decade'", "'first_genre'")
    )
    record_line = build_line(
        f"transform(fields, (field, n) -> CASE n + 1 {numeric_cases} ELSE field END)",
        "string(decade)",
        "first_genre",
    )
    return films.select(ID, "record_no", record_line).union(headers)


def _count_by_item(films: DataFrame, item_col: str) -> DataFrame:
    return (
        films.dropna(subset=item_col)
        .groupBy(ID, col(item_col).alias("item"))
        .agg(count("*").alias("amount"))
    )


def _mean_rating_by_item(films: DataFrame, item_col: str) -> DataFrame:
    rated_films = films.dropna(subset=[item_col, "rating"])
    return rated_films.groupBy(ID, col(item_col).alias("item")).agg(
        avg("rating").alias("amount")
    )


def _get_top_k_items(films: DataFrame, item_col: str, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(ID).orderBy(desc("amount"), "item"))
    return (
        _count_by_item(films, item_col)
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .drop("place")
    )


def _union_results(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    typed_tables = {
        name: table.selectExpr(ID, "string(item) AS item", "double(amount) AS amount")
        for name, table in tables.items()
    }
    return union_results(typed_tables, tag_col).select(ID, tag_col, "item", "amount")


def _compute_genre_box_stats(genres: DataFrame) -> DataFrame:
    rated_films = genres.dropna(subset="rating")
    top_genre_films = rated_films.join(
        _get_top_k_items(rated_films, "genre", 6).selectExpr(ID, "item AS genre"),
        [ID, "genre"],
    )
    stats = box_stats(
        top_genre_films.select(struct(ID, "genre").alias("box"), "rating"),
        "box",
        "rating",
    )
    return stats.select("box.*", "*").drop("box")


def _detect_numeric_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return, per file, the indices (``columns``) of columns whose first non-empty values are mostly numeric.

    Values from a file's leading records always fit in the inference sample, so they are pre-aggregated into one
    row per column that sorts first. Only values from later records are ranked, to fill the rest of the sample.
    """
    max_files_per_id = files.groupBy(ID).count().agg(F.max("count")).first()[0] or 1
    is_leading = col("record_no") <= INFERENCE_SAMPLE_VALUES // max_files_per_id
    is_numeric = looks_numeric(col("field")).cast("bigint")
    cells = records.select(
        ID, "record_no", posexplode("fields").alias("column_no", "field")
    ).filter("field != ''")
    leading_counts = cells.filter(is_leading).groupBy(ID, "column_no")
    leading_counts = leading_counts.agg(
        count("*").alias("n_values"), F.sum(is_numeric).alias("n_numbers")
    )
    candidates = leading_counts.unionByName(
        cells.filter(~is_leading).withColumn("n_values", lit(1)),
        allowMissingColumns=True,
    )

    column_window = Window.partitionBy(ID, "column_no").orderBy(
        asc_nulls_first("record_no")
    )
    running_window = column_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = candidates.withColumns(
        {
            "place": row_number().over(running_window),
            "n_seen": F.sum("n_values").over(running_window),
        }
    )
    # The row number limit lets each task drop excess rows before the shuffle.
    samples = ranked_df.filter(
        f"place <= {INFERENCE_SAMPLE_VALUES} AND n_seen <= {INFERENCE_SAMPLE_VALUES}"
    ).groupBy(ID, "column_no")
    numeric_fractions = samples.agg(
        (F.sum(coalesce("n_numbers", is_numeric)) / F.sum("n_values")).alias("share")
    )
    return (
        numeric_fractions.filter(col("share") > NUMERIC_FRACTION_THRESHOLD)
        .groupBy(ID)
        .agg(collect_list("column_no").alias("columns"))
    )


def _compute_pairwise_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per file and column pair ``a < b``, over records where both are numeric."""

    def parse_cell(field: Column, column_no: Column) -> Column:
        return struct(
            column_no.alias("column_no"),
            parse_number(field, drop_commas=True).alias("value"),
        )

    numeric_cells = F.filter(
        transform("fields", parse_cell), lambda cell: cell["value"].isNotNull()
    )
    exploded_df = records.select(ID, numeric_cells.alias("numbers")).selectExpr(
        "*", "inline_outer(numbers) AS (a, x)"
    )
    pairs = exploded_df.selectExpr(
        ID, "a", "x", "inline_outer(numbers) AS (b, y)"
    ).filter("a < b")
    # Rounding error from merging partial aggregates can give a constant column a non-zero variance.
    both_non_constant = "min(x) < max(x) AND min(y) < max(y)"
    pearson_sql = (
        "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    )
    return pairs.groupBy(ID, "a", "b").agg(
        count("*").alias("n_rows"),
        expr(f"if({both_non_constant}, {pearson_sql}, NULL) AS correlation"),
    )


def _correlate_numeric_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """Compute, per file, the correlation of each pair of columns inferred to be numeric.

    Pairs are filtered after aggregation to avoid shuffling individual records.
    """
    numeric_cols_df = _detect_numeric_columns(files, records).join(files, ID)
    pairs = (
        numeric_cols_df.withColumn("a", explode("columns"))
        .withColumn("b", explode("columns"))
        .filter("a < b")
    )
    named_pairs = pairs.selectExpr(
        ID, "a", "b", "header[a] AS column_a", "header[b] AS column_b"
    )
    return named_pairs.join(
        _compute_pairwise_correlations(records), [ID, "a", "b"], "left"
    ).selectExpr(
        ID, "column_a", "column_b", "coalesce(n_rows, 0L) AS n_rows", "correlation"
    )
