"""Cleaning and exploratory analysis of a movie catalogue whose numeric columns are stored as strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from tabspark.functions.numbers import floor_bucket
from tabspark.functions.sql_text import named
from tabspark.functions.text import first_token
from tabspark.operators.charts import box_stats, histogram
from tabspark.operators.cleaning import (
    coerce_types,
    convert_numeric_text,
    drop_missing,
    explode_list,
    numeric_text_report,
)
from tabspark.operators.columns import resolve_column_aliases, union_results
from tabspark.operators.correlation import correlation_matrix
from tabspark.operators.ordering import head, number_sorted, top_rows
from tabspark.operators.summaries import (
    group_distribution,
    group_stats,
    period_trend,
    text_profile,
    top_categories,
    value_counts,
)
from tabspark.plans.bounded import create_local_df
from tabspark.plans.prefix_scan import asc_sort_keys, desc_sort_keys
from tabspark.plans.workspace import run_concurrently, materialize
from tabspark.sources.csv_files import read_csv
from tabspark.sources.file_tree import find_csv_table
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import read_table, require_columns

ID = "movie_id"
# When there are several CSV files, prefer one whose name contains this keyword.
KEYWORD = "movie"
NUMERIC_COLUMNS = ["release_year", "runtime", "rating", "revenue", "budget"]
TEXT_COLUMNS = ["title", "genre", "director", *NUMERIC_COLUMNS]
YEAR_AND_RATING = {"release_year": "int", "rating": "double"}

# Accepted source headers for each column used in cleaning, in order of preference.
CLEANING_ALIASES = {
    "title": ["title", "movie_title", "name"],
    "genre": ["genre", "genres", "category"],
    "release_year": ["year", "release_year", "release date"],
    "rating": ["rating", "imdb_rating", "avg_vote"],
}
# Accepted source headers for each column used in charts, in order of preference.
CHART_ALIASES = {
    "rating": [
        "rating",
        "Rating",
        "imdb_rating",
        "IMDB_Rating",
        "avg_vote",
        "score",
        "ratingValue",
    ],
    "genre": ["genre", "genres", "Genre", "category", "Category"],
    "runtime": ["runtime", "Runtime", "duration", "length"],
    "revenue": ["revenue", "Revenue", "box_office", "box office", "gross"],
    "budget": ["budget", "Budget", "cost"],
    "year": ["year", "Year", "release_year", "releaseDate", "release_date"],
    "director": ["director", "Director", "Directors", "Director(s)", "director_name"],
}
# Roles (canonical column names) required by each chart.
CHART_ROLES = {
    "rating_histogram": {"rating"},
    "top_genres": {"genre"},
    "top_directors": {"director"},
    "rating_by_year": {"rating", "year"},
    "movies_per_year": {"year"},
    "genre_boxes": {"genre", "rating"},
}


def rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count and mean rating per decade, excluding movies without a title."""
    films = coerce_types(
        drop_missing(read_table(spark, data_dir, "movies"), ["title"]), YEAR_AND_RATING
    )
    trend = period_trend(
        films.withColumn("decade", floor_bucket(col("release_year"), 10)),
        "decade",
        "rating",
    )
    return trend.toDF("decade", "n_movies", "mean_rating")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: missing values, distinct values, mode and list delimiters."""
    return text_profile(read_table(spark, data_dir, "movies"), TEXT_COLUMNS)


def numeric_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mostly numeric string columns and count the values that fail to parse."""
    return numeric_text_report(read_table(spark, data_dir, "movies"), ID, TEXT_COLUMNS)


def movie_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns, using pairwise complete rows."""
    films = read_table(spark, data_dir, "movies")
    numeric_df = coerce_types(
        films, dict.fromkeys(NUMERIC_COLUMNS, "double"), drop_commas=True
    )
    return correlation_matrix(numeric_df, NUMERIC_COLUMNS)


def genre_rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the ratings in the six most frequent genres."""
    return _compute_genre_box_stats(
        coerce_types(
            read_table(spark, data_dir, "movies"),
            {"rating": "double"},
            drop_commas=True,
        )
    )


def director_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's movie count, mean rating, exact rating quartiles and top-rated movie."""
    films = coerce_types(
        drop_missing(read_table(spark, data_dir, "movies"), ["director"]),
        {"rating": "double"},
    )
    stats = group_distribution(films, "director", "rating", ID)
    return stats.toDF(
        "director",
        "n_movies",
        "n_rated",
        "mean_rating",
        "q1",
        "q2",
        "q3",
        "best_movie_id",
    )


def movie_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sort the catalogue by year ascending and rating descending, add row numbers and write it as ordered CSV."""
    films = coerce_types(
        read_table(spark, data_dir, "movies").select(ID, *YEAR_AND_RATING),
        YEAR_AND_RATING,
    )
    sort_keys = [
        *asc_sort_keys(col("release_year")),
        *desc_sort_keys(col("rating")),
        col(ID),
    ]
    sorted_df = materialize(number_sorted(films, sort_keys))
    with OutputWriter(spark, "movie_sorted_export", output_dir) as writer:
        writer.csv("sorted_movies", sorted_df)
    return sorted_df


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue as CSV and read it back with the same schema."""
    films = read_table(spark, data_dir, "movies")
    with OutputWriter(spark, "csv_round_trip", output_dir) as writer:
        writer.csv("movies", films)
    return read_csv(spark, writer.path("movies"), films.schema)


def movie_summary(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    *,
    splittable: bool = False,
) -> DataFrame:
    """Summarize a CSV catalogue: top-rated movies, mean rating per genre, movies per year and most frequent genre."""
    catalogue = _read_catalogue(spark, csv_path, splittable)
    require_columns(catalogue, [ID])
    with OutputWriter(spark, "movie_summary", output_dir) as writer:
        writer.report(columns=catalogue.columns, first_rows=head(catalogue, ID))
    films = materialize(
        coerce_types(catalogue, YEAR_AND_RATING).select(
            ID, "title", "genre", *YEAR_AND_RATING
        )
    )
    top_rated = top_rows(films, "rating", ID, 5)
    metrics = {
        "top_rated": top_rated.selectExpr(
            "string(place) AS item", ID, "title", "rating AS amount"
        ),
        "genre_mean": _to_chart_series(
            group_stats(films, "genre", "rating"), "genre", "mean"
        ),
        "year_count": _to_chart_series(
            value_counts(films, "release_year"), "release_year", "n_rows"
        ),
        "top_genre": _to_chart_series(
            top_categories(films, "genre", 1), "genre", "n_rows"
        ),
    }
    return union_results(metrics, "metric")


def movie_cleaning(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    *,
    splittable: bool = False,
) -> DataFrame:
    """Clean a CSV catalogue, add ``decade`` and ``first_genre``, and write it with a summary by each.

    Columns are resolved by alias. A missing column, including the id, is treated as all null and
    causes no rows to be dropped.
    """
    catalogue = materialize(_read_catalogue(spark, csv_path, splittable))
    roles = resolve_column_aliases(
        catalogue.columns, CLEANING_ALIASES, exact_first=False
    )
    missing_cols = [role for role in CLEANING_ALIASES if role not in roles]
    title_col, genre_col, year_col, rating_col = (
        roles.get(role, role) for role in CLEANING_ALIASES
    )

    filtered_df = drop_missing(catalogue, [title_col] if "title" in roles else [])
    padded_df = filtered_df.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )
    derived_cols = {
        "decade": floor_bucket(named(year_col), 10),
        "first_genre": first_token(named(genre_col)),
    }
    cleaned_df = coerce_types(
        padded_df, {year_col: "int", rating_col: "double"}
    ).withColumns(derived_cols)
    with OutputWriter(spark, "movie_cleaning", output_dir) as writer:
        writer.report(
            n_rows=catalogue.count(),
            n_columns=len(catalogue.columns),
            found=roles,
            absent=missing_cols,
        )
        writer.csv("cleaned_movies", cleaned_df.drop(*missing_cols))
        writer.csv(
            "rating_by_decade",
            period_trend(cleaned_df, "decade", rating_col).selectExpr(
                "decade", "mean AS mean_rating"
            ),
        )
        writer.csv(
            "genre_counts",
            value_counts(cleaned_df, "first_genre").orderBy(
                desc("n_rows"), "first_genre"
            ),
        )
    row_id = col(ID) if ID in catalogue.columns else lit(None).cast("bigint")
    result_df = cleaned_df.select(
        row_id, named(title_col), named(year_col), named(rating_col), *derived_cols
    )
    return result_df.toDF(ID, "title", "release_year", "rating", *derived_cols)


def movie_chart_tables(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    *,
    splittable: bool = False,
) -> DataFrame:
    """Find the CSV catalogue under ``root`` and write the data for its exploratory charts.

    Charts whose required columns are missing are skipped and listed in the report.
    """
    path = find_csv_table(spark, root, KEYWORD)
    catalogue = materialize(_read_catalogue(spark, path, splittable))
    roles = resolve_column_aliases(catalogue.columns, CHART_ALIASES)
    films = _prepare_chart_columns(catalogue, roles)
    available_charts = [
        name
        for name, required_roles in CHART_ROLES.items()
        if required_roles <= set(roles)
    ]
    tables = run_concurrently(
        spark,
        [
            lambda name=name: materialize(_CHART_BUILDERS[name](films))
            for name in available_charts
        ],
    )
    charts = dict(zip(available_charts, tables))

    # Without an id column, use file order to determine the first values of each column.
    indexed_df = (
        catalogue
        if ID in catalogue.columns
        else catalogue.withColumn(ID, monotonically_increasing_id())
    )
    converted_df, numeric_cols = convert_numeric_text(indexed_df, ID)
    with OutputWriter(spark, "movie_chart_tables", output_dir) as writer:
        if len(numeric_cols) > 1:
            charts["correlations"] = correlation_matrix(converted_df, numeric_cols)
        skipped_charts = [
            name for name in [*_CHART_BUILDERS, "correlations"] if name not in charts
        ]
        writer.report(
            catalogue=path,
            numeric_columns=numeric_cols,
            roles=roles,
            skipped_charts=skipped_charts,
        )
        for name, table in charts.items():
            writer.csv(name, table)
    bar_charts = {
        name: table
        for name, table in charts.items()
        if table.columns == ["item", "amount"]
    }
    return union_results(
        bar_charts or {"": create_local_df(spark, [], "item string, amount double")},
        "chart",
    )


def _read_catalogue(spark: SparkSession, path: str, splittable: bool) -> DataFrame:
    """Read a CSV catalogue, keeping all columns except the id as strings because titles may look numeric."""
    catalogue = read_csv(spark, path, splittable=splittable)
    return (
        catalogue.withColumn(ID, col(ID).try_cast("bigint"))
        if ID in catalogue.columns
        else catalogue
    )


def _prepare_chart_columns(catalogue: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Select columns under their role names, cast the rating to double and truncate the year to an integer."""
    films = catalogue.select(
        *[named(column).alias(role) for role, column in roles.items()]
    )
    films = coerce_types(
        films,
        {role: "double" for role in ("rating", "year") if role in roles},
        drop_commas=True,
    )
    return (
        films.withColumn("year", col("year").try_cast("bigint"))
        if "year" in roles
        else films
    )


def _to_chart_series(table: DataFrame, item_col: str, amount_col: str) -> DataFrame:
    return table.selectExpr(
        f"string({item_col}) AS item", f"double({amount_col}) AS amount"
    )


def _explode_genres(films: DataFrame) -> DataFrame:
    return explode_list(films, "genre")


def _compute_genre_box_stats(films: DataFrame) -> DataFrame:
    stats = box_stats(_explode_genres(films), "genre", "rating", n_groups=6)
    return stats.withColumnRenamed("n_values", "n_ratings")


_CHART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rating_histogram": lambda films: _to_chart_series(
        histogram(films, "rating", 20), "bin_no", "n_rows"
    ),
    "top_genres": lambda films: _to_chart_series(
        top_categories(_explode_genres(films), "genre", 10), "genre", "n_rows"
    ),
    "top_directors": lambda films: _to_chart_series(
        top_categories(films, "director", 10), "director", "n_rows"
    ),
    "rating_by_year": lambda films: _to_chart_series(
        period_trend(films, "year", "rating"), "year", "mean"
    ),
    "movies_per_year": lambda films: _to_chart_series(
        value_counts(films, "year"), "year", "n_rows"
    ),
    "genre_boxes": _compute_genre_box_stats,
}
