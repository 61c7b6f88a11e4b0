import pytest

from tabspark.jobs import movies, passengers
from tests.support import assert_rows, to_pandas, read_csv_output, read_report

# Synthetic test data with intentionally invalid values.
CATALOGUE_CSV = """movie_id,NAME,Genres,Year,avg_vote,box office
1,"Dust, Again","Drama| Comedy",1994.0,8,"1,000"
2,1917,Drama,1999,6,2000
3,,Horror,2001,4,3000
4,Later,,TBA,unrated,$4
"""


@pytest.fixture
def catalogue(tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a_halls.csv").write_text("hall\nNorth\n")
    (tmp_path / "in" / "deep" / "Movies.csv").write_text(CATALOGUE_CSV)
    return tmp_path / "in" / "deep" / "Movies.csv"


def test_cleaning_resolves_column_aliases_and_writes_summaries(
    spark, catalogue, tmp_path
):
    expected = [
        (1, "Dust, Again", 1994, 8.0, 1990, "Drama"),
        (2, "1917", 1999, 6.0, 1990, "Drama"),
        (4, "Later", *[None] * 4),
    ]
    assert_rows(movies.movie_cleaning(spark, str(catalogue), str(tmp_path)), expected)
    assert list(read_csv_output(tmp_path / "cleaned_movies")["box office"]) == [
        "1,000",
        "2000",
        "$4",
    ]
    assert read_csv_output(tmp_path / "rating_by_decade").to_numpy().tolist() == [
        [1990, 7]
    ]
    assert read_csv_output(tmp_path / "genre_counts").to_numpy().tolist() == [
        ["Drama", 2]
    ]
    assert (read_report(tmp_path)["n_rows"], read_report(tmp_path)["n_columns"]) == (
        4,
        6,
    )


def test_cleaning_without_any_known_column_keeps_all_rows(spark, catalogue, tmp_path):
    catalogue.write_text("movie_id,other\n1,x\n")
    assert_rows(
        movies.movie_cleaning(spark, str(catalogue), str(tmp_path)), [(1, *[None] * 5)]
    )
    assert read_report(tmp_path)["absent"] == list(movies.CLEANING_ALIASES)


def test_charts_with_missing_columns_are_skipped_and_reported(
    spark, catalogue, tmp_path
):
    charts = to_pandas(
        movies.movie_chart_tables(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        "chart",
        "item",
    )
    report = read_report(tmp_path / "out")
    assert (report["catalogue"], report["skipped_charts"]) == (
        str(catalogue),
        ["top_directors"],
    )
    assert report["numeric_columns"] == ["Year", "avg_vote", "box office"]
    assert charts.query("chart == 'top_genres'").iloc[:, 1:].to_numpy().tolist() == [
        ["Comedy", 1],
        ["Drama", 2],
        ["Horror", 1],
    ]
    assert len(read_csv_output(tmp_path / "out" / "genre_boxes")) == 3
    assert read_csv_output(tmp_path / "out" / "correlations").correlation[
        5
    ] == pytest.approx(-1)


def test_cleaning_and_charts_do_not_require_id_column(spark, catalogue, tmp_path):
    catalogue.write_text("Title,Year,Rating\nA,1994,8\nB,1995,6\n")
    expected = [(None, "A", 1994, 8.0, 1990, None), (None, "B", 1995, 6.0, 1990, None)]
    assert_rows(
        movies.movie_cleaning(
            spark, str(catalogue), str(tmp_path / "out"), splittable=True
        ),
        expected,
    )
    assert "movie_id" not in read_csv_output(tmp_path / "out" / "cleaned_movies")
    trend_df = (
        movies.movie_chart_tables(spark, str(tmp_path / "in"))
        .where("chart = 'rating_by_year'")
        .drop("chart")
    )
    assert_rows(trend_df, [("1994", 8.0), ("1995", 6.0)])


def test_charts_fail_without_a_csv_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        movies.movie_chart_tables(spark, str(tmp_path))


def test_movie_summary(spark, catalogue):
    catalogue.write_text(
        "movie_id,title,genre,release_year,rating\n10,007,b,2000,5\n9,,a,2000,5\n8,x,c,,\n"
    )
    expected = [
        ("top_rated", "1", 9, None, 5.0),
        ("top_rated", "2", 10, "007", 5.0),
        *[
            ("genre_mean", genre, None, None, mean)
            for genre, mean in {"a": 5.0, "b": 5.0, "c": None}.items()
        ],
        ("year_count", "2000", None, None, 2.0),
        ("top_genre", "a", None, None, 1.0),
    ]
    assert_rows(movies.movie_summary(spark, str(catalogue)), expected)


@pytest.mark.parametrize("splittable", [False, True])
def test_passenger_summary_with_all_null_columns(spark, tmp_path, splittable):
    (tmp_path / "list.csv").write_text(
        "passenger_id,survived,pclass,sex,age\n2,,3,male,NaN\n1,,,,\n"
    )
    expected = [
        *[(f"{metric}_age", "all", None) for metric in ("mean", "min", "max")],
        ("survivors_by_sex", "male", 0.0),
        ("survival_rate_by_class", "3", None),
    ]
    summary_df = passengers.passenger_summary(
        spark, str(tmp_path / "list.csv"), str(tmp_path), splittable=splittable
    )
    assert_rows(summary_df, expected)
    assert [row["passenger_id"] for row in read_report(tmp_path)["first_rows"]] == [
        1,
        2,
    ]
