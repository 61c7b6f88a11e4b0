import csv
import re
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabspark.jobs import film_lists as jobs
from tabspark.jobs.movies import CHART_ALIASES, CLEANING_ALIASES
from tabspark.plans.workspace import materialize
from tests.jobs.test_movie_files import parse_number, parse_csv_files
from tests.support import (
    assert_rows,
    get_shuffle_row_counts,
    read_csv_output,
    read_text_output,
)


def means(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if key is not None and value is not None:
            groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def top_ten_counts(items):
    return dict(
        sorted(Counter(items).items(), key=lambda pair: (-pair[1], pair[0]))[:10]
    )


def flatten_tables(file_id, tables):
    return [
        (file_id, name, str(item), float(amount))
        for name, table in tables.items()
        for item, amount in table.items()
    ]


def write_movie_files(output_dir, film_lists):
    """Write (file id, text) pairs to the ``movie_files`` Parquet table and return its directory."""
    ids, texts = zip(*film_lists)
    files = {
        "file_id": ids,
        "file_path": [f"{n}.csv" for n in range(len(ids))],
        "file_text": texts,
    }
    pq.write_table(pa.table(files), output_dir / "movie_files.parquet")
    return str(output_dir)


def test_cleaning(spark, odd_dir):
    expected = []
    for file_id, _, header, records in parse_csv_files(odd_dir):
        lowered = [field.lower() for field in header]
        indices = [
            next((lowered.index(a) for a in aliases if a in lowered), None)
            for aliases in CLEANING_ALIASES.values()
        ]
        films = [
            ["" if i is None else record[i] for i in indices]
            for record in records
            if len(record) == len(header)
        ]
        films = [
            (g, parse_number(y.strip()), parse_number(r.strip()))
            for title, g, y, r in films
            if title or indices[0] is None
        ]
        tables = {
            "kept": {"all": len(films)},
            "decade_rating": means(
                (int(y // 10 * 10), r)
                for _, y, r in films
                if y is not None and y.is_integer()
            ),
            "genre_count": Counter(
                re.split("[,|;]", genre)[0].strip() for genre, _, _ in films if genre
            ),
        }
        expected += flatten_tables(file_id, tables)
    assert_rows(jobs.film_list_cleaning(spark, odd_dir), expected)


def test_chart_tables(spark, odd_dir):
    expected = []
    for file_id, _, header, records in parse_csv_files(odd_dir):
        columns = {}
        for role, aliases in CHART_ALIASES.items():
            indices = [header.index(alias) for alias in aliases if alias in header]
            indices += [
                i
                for alias in aliases
                for i in range(len(header))[::-1]
                if header[i].lower() == alias.lower()
            ]
            columns[role] = [
                record[indices[0]] if indices else ""
                for record in records
                if len(record) == len(header)
            ]
        ratings, years = (
            [parse_number(text.replace(",", "").strip()) for text in columns[role]]
            for role in ("rating", "year")
        )
        years = [None if year is None else int(year) for year in years]
        exact_ratings = [
            Fraction(repr(rating)) for rating in ratings if rating is not None
        ]
        low, high = min(exact_ratings, default=0), max(exact_ratings, default=0)
        bins = Counter(
            10 if low == high else min(20 * (rating - low) // (high - low), 19)
            for rating in exact_ratings
        )
        tables = {
            "rating_histogram": {
                bin_no: bins[bin_no] for bin_no in range(20) if exact_ratings
            },
            "top_genres": top_ten_counts(
                genre.strip()
                for text in columns["genre"]
                if text
                for genre in re.split("[,|;]", text)
            ),
            "top_directors": top_ten_counts(filter(None, columns["director"])),
            "movies_per_year": Counter(year for year in years if year is not None),
            "rating_by_year": means(zip(years, ratings)),
        }
        expected += flatten_tables(file_id, tables)
    assert_rows(jobs.film_list_chart_tables(spark, odd_dir), expected)


def test_writes_cleaned_lists_reports_box_plots_and_correlations(spark, tmp_path):
    # Synthetic test data with intentionally invalid values.
    texts = [
        'Name,Year,Genres,Rating\n"A, ""B""",1994.0,x|y,8\n,1,x,1\nC,TBA,x,4\nD,1995,x,6\nshort\n',
        "hall\nNorth\n",
    ]
    files = {"file_id": [1, 2], "file_path": ["a.csv", "b.csv"], "file_text": texts}
    pq.write_table(pa.table(files), tmp_path / "movie_files.parquet")

    jobs.film_list_cleaning(spark, str(tmp_path), str(tmp_path / "clean"))
    (part_file,) = (tmp_path / "clean" / "cleaned_lists" / "file_id=1").glob("part-*")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["Name", "Year", "Genres", "Rating", "decade", "first_genre"],
        ['A, "B"', "1994", "x|y", "8.0", "1990", "x"],
        ["C", "", "x", "4.0", "", "x"],
        ["D", "1995", "x", "6.0", "1990", "x"],
    ]
    report = read_csv_output(tmp_path / "clean" / "files").set_index("file_id")
    assert list(report.loc[1, ["n_rows", "n_columns", "title_column"]]) == [
        4,
        4,
        "Name",
    ]

    jobs.film_list_chart_tables(spark, str(tmp_path), str(tmp_path / "charts"))
    assert (
        read_csv_output(tmp_path / "charts" / "files")
        .set_index("file_id")
        .skipped_charts[1]
        == "top_directors"
    )
    assert read_csv_output(tmp_path / "charts" / "genre_boxes").set_index(
        "genre"
    ).q2.to_dict() == {"x": 5, "y": 8}
    correlation = pytest.approx(0.960648, abs=1e-6)
    assert read_csv_output(
        tmp_path / "charts" / "correlations"
    ).to_numpy().tolist() == [[1, "Year", "Rating", 3, correlation]]


def test_cleaning_writes_one_file_per_partition_and_overwrites_on_rerun(
    spark, tmp_path
):
    # Synthetic test data with intentionally missing and duplicate ids and texts.
    film_lists = [
        (1, "name\nA\nB\n"),
        *[(2, "name\nC\n")] * 2,
        (None, "name\nD\n"),
        (3, None),
        (4, ""),
        (5, "name"),
    ]
    output_dir = tmp_path / "clean"
    jobs.film_list_cleaning(
        spark, write_movie_files(tmp_path, [(9, "name\nE\n")]), str(output_dir)
    )
    result_df = jobs.film_list_cleaning(
        spark, write_movie_files(tmp_path, film_lists), str(output_dir)
    )

    expected_counts = {1: 2, 2: 2, None: 1, 3: 0, 4: 0, 5: 0}
    assert_rows(
        result_df,
        [(file_id, "kept", "all", float(n)) for file_id, n in expected_counts.items()],
    )
    partition_dirs = [
        path for path in (output_dir / "cleaned_lists").iterdir() if path.is_dir()
    ]
    assert {
        partition_dir.name: read_text_output(partition_dir)
        for partition_dir in partition_dirs
    } == {
        "file_id=1": "name\nA\nB\n",
        "file_id=2": "name\nname\nC\nC\n",
        "file_id=5": "name\n",
        "file_id=__HIVE_DEFAULT_PARTITION__": "name\nD\n",
    }
    assert (output_dir / "cleaned_lists" / "_SUCCESS").exists()
    assert [len(list(partition_dir.iterdir())) for partition_dir in partition_dirs] == [
        1
    ] * len(partition_dirs)


@pytest.mark.parametrize("copies", [1, 2])
def test_correlations_infer_numeric_columns_from_leading_values_only(
    spark, tmp_path, copies
):
    # Synthetic test data. In their first 200 values, "just" is over 70% numeric and "short" is exactly 70%.
    def make_column(n_empty, n_text):
        sample_size = 200 // copies
        return (
            [""] * n_empty
            + ["x"] * n_text
            + list(map(str, range(sample_size - n_text)))
            + ["x"] * 600
        )[:600]

    columns = {
        "n": list(map(str, range(600))),
        "just": make_column(90, 60 // copies - 1),
        "short": make_column(90, 60 // copies),
        "late": make_column(350, 0),
        "price": ["$5"] * 600,
        "blank": [""] * 600,
    }
    text = "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    film_lists = [
        *[(1, text)] * copies,
        (None, "a,b\n1,2\n2,1\n"),
        (2, None),
        (3, ""),
        (4, "a,b\n1,7.1\n2,7.1\n3\n"),
    ]
    jobs.film_list_chart_tables(
        spark, write_movie_files(tmp_path, film_lists), str(tmp_path / "charts")
    )

    output = (
        read_csv_output(tmp_path / "charts" / "correlations")
        .fillna("none")
        .to_numpy()
        .tolist()
    )
    assert {
        (file_id, *sorted(pair)): (n_rows, correlation)
        for file_id, *pair, n_rows, correlation in output
    } == {
        (1, "just", "n"): (140 + copies, pytest.approx(1)),
        (1, "late", "n"): (200, pytest.approx(1)),
        (1, "just", "late"): (0, "none"),
        (1, "n", "price"): (0, "none"),
        (1, "just", "price"): (0, "none"),
        (1, "late", "price"): (0, "none"),
        (4, "a", "b"): (2, "none"),
    }


def test_correlations_pre_aggregate_large_file_before_shuffle(spark):
    files_df = spark.createDataFrame(
        [(1, ["up", "down", "flat"])], "file_id bigint, header array<string>"
    )
    records_df = spark.range(1, 20_001, numPartitions=3).selectExpr(
        "1L AS file_id",
        "int(id) AS record_no",
        "array(string(id), string(-id), '7.1') AS fields",
    )
    correlations_df = jobs._correlate_numeric_columns(files_df, materialize(records_df))
    assert_rows(
        correlations_df,
        [
            (1, "up", "down", 20_000, -1.0),
            (1, "up", "flat", 20_000, None),
            (1, "down", "flat", 20_000, None),
        ],
    )
    assert sum(get_shuffle_row_counts(correlations_df)) < 2_000
