import csv
import io
import math
import re

import pytest

from tabspark.jobs import movie_files as jobs
from tabspark.jobs.movies import CHART_ALIASES, CLEANING_ALIASES
from tests.support import assert_rows, load_table, read_csv_output


def parse_csv_files(data_dir):
    """Yield (id, path, header, records) for each CSV file, parsed with Python's ``csv`` module."""
    for file_id, path, text in load_table(data_dir, "movie_files").itertuples(
        index=False
    ):
        if path.endswith(".csv"):
            records = [
                record
                for record in csv.reader(
                    io.StringIO(text.removeprefix("\ufeff"), newline="")
                )
                if record
            ]
            yield file_id, path, (records or [[]])[0], records[1:]


def parse_number(text):
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    )
    return float(text) if numeric_match and math.isfinite(float(text)) else None


def test_discovery(spark, any_dir):
    files = [
        ("movie" not in path.split("/")[-1].lower(), path, *rest)
        for _, path, *rest in parse_csv_files(any_dir)
    ]
    _, selected, header, records = min(files)
    expected = [
        (
            path,
            not no_keyword,
            path == selected,
            *((len(header), len(records)) if path == selected else (None, None)),
        )
        for no_keyword, path, _, _ in files
    ]
    assert_rows(jobs.csv_discovery(spark, any_dir), expected)


def test_discovery_falls_back_to_first_csv_and_fails_if_none_exists(spark, tmp_path):
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "notes.txt").write_text("nothing")
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        jobs.csv_discovery_in_folder(spark, str(tmp_path))

    (tmp_path / "movies" / "b.csv").write_text("x\n1\n")
    (tmp_path / "a.csv").write_text("")
    expected = [
        ("a.csv", False, True, 0, 0),
        ("movies/b.csv", False, False, None, None),
    ]
    assert_rows(jobs.csv_discovery_in_folder(spark, str(tmp_path)), expected)


def test_type_inference(spark, any_dir):
    expected = []
    for file_id, _, header, records in parse_csv_files(any_dir):
        for position, name in enumerate(header):
            fields = [
                record[position].strip(" ")
                for record in records
                if len(record) == len(header)
            ]
            values = [field for field in fields if field not in ("", "NaN")]
            data_type = (
                "double"
                if all(parse_number(value) is not None for value in values)
                else "string"
            )
            if values and all(
                re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
                for value in values
            ):
                data_type = "bigint"
            expected.append(
                (
                    file_id,
                    position,
                    name,
                    data_type,
                    len(values),
                    len(fields) - len(values),
                )
            )
    assert_rows(jobs.csv_type_inference(spark, any_dir), expected)


def test_role_resolution(spark, any_dir):
    expected = []
    for file_id, _, header, _ in parse_csv_files(any_dir):
        for role, aliases in CHART_ALIASES.items():
            exact_matches = [(alias, "exact") for alias in aliases if alias in header]
            case_insensitive_matches = [
                (field, "folded")
                for alias in aliases
                for field in header[::-1]
                if field.lower() == alias.lower()
            ]
            expected.append(
                (
                    file_id,
                    role,
                    *[*exact_matches, *case_insensitive_matches, (None, "absent")][0],
                )
            )
    assert_rows(jobs.column_role_resolution(spark, any_dir), expected)


def test_ingest_accounts_for_every_record_and_is_idempotent(spark, any_dir, tmp_path):
    films, malformed, unrecognized = [], [], []
    for file_id, _, header, records in parse_csv_files(any_dir):
        lowered = [field.lower() for field in header]
        indices = [
            next((lowered.index(a) for a in aliases if a in lowered), None)
            for aliases in CLEANING_ALIASES.values()
        ]
        if indices == [None] * 4:
            unrecognized.append(file_id)
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) != len(header):
                malformed.append((file_id, record_no, len(header), record))
                continue
            title, genre, year, rating = (
                "" if i is None else record[i] for i in indices
            )
            year = parse_number(year.strip())
            year = int(year) if year is not None and year.is_integer() else None
            films.append(
                (
                    file_id,
                    record_no,
                    title or None,
                    genre or None,
                    year,
                    parse_number(rating.strip()),
                )
            )

    jobs.movie_files_ingest(spark, any_dir, str(tmp_path))
    assert_rows(jobs.movie_files_ingest(spark, any_dir, str(tmp_path)), films)
    assert_rows(spark.read.parquet(str(tmp_path / "malformed_records")), malformed)
    assert (
        sorted(read_csv_output(tmp_path / "unrecognized_files").file_id) == unrecognized
    )
