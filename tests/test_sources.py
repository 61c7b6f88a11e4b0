import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabspark.plans.bounded import create_local_df
from tabspark.sources.csv_files import read_csv, read_headerless_csv, write_csv
from tabspark.sources.csv_shape import csv_shape
from tabspark.sources.csv_text import parse_csv_records
from tabspark.sources.file_tree import (
    find_csv_table,
    list_files,
    decode_path,
    write_file_tree,
)
from tabspark.sources.outputs import OutputWriter
from tabspark.sources.tables import prepare_labeled_table
from tests.support import (
    assert_rows,
    collect_rows,
    get_shuffle_row_counts,
    read_csv_output,
    read_report,
)

SPECIAL_CHAR_TEXT = st.text('a ,"\\\n\r\t#\u00e9', max_size=5)


@settings(max_examples=5, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, st.none() | SPECIAL_CHAR_TEXT),
        min_size=150,
        max_size=150,
    )
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "export")
    rows = [*rows, ("a", "b")]
    write_csv(create_local_df(spark, rows, "a string, b string").repartition(2), path)
    assert_rows(read_csv(spark, path), [(a or None, b or None) for a, b in rows])


@settings(max_examples=5, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=1, max_size=3), min_size=100, max_size=100
    )
)
def test_csv_records_round_trip_through_text_column(spark, records):
    def quote_if_needed(field):
        return (
            field
            if field and not set(field) & set(',"\r\n')
            else '"' + field.replace('"', '""') + '"'
        )

    text = "\r\n\n".join(",".join(map(quote_if_needed, record)) for record in records)
    parsed_df = parse_csv_records(
        create_local_df(spark, [(1, text)], "id int, text string"), "id", "text"
    )
    assert_rows(
        parsed_df, [(1, *indexed_record) for indexed_record in enumerate(records)]
    )


def test_only_records_from_large_files_are_shuffled(spark):
    n_records = 1_100
    files = [
        (1, "a,b\n1,2"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, ("x" * 1_000 + ",y\n") * n_records),
    ]
    parsed_df = parse_csv_records(
        create_local_df(spark, files, "id int, text string"), "id", "text"
    )
    large_file_rows = [
        (4, record_no, ["x" * 1_000, "y"]) for record_no in range(n_records)
    ]
    assert_rows(
        parsed_df,
        [(1, 0, ["a", "b"]), (1, 1, ["1", "2"]), (None, 0, ["c"]), *large_file_rows],
    )
    assert get_shuffle_row_counts(parsed_df) == [n_records]


def test_headerless_csv_uses_supplied_column_names_and_infers_types(spark, tmp_path):
    (tmp_path / "data.csv").write_text("1,2.5,x\n2,,y\n")
    df = read_headerless_csv(
        spark, str(tmp_path), ["n", "size (cm)", "name"], infer_types=True
    )
    assert df.dtypes == [("n", "int"), ("size (cm)", "double"), ("name", "string")]
    assert_rows(df, [(1, 2.5, "x"), (2, None, "y")])
    assert_rows(
        read_headerless_csv(spark, str(tmp_path), ["n", "size"]),
        [("1", "2.5"), ("2", None)],
    )


def test_write_file_tree_prevents_path_traversal(spark, tmp_path):
    paths = ["../up", "/absolute", "a/./b", "a//b", "a/b", "c/..", "_x/.y", "1+1%2E/"]
    files = [(path, f"text of {path}") for path in paths]
    root = str(tmp_path / "the tree")
    write_file_tree(
        create_local_df(spark, files, "path string, text string"),
        "path",
        "text",
        f"file:{root}",
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["the tree"]
    listing = collect_rows(
        list_files(spark, root).select(decode_path(col("location")), "location")
    )
    assert sorted(
        (path, (tmp_path / "the tree" / location).read_text())
        for path, location in listing
    ) == sorted(files)


@pytest.mark.parametrize("bytes_per_piece", [1, 7, 1_000])
def test_csv_shape_is_independent_of_split_size(spark, tmp_path, bytes_per_piece):
    (tmp_path / "list.csv").write_bytes(
        '\ufeff\r\n"a,\n""b",c,\r\n\r\n"\n\n",2\n""\n,,,,'.encode()
    )
    assert csv_shape(spark, str(tmp_path), "list.csv", bytes_per_piece) == (3, 3)


def test_splittable_csv_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "big.csv").write_text("n,text\n" + f"1,{'x' * 97}\n" * 100_000)
    df = read_csv(spark, str(tmp_path / "big.csv"), splittable=True)
    assert df.rdd.getNumPartitions() > 1 and df.count() == 100_000


def test_find_csv_table_matches_part_file_directory_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("other\n1\n")
    write_csv(spark.range(10, numPartitions=3), str(tmp_path / "deep" / "My [MOVIES]"))
    assert read_csv(spark, find_csv_table(spark, str(tmp_path), "movie")).count() == 10
    assert read_csv(spark, find_csv_table(spark, str(tmp_path), "absent")).columns == [
        "other"
    ]


def test_prepare_labeled_table_validates_columns(spark):
    df = create_local_df(
        spark,
        [(1, 1.0, 0, "a"), (2, float("nan"), 1, "b"), (3, 1.0, 2, "c")],
        "id int, x double, y int, t string",
    )
    assert_rows(
        prepare_labeled_table(df, "id", ["x"], "y", classes=[0, 1]), [(1, 1.0, 0)]
    )
    with pytest.raises(ValueError, match="lacks the column.* z"):
        prepare_labeled_table(df, "id", ["z"], "y")
    with pytest.raises(TypeError, match="must be numeric"):
        prepare_labeled_table(df, "id", ["t"], "y")


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for n in (5, 2):
        with OutputWriter(spark, "example", str(tmp_path)) as writer:
            writer.csv("numbers", spark.range(n))
            writer.report(n=n)
    assert list(read_csv_output(tmp_path / "numbers").id) == [0, 1]
    assert read_report(tmp_path) == {"n": 2}
    assert (tmp_path / "notes.txt").read_text() == "kept"
