"""Edge-case rows to add to the sample tables. All rows, including the corrupted text, are synthetic test data."""

from datetime import UTC, datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_EDGE_CASE_ID = 2**40

MOVIES = [
    {
        "title": 'a "quoted", back\\slash\\',
        "rating": "\u00a07.5\u3000",
        "release_year": "-1",
    },
    {
        "title": "two\nlines\n",
        "rating": "1e1",
        "release_year": "2147483648",
        "genre": ";;",
    },
    {
        "title": "carriage\rreturn and\r\nboth",
        "rating": "7.",
        "release_year": "-2147483648",
        "genre": " |Drama",
    },
    {
        "title": "lone\rreturn",
        "rating": ".5",
        "release_year": "1.994e3",
        "director": "",
    },
    {
        "title": "   ",
        "rating": "1e999",
        "release_year": "1994.5",
        "genre": "",
        "director": " ",
    },
    {
        "title": "#hash",
        "rating": "7d",
        "release_year": "0x10",
        "revenue": "1,,2",
        "budget": "Infinity",
    },
    {
        "title": '""',
        "rating": "\u0667",
        "release_year": "1994\n",
        "runtime": "--5",
        "genre": "\u2003Drama\u0085,Drama",
    },
    {
        "title": "NaN",
        "rating": "-0.0",
        "director": "\U0001f39e",
        "listed_at": datetime(1969, 12, 31, 23, 0, 0, 1, UTC),
    },
    {"title": "", "rating": "NaN", "director": "\uffee", "listed_at": None},
    {
        "title": "null",
        "genre": "\\N",
        "rating": None,
        "director": "Unrated Only",
        "release_year": "1,994",
    },
    {"title": "\ufeffmark, nul \x00 and a long tail " + "x" * 50_000, "rating": "9.9"},
]
MOVIE_FILES = [
    {
        "file_path": "_hidden/.a movie.csv",
        "file_text": '\ufeff\r\n"ti,tle",Name,YEAR\r\n"x\r\ny","say ""hi""",1994.0\r\n\r\n1,2',
    },
    {
        "file_path": "odd/100%+[sure]:{a,b}*.csv",
        "file_text": 'RATING,rAtInG,score\n 1 ,NaN,9223372036854775808\n+2,"",1',
    },
    {"file_path": "odd/\u00e9t\u00e9.csv", "file_text": 'Genre\n""\n \n","\n'},
    {
        "file_path": "odd/../escape.csv",
        "file_text": "RATING,rAtInG, year,,\u212aost\n1e3,1e999,.5,,\n",
    },
    {"file_path": "odd/movies/empty.csv", "file_text": ""},
    {"file_path": "odd/blank.csv", "file_text": "\ufeff\n\n"},
    {
        "file_path": "odd/long.csv",
        "file_text": 'title,year\n"' + 'a""\n' * 20_000 + '",1\n',
    },
]
PASSENGERS = [
    {"age": inf, "fare": -inf, "sex": ""},
    {"age": nan, "survived": 2, "embarked": ""},
    {"age": 0.0, "survived": -1, "sibsp": 2**31 - 1, "parch": 2**31 - 1},
    {"age": 12.0, "sex": "Male", "pclass": 7, "survived": None},
    {"age": 120.0, "sex": "it's `odd`", "sibsp": None, "parch": None},
    {"age": 120.5, "sex": None, "travel_class": None, "embarked": None, "fare": None},
]
SCREENING_LINES = [
    {"raw_line": line}
    for line in [
        None,
        "   ",
        "\t",
        ",,,,,,,,",
        "1,2,3,4,5,6,7,8,1,",
        '"1",2,3,4,5,6,7,8,1',
        "1.,2,3,4,5,6,7,8,1",
        "+1,2,3,4,5,6,7,8,1",
        "1,2,3,4,5,6,7,8,1\n",
        "1,2,3,4,5,6,7,8,-1",
        "1,2,3,4,5,6,7,8,0.5",
        "1,2,3,4,5,6,7,8,99999999999",
        " -1 , 2,3,4,5,6,7,8, 1.0 ",
        "1,2,3,4,5,6,7,8,-0",
    ]
]
EDGE_CASE_ROWS = {
    "movies": MOVIES,
    "movie_files": MOVIE_FILES,
    "passengers": PASSENGERS,
    "screening_lines": SCREENING_LINES,
    "districts": [
        {"med_inc": inf},
        {"med_house_val": nan},
        {"latitude": None},
        {"ave_occup": 900.0},
        {"house_age": -0.0},
    ],
    "flowers": [
        {"petal_length": inf},
        {"sepal_width": nan},
        {"sepal_length": None},
        {"true_label": 7, "sepal_length": 14.0},
        {"true_label": None, "petal_width": 0.0},
        {"true_label": -3, "petal_width": -0.0},
    ],
    "biopsies": [
        {"worst_area": inf},
        {"mean_radius": nan},
        {"area_error": None},
        {"diagnosis": 2},
        {"diagnosis": None},
    ],
    "matrix_entries": [
        {"matrix_name": "A", "i": 5_000_000_000, "j": 1, "v": 3_000_000_000},
        {"matrix_name": "B", "i": 1, "j": 2, "v": 1_000_000_000},
        {"matrix_name": "A", "i": 900, "j": 900, "v": 4},
        {"matrix_name": "A", "i": 900, "j": 900, "v": -4},
        {"matrix_name": "a", "v": None},
    ],
    "embeddings": [
        {"embedding": None},
        {"embedding": []},
        {"embedding": [None, nan, inf, 0.0]},
        {"embedding": [0.5] * 66},
    ],
    "forest_leaves": [
        {
            "tree_id": 99,
            "leaf_value": 0.75,
            "bounds": [
                {"feature": "mean_radius", "above": 8.0, "up_to": None},
                {"feature": "mean_radius", "above": 6.0, "up_to": 14.0},
                {"feature": "worst_area", "above": None, "up_to": None},
            ],
        }
    ],
}
TABLES_WITHOUT_DUPLICATES = {"movie_files", "forest_leaves"}


def write_edge_case_tables(source_dir, target_dir):
    """Copy each table, adding its edge-case rows and, where allowed, duplicates of one row.

    The duplicates make up about a third of the resulting table.
    """
    for name, edge_cases in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        id_col, template = table.column_names[0], table.slice(1, 1).to_pylist()[0]
        n_duplicates = 0 if name in TABLES_WITHOUT_DUPLICATES else table.num_rows // 2
        duplicates = [
            {id_col: template[id_col]} if name == "movies" else {}
        ] * n_duplicates
        rows = [
            template | {id_col: FIRST_EDGE_CASE_ID + i} | overrides
            for i, overrides in enumerate([*edge_cases, *duplicates])
        ]
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table]),
            target_dir / f"{name}.parquet",
        )
