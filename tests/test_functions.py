import re
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabspark.functions.hashing import seeded_digest
from tabspark.functions.numbers import (
    all_finite,
    cut_bins,
    floor_bucket,
    looks_numeric,
    parse_number,
    whole_int,
)
from tabspark.functions.sql_text import double_sql
from tabspark.functions.text import ascii_lower, first_token, holds_list, tokens
from tabspark.plans.bounded import create_local_df
from tests import brute_force as brute


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    "function, kind, cases",
    [
        (
            parse_number,
            "string",
            {"\u00a07.50\n": 7.5, "+.5e1": 5.0, "7.": 7.0, "-0": 0.0},
        ),
        (
            parse_number,
            "string",
            dict.fromkeys(
                [
                    None,
                    "",
                    ".",
                    "NaN",
                    "inf",
                    "1e999",
                    "1d",
                    "0x1",
                    "7/10",
                    "1,200",
                    "1 2",
                ]
            ),
        ),
        (
            lambda x: parse_number(x, drop_commas=True),
            "string",
            {"1,200": 1200.0, "$9": None},
        ),
        (
            whole_int,
            "double",
            {
                1994.0: 1994,
                1994.5: None,
                2.0**31: None,
                -(2.0**31): -(2**31),
                nan: None,
            },
        ),
        (
            lambda x: floor_bucket(x, 10),
            "int",
            {1999: 1990, 2000: 2000, -1: -10, -(2**31): -2147483650, None: None},
        ),
        (
            first_token,
            "string",
            {" a ;b": "a", "c": "c", "|b": "", " ": "", "": None, None: None},
        ),
        (tokens, "string", {"a, b|a;": ["a", "b", "a", ""], None: None}),
        (holds_list, "string", {"a|b": True, "a b": False}),
        (ascii_lower, "string", {"MoViE \u212a\u00c9": "movie \u212a\u00c9"}),
        (
            lambda _: all_finite(["x"]),
            "double",
            {0.0: True, nan: False, -inf: False, None: False},
        ),
        (
            lambda x: cut_bins(x, [0, 12, 20, 120], ["child", "teen", "grown"]),
            "double",
            {
                0.0: None,
                12.0: "child",
                12.5: "teen",
                120.0: "grown",
                121.0: None,
                nan: None,
                None: None,
            },
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, kind, cases):
    assert apply_column_function(spark, function, cases, kind) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(texts=st.lists(st.text("12.-$ ,", max_size=5), min_size=100, max_size=100))
def test_looks_numeric_matches_python_reference(spark, texts):
    expected = [
        re.sub(r"[^0-9.-]", "", text).replace(".", "", 1).lstrip("-").isdigit()
        for text in texts
    ]
    assert apply_column_function(spark, looks_numeric, texts) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(values=st.lists(st.floats(allow_nan=False), min_size=50, max_size=50))
def test_double_literals_are_exact(spark, values):
    assert list(spark.range(1).selectExpr(*map(double_sql, values)).first()) == values


def test_seeded_digest_is_reproducible_outside_spark(spark):
    ids = [7, -1, 2**62]
    assert apply_column_function(spark, seeded_digest, ids, "bigint") == list(
        brute.digests(ids)
    )
