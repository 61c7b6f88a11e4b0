"""Test helpers for building small inputs, reading outputs and comparing tables."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabspark.functions.vectors import assemble_vector


def collect_rows(table):
    """Collect a Spark DataFrame or Arrow table into a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the table has exactly the expected rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(rows, key=_sort_key)
        for rows in (collect_rows(actual), map(tuple, expected))
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the DataFrame's columns and rows match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(conn.sql(sql))
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


def approx_array(expected, tolerance=1e-9):
    return pytest.approx(
        np.asarray(expected), rel=tolerance, abs=tolerance, nan_ok=True
    )


def to_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, sorted by ``sort_cols`` (the first column by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


def load_table(data_dir, name):
    """Load an input table into pandas, sorted by ID."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def load_valid_rows(data_dir, dataset, labeled=False):
    """Load a dataset's rows that have finite features and, if ``labeled`` is set, a valid label."""
    pdf = load_table(data_dir, dataset.table)
    is_valid = np.isfinite(
        pdf[[*dataset.features, *([dataset.label] if labeled else [])]]
    ).all(axis=1)
    if labeled and dataset.classes:
        is_valid &= pdf[dataset.label].isin(dataset.classes)
    return pdf[is_valid].reset_index(drop=True)


def create_feature_df(spark, matrix, ids=None, **extra_cols):
    """Create a DataFrame with ``id``, columns x0, x1, ..., their ``features`` vector and any extra columns."""
    feature_cols = {
        f"x{i}": column for i, column in enumerate(np.asarray(matrix, dtype=float).T)
    }
    table = pa.table(
        {
            "id": np.arange(len(matrix)) if ids is None else ids,
            **feature_cols,
            **extra_cols,
        }
    )
    return assemble_vector(spark.createDataFrame(table), list(feature_cols))


def read_csv_output(output_dir, **options):
    """Read all part files of a CSV output into one pandas DataFrame, in filename order."""
    parts = [
        pd.read_csv(part, **options) for part in sorted(Path(output_dir).glob("part-*"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_text_output(output_dir):
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


def read_report(output_dir):
    return json.loads(read_text_output(Path(output_dir) / "report"))


def get_shuffle_row_counts(df):
    """Execute a query and return the number of rows written by each shuffle in its final plan."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return row_counts


def _values_match(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    """Build a sort key with non-float values first, so that rounding errors rarely affect the order."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
