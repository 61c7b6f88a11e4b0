"""Parse CSV stored in string columns, either whole files with their own headers or single headerless lines.

Spark's CSV reader applies one schema to all files and does not expose a record's field count. This module
parses records into arrays, so a single query plan can handle any number of different schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from tabspark.functions.numbers import INTEGER_PATTERN, parse_finite_number
from tabspark.functions.sql_text import named, quoted
from tabspark.functions.text import ascii_lower
from tabspark.plans.workspace import repartition_across_cores

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
RECORD_PATTERN = rf"(?=[^\r\n])(?:{QUOTED_FIELD_PATTERN})?+[^,\r\n]*+(?:,(?:{QUOTED_FIELD_PATTERN})?+[^,\r\n]*+)*+"
FIELD_AND_COMMA_PATTERN = rf"((?:{QUOTED_FIELD_PATTERN})?+[^,]*+),"
PLAIN_DECIMAL_PATTERN = r" *+-?[0-9]++(?:\.[0-9]++)?+ *+"
BYTE_ORDER_MARK = "\ufeff"
# A file up to this size is only a small fraction of a typical task's input.
MAX_SMALL_FILE_BYTES = 2**20


def parse_header(file_text: Column) -> Column:
    """Return the fields of a file's first record, or an empty array for an empty file."""
    first_record = regexp_substr(_strip_bom(file_text), lit(RECORD_PATTERN))
    return coalesce(_fields(first_record), array().cast("array<string>"))


def parse_csv_records(files_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Explode each file into one row per record, with ``record_no``, ``fields`` and the file's other columns.

    The header is record 0. A byte-order mark and empty lines are ignored. Records of large files are
    repartitioned before field parsing to avoid straggler tasks. Records of small files stay in their input
    partition, so per-file aggregations benefit from partial aggregation before the shuffle.
    """
    records = regexp_extract_all(_strip_bom(named(text_col)), lit(RECORD_PATTERN), 0)
    is_small = octet_length(named(text_col)) <= MAX_SMALL_FILE_BYTES
    small_df, large_df = (
        files_df.filter(condition)
        .select("*", posexplode(records).alias("record_no", "_record"))
        .drop(text_col)
        for condition in (is_small, ~is_small)
    )
    records_df = small_df.union(
        repartition_across_cores(large_df, named(id_col), "record_no")
    )
    return records_df.withColumn("fields", _fields(col("_record"))).drop("_record")


def find_position_ignore_case(header: Column, aliases: Sequence[str]) -> Column:
    """Return the leftmost 1-based header position of the first matching alias, ignoring ASCII case."""
    lower_header = transform(header, ascii_lower)
    matched_alias = get(
        array_intersect(lit([alias.lower() for alias in aliases]), lower_header), 0
    )
    return array_position(lower_header, matched_alias).cast("int")


def match_header_alias(header: Column, aliases: Column) -> Column:
    """Return the header field matching one of ``aliases`` as a ``(column_name, match_kind)`` struct.

    Exact matches take precedence over case-insensitive matches, which resolve to the rightmost field.
    """
    exact_match = get(array_intersect(aliases, header), 0)
    reversed_header = reverse(header)
    lower_header = transform(reversed_header, ascii_lower)
    lower_alias = get(array_intersect(transform(aliases, ascii_lower), lower_header), 0)
    ignore_case_match = get(
        reversed_header, array_position(lower_header, lower_alias).cast("int") - 1
    )
    match_kind = (
        when(exact_match.isNotNull(), "exact")
        .when(lower_alias.isNotNull(), "folded")
        .otherwise("absent")
    )
    return struct(
        coalesce(exact_match, ignore_case_match).alias("column_name"),
        match_kind.alias("match_kind"),
    )


def find_alias_position(header: Column, aliases: Column) -> Column:
    """Return the 1-based header position of the field matched by ``match_header_alias``."""
    match = match_header_alias(header, aliases)
    last_position = (
        size(header) + 1 - array_position(reverse(header), match["column_name"])
    )
    first_position = array_position(header, match["column_name"])
    return (
        when(match["match_kind"] == "exact", first_position)
        .otherwise(last_position)
        .cast("int")
    )


def format_csv_line(fields: Column) -> Column:
    """Format an array as a CSV record. Nulls become empty; a lone empty field is quoted to avoid a blank line."""

    def quote_if_needed(field: Column) -> Column:
        quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]'), quoted_field).otherwise(field)

    return regexp_replace(
        array_join(transform(fields, quote_if_needed), ",", ""), r"\A\z", '""'
    )


def infer_column_types(files_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, for each column of each file.

    Blank fields and 'NaN' count as missing. Records with the wrong number of fields are skipped.
    """
    with_width_df = files_df.select(
        named(id_col),
        named(text_col),
        size(parse_header(named(text_col))).alias("width"),
    )
    fields_df = (
        parse_csv_records(with_width_df, id_col, text_col)
        .filter("size(fields) = width")
        .select(
            named(id_col), "record_no", posexplode("fields").alias("column_no", "field")
        )
    )
    value = trim("field")
    is_header = col("record_no") == 0
    has_value = ~is_header & ~value.isin("", "NaN")
    int_value = when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
    stats_df = fields_df.groupBy(named(id_col), "column_no").agg(
        F.max(when(is_header, col("field"))).alias("column_name"),
        count_if(has_value).alias("n_values"),
        count_if(~is_header & ~has_value).alias("n_missing"),
        count(when(has_value, int_value)).alias("n_integers"),
        count(when(has_value, parse_finite_number(value))).alias("n_numbers"),
    )
    inferred_type = (
        when(expr("n_values > 0 AND n_integers = n_values"), "bigint")
        .when(expr("n_numbers = n_values"), "double")
        .otherwise("string")
    )
    return stats_df.select(
        named(id_col),
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_missing",
    )


def parse_labeled_lines(
    df: DataFrame, line_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Parse headerless CSV lines of plain decimal features followed by a 0/1 label.

    Adds a ``status`` column plus the feature and label columns, which are null unless the status is 'ok'.
    """
    line = named(line_col)
    fields = split(line, ",")
    status = (
        when(line.isNull() | (trim(line) == ""), "empty")
        .when(size("_fields") != len(feature_cols) + 1, "field_count")
        .when(
            ~line.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}(?:,{PLAIN_DECIMAL_PATTERN})*+\z"),
            "not_numeric",
        )
        .when(
            ~get("_fields", len(feature_cols)).try_cast("double").isin(0, 1),
            "bad_label",
        )
        .otherwise("ok")
    )
    dtypes = {**dict.fromkeys(feature_cols, "double"), label_col: "int"}
    cast_exprs = [
        f"if(status = 'ok', CAST(double(_fields[{position}]) AS {dtype}), NULL) AS {quoted(name)}"
        for position, (name, dtype) in enumerate(dtypes.items())
    ]
    return (
        df.withColumn("_fields", fields)
        .withColumn("status", status)
        .selectExpr("*", *cast_exprs)
        .drop("_fields")
    )


def _strip_bom(file_text: Column) -> Column:
    return when(
        file_text.startswith(BYTE_ORDER_MARK), substr(file_text, lit(2))
    ).otherwise(file_text)


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a cheaper plain split if it contains no quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
