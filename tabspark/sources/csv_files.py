"""Read and write RFC 4180 CSV files, preserving field text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Spark's defaults escape quotes with a backslash, trim values and drop microseconds.
RFC_4180_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Files with quoted line breaks are not splittable, so keep each file small.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, separator: str = ",", mode: str = "errorifexists"
) -> None:
    """Write a directory of CSV files, each with a header."""
    df.write.options(
        **RFC_4180_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE, timeZone="UTC"
    ).csv(path, mode=mode, header=True, sep=separator, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers. Empty fields are read as null.

    Columns are strings unless ``schema`` is given or ``infer_types`` enables schema inference, which
    takes an extra pass. Each file is read by a single task because fields may contain line breaks.
    If none do, set ``splittable`` to read large files in parallel.
    """
    reader = spark.read.options(**RFC_4180_OPTIONS, header=True)
    if schema is None and not infer_types and "\\" in path:
        # In multiLine mode, Spark cannot read the header if the path contains escaped glob characters.
        schema = reader.csv(path).schema
    return reader.csv(
        path, schema=schema, multiLine=not splittable, inferSchema=infer_types
    )


def read_headerless_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *, infer_types: bool = False
) -> DataFrame:
    """Read headerless, single-line CSV records using the given column names.

    When reading as strings, short records are padded with nulls and long ones are truncated. Schema
    inference requires the first record to have one field per column.
    """
    reader = spark.read.options(**RFC_4180_OPTIONS, header=False)
    if infer_types:
        return reader.csv(path, inferSchema=True).toDF(*columns)
    return reader.csv(
        path, schema=StructType([StructField(name, StringType()) for name in columns])
    )
