"""Write, search and read directory trees on the executors using PyArrow filesystems.

Spark's built-in file sources keep the full listing on the driver and skip empty files and names that
start with an underscore, so they cannot produce a complete listing of a tree.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from tabspark.functions.sql_text import named
from tabspark.functions.text import ascii_lower
from tabspark.plans.bounded import create_local_df
from tabspark.plans.workspace import materialize, repartition_across_cores
from tabspark.sources.paths import qualify_path

# Matches path traversal risks ('.' and '..' segments, extra slashes), NUL and the '%' escape character itself.
UNSAFE_PATH_PATTERN = re.compile(r"(?<![^/])(?:\.(?=\.?(?:/|\Z))|/)|/\Z|[%\x00]")


def write_file_tree(
    files_df: DataFrame, path_col: str, text_col: str, root: str
) -> None:
    """Write one file per row under ``root``. Writes are idempotent, so retries are safe.

    Unsafe path characters are percent-encoded; ``decode_path`` reverses the encoding.
    """
    root = qualify_path(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)
        for batch in batches:
            for path, text in zip(
                batch[path_col].to_pylist(), batch[text_col].to_pylist()
            ):
                target = posixpath.join(
                    base,
                    UNSAFE_PATH_PATTERN.sub(
                        lambda match: f"%{ord(match[0]):02X}", path
                    ),
                )
                filesystem.create_dir(posixpath.dirname(target))
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(text.encode())
            yield batch.select([path_col])

    repartitioned_df = repartition_across_cores(
        files_df.select(named(path_col), named(text_col)), named(path_col)
    )
    repartitioned_df.mapInArrow(
        write_partition, repartitioned_df.schema[:1]
    ).write.format("noop").mode("append").save()


def decode_path(location: Column) -> Column:
    """Decode a location percent-encoded by ``write_file_tree`` back to its original path."""
    return url_decode(replace(location, lit("+"), lit("%2B")))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the relative ``location`` of every file under ``root``. Each level is listed in parallel."""
    root = qualify_path(spark, root)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)
        for directory in (
            directory
            for batch in batches
            for directory in batch["location"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                FileSelector(posixpath.join(base, directory), allow_not_found=True)
            )
            if entries:
                locations = [
                    posixpath.join(directory, entry.base_name) for entry in entries
                ]
                is_directory = [entry.type == FileType.Directory for entry in entries]
                yield pa.record_batch(
                    {"location": locations, "is_folder": is_directory}
                )

    schema = "location string, is_folder boolean"
    levels = [create_local_df(spark, [("", True)], schema)]
    while not (dirs_df := levels[-1].filter("is_folder")).isEmpty():
        levels.append(
            materialize(
                repartition_across_cores(dirs_df, "location").mapInArrow(
                    list_directories, schema
                )
            )
        )
    return reduce(DataFrame.union, levels).filter("NOT is_folder").select("location")


def filename_contains(path: Column, keyword: str) -> Column:
    """Check whether a path's basename contains the keyword, ignoring ASCII case."""
    return ascii_lower(substring_index(path, "/", -1)).contains(keyword.lower())


def choose_csv(candidates_df: DataFrame, path_col: str, keyword: str) -> str:
    """Return the ``location`` of the first candidate in path order, preferring filenames that contain the keyword."""
    best_match = candidates_df.orderBy(
        filename_contains(named(path_col), keyword).desc(), named(path_col)
    ).first()
    if best_match is None:
        raise FileNotFoundError("The folder tree holds no CSV file")
    return best_match["location"]


def find_csv_table(spark: SparkSession, root: str, keyword: str) -> str:
    """Find the CSV table under ``root`` that best matches the keyword and return its path, glob-escaped for Spark.

    A table is either a single file or a directory of part files, which is matched by directory name.
    Hidden files and directories are skipped, as in Spark's reader.
    """
    location = col("location")
    visible_df = list_files(spark, root).filter(
        location.endswith(".csv") & ~location.rlike(r"(\A|/)[._]")
    )
    tables_df = visible_df.withColumn(
        "location", regexp_replace(location, r"(\A|/)part-[0-9]+[^/]*\z", "")
    )
    path = posixpath.join(root, choose_csv(tables_df, "location", keyword))
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))
