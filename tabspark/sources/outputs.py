"""Write a job's tables, reports and models to its output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from tabspark.plans.bounded import collect_bounded, create_local_df
from tabspark.plans.workspace import (
    run_concurrently,
    new_scratch_path,
    repartition_across_cores,
)
from tabspark.sources.csv_files import write_csv
from tabspark.sources.models import save_model

logger = logging.getLogger(__name__)

MAX_REPORT_ROWS = 100_000
# On local or mounted filesystems, Hadoop writes a hidden checksum file next to every file, which costs as much as
# writing a small file. These options disable checksums for a single write. Other filesystems ignore them.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class OutputWriter:
    """Context manager that queues a job's outputs and writes them concurrently on successful exit.

    Each output has its own subdirectory and overwrites that of any previous run. ``report`` is written
    last, as one line of JSON. Without ``output_dir``, a new path under the checkpoint directory is used.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> None:
        self._spark = spark
        self._job = job_name
        self._folder = output_dir or new_scratch_path(spark, job_name)
        self._writes: list[Callable[[], None]] = []
        self._figures: dict[str, object] = {}

    def __enter__(self) -> OutputWriter:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.flush()
            if self._figures:
                self._write_text(
                    "report",
                    [json.dumps(self._figures, default=str, ensure_ascii=False)],
                )
            logger.info("%s wrote its outputs to %s", self._job, self._folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._folder}/{name}"

    def flush(self) -> None:
        """Run all pending writes, so that the job can read the outputs back."""
        pending_writes, self._writes = self._writes, []
        run_concurrently(self._spark, pending_writes)

    def csv(self, name: str, df: DataFrame, separator: str = ",") -> None:
        """Queue a DataFrame to be written as delimited text with a header."""
        self._writes.append(
            lambda: write_csv(df, self.path(name), separator, mode="overwrite")
        )

    def table(self, name: str, df: DataFrame) -> None:
        """Queue a DataFrame to be written as Parquet."""
        self._writes.append(lambda: df.write.parquet(self.path(name), mode="overwrite"))

    def lines(self, name: str, df: DataFrame, by: str, order: str) -> None:
        """Queue the ``line`` column to be written as one text file per ``by`` partition, sorted by ``order``."""
        sorted_df = (
            repartition_across_cores(df, by)
            .sortWithinPartitions(by, order)
            .select(by, "line")
        )
        writer = (
            sorted_df.write.options(**NO_CHECKSUM_OPTIONS)
            .mode("overwrite")
            .partitionBy(by)
        )
        self._writes.append(lambda: writer.text(self.path(name)))

    def text(self, name: str, df: DataFrame) -> None:
        """Queue a small DataFrame to be written as an aligned text table, with floats to four decimal places."""
        self._writes.append(lambda: self._write_text(name, _format_table_lines(df)))

    def model(self, name: str, model: Transformer) -> None:
        """Queue a fitted stage or pipeline to be saved."""
        self._writes.append(
            lambda: save_model(self._spark, model, self.path(name), overwrite=True)
        )

    def report(self, **metrics: object) -> None:
        """Log metrics or small DataFrames and add them to the ``report`` output."""
        for name, value in metrics.items():
            if isinstance(value, DataFrame):
                value = collect_bounded(
                    value, MAX_REPORT_ROWS, f"rows of {name}"
                ).to_pylist()
            logger.info("%s: %s = %s", self._job, name, value)
            self._figures[name] = value

    def _write_text(self, name: str, lines: Iterable[str]) -> None:
        text_df = create_local_df(self._spark, [["\n".join(lines)]], "value string")
        text_df.write.mode("overwrite").text(self.path(name))


def _format_table_lines(df: DataFrame) -> list[str]:
    rows = collect_bounded(df, MAX_REPORT_ROWS, "rows in a text report").to_pylist()
    cells = [
        df.columns,
        *[[_format_cell(value) for value in row.values()] for row in rows],
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return [
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
        for row in cells
    ]


def _format_cell(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
