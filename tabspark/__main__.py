"""Run a job from the command line: ``python -m tabspark JOB --input PATH --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tabspark.jobs.catalog import all_jobs
from tabspark.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and write its result as Parquet to ``<output>/result``."""
    jobs = jobs or all_jobs()
    options = vars(_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    input_path = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabspark").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    job(spark, input_path, **options).write.parquet(
        f"{output_dir}/result", mode="overwrite"
    )
    spark.read.parquet(f"{output_dir}/result").show()


def _parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabspark", description="Tabular analytics and machine learning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        input_param = list(inspect.signature(job).parameters)[1]
        subparser.add_argument(
            "--input",
            required=True,
            metavar=input_param.upper(),
            help="where the job reads",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the result and all other outputs",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose the job's keyword-only parameters as CLI options. Paths stay strings; other values are parsed as JSON."""
    for name, parameter in inspect.signature(job).parameters.items():
        required = parameter.default is parameter.empty
        if parameter.kind is parameter.KEYWORD_ONLY and (
            required or not callable(parameter.default)
        ):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=str if name.endswith(("_path", "_dir")) else json.loads,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {json.dumps(parameter.default)}",
            )


if __name__ == "__main__":
    main()
