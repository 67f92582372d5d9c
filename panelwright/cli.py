"""Command-line interface to list jobs, run a batch or streaming job, or preview a warehouse table."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelwright import plans
from panelwright.session import build_session
from panelwright.sources.warehouse import Warehouse
from panelwright.streaming.batches import read_text_stream, read_parquet_stream
from panelwright.streaming.completion import follow_completion
from panelwright.streaming.participants import follow_participants
from panelwright.streaming.submissions import follow_submissions
from panelwright.streaming.swabs import follow_swabs

Job = Callable[..., DataFrame]

# Maps each stream name to its job and the expected contents of each input directory.
STREAMS = {
    "submissions": (follow_submissions, ["JSON submission files"]),
    "completion": (follow_completion, ["Parquet responses"]),
    "participants": (follow_participants, ["Parquet responses"]),
    "swabs": (follow_swabs, ["Parquet responses", "Parquet laboratory results"]),
}


def find_jobs() -> dict[str, Job]:
    """Return the functions in ``panelwright.plans`` whose first parameters are ``spark, data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    if options.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    elif options.command == "run":
        job_kwargs = dict(options.set) | (
            {"config": options.config} if options.config else {}
        )
        if unknown := set(job_kwargs) - set(
            inspect.signature(jobs[options.job]).parameters
        ):
            parser.error(f"{options.job} takes no {', '.join(sorted(unknown))}")
        _run_job(build_session(options.master), jobs[options.job], job_kwargs, options)
    elif options.command == "follow":
        if len(options.folders) != len(expected := STREAMS[options.stream][1]):
            parser.error(
                f"{options.stream} needs one folder for each of: {', '.join(expected)}"
            )
        _run_stream(build_session(options.master), options)
    else:
        Warehouse(build_session(options.master), options.warehouse).read(
            options.table
        ).show(options.rows)


def _run_job(
    spark: SparkSession,
    job: Job,
    job_kwargs: dict[str, Any],
    options: argparse.Namespace,
) -> None:
    if "warehouse_dir" in inspect.signature(job).parameters:
        result = job(spark, options.data, options.warehouse, **job_kwargs)
    else:
        result = job(spark, options.data, **job_kwargs)
        if options.warehouse:
            result = Warehouse(spark, options.warehouse).overwrite(job.__name__, result)
    result.show(options.rows)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_query, input_descriptions = STREAMS[options.stream]
    streams = [
        (
            read_text_stream(spark, input_dir)
            if description.startswith("JSON")
            else read_parquet_stream(
                spark, input_dir, spark.read.parquet(input_dir).schema
            )
        )
        for input_dir, description in zip(
            options.folders, input_descriptions, strict=True
        )
    ]
    start_query(
        *streams, Warehouse(spark, options.warehouse), every=options.every
    ).awaitTermination()


def _setting(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` setting whose value uses TOML syntax."""
    (pair,) = tomllib.loads(text).items()
    return pair


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not left to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one batch job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the names that 'list' prints"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--warehouse",
        help="where tables are stored; a job that writes none is stored under its name",
    )
    run_parser.add_argument(
        "--config", help="a TOML file in place of the job's default configuration"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        help="a job parameter, such as month=6",
    )

    follow_parser = subparsers.add_parser(
        "follow", help="run a streaming job on arriving files"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument("folders", nargs="+")
    follow_parser.add_argument("--warehouse", required=True)
    follow_parser.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when the input is used up",
    )

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a stored table"
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--warehouse", required=True)

    for subparser in (run_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser
