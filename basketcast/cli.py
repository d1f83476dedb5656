"""Run a job from the command line: ``python -m basketcast JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from basketcast.plans import (
    evaluation,
    experiments,
    features,
    ingestion,
    monitoring,
    panels,
    production,
    profiles,
    refresh,
    scoring,
    serving,
)
from basketcast.runtime import build_session
from basketcast.sources.schemas import InputError
from basketcast.streaming import jobs as streaming

JOB_MODULES = (
    ingestion,
    panels,
    profiles,
    features,
    experiments,
    production,
    scoring,
    serving,
    evaluation,
    monitoring,
    refresh,
    streaming,
)

Jobs = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> Jobs:
    """Return all forecasting jobs, keyed by name."""
    return discover_jobs(JOB_MODULES)


def discover_jobs(modules: Sequence[ModuleType]) -> Jobs:
    """Return the jobs defined in ``modules`` by name: public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(program: str, description: str, jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = next(
                iter(get_args(hints[parameter.name])), hints[parameter.name]
            )
            arg_options = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "basketcast", "Weekly purchase forecasting on Spark.", get_all_jobs(), argv
    )


def run_command(
    program: str, description: str, jobs: Jobs, argv: Sequence[str] | None = None
) -> None:
    """Run the job selected on the command line, then show or save its result."""
    options = vars(build_parser(program, description, jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except InputError as error:
        raise SystemExit(f"{program}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
