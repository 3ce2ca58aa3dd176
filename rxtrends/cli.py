"""Command-line interface: ``python -m rxtrends <job> <input> [options]``.

Each job is a subcommand whose arguments are derived from its function signature. The exit code is
0 on success, 2 for an invalid argument or input, and 1 if the job fails.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from rxtrends.arguments import InvalidArgument
from rxtrends.plans import (
    archive,
    audits,
    breakdowns,
    ingest,
    modeling,
    regression,
    similarity,
    states,
    stored_correlation,
    stored_pairs,
    study,
    trends,
    updates,
)
from rxtrends.session import build_session
from rxtrends.sources.folders import validate_output_dir, prepare_output_dir
from rxtrends.streaming import corrections, reports

_JOB_MODULES = (
    study,
    trends,
    archive,
    stored_correlation,
    similarity,
    stored_pairs,
    regression,
    states,
    ingest,
    audits,
    breakdowns,
    updates,
    modeling,
    reports,
    corrections,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


JOBS = discover_jobs(*_JOB_MODULES)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    arguments = vars(_build_parser(jobs).parse_args(argv))
    job, master, result_dir = (
        arguments.pop(name) for name in ("job", "master", "result_dir")
    )
    spark = build_session(master)
    try:
        if result_dir:
            validate_output_dir(spark, result_dir)
        result = jobs[job](spark, **arguments)
    except InvalidArgument as error:
        print(f"rxtrends {job}: {error}", file=sys.stderr)
        return 2
    if result_dir:
        result.write.mode("overwrite").parquet(
            f"{prepare_output_dir(spark, result_dir)}/results/{job}"
        )
    else:
        result.show(truncate=40)
    return 0


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rxtrends", description="Drug reimbursement trends on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="store the result as Parquet instead of showing it"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    arg_type = next(iter(get_args(annotation)), annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
        return
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=arg_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )
