"""CLI with one subcommand per job, exposing the job's keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from skysift.errors import JobError
from skysift.plans import (
    balancing,
    cleaning,
    datasets,
    evaluation,
    exploration,
    extraction,
    imaging,
    ingest,
    labelling,
    review,
    scoring,
    study,
    training,
)
from skysift.session import build_session
from skysift.sources.workspace import Workspace
from skysift.streaming import jobs as streams

_MODULES = (
    extraction,
    labelling,
    ingest,
    cleaning,
    exploration,
    imaging,
    datasets,
    balancing,
    training,
    scoring,
    evaluation,
    review,
    study,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' names, signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="skysift", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("--out-dir", help="folder to keep tables and reports in")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in _get_keyword_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: type, default: object
) -> None:
    required = default is inspect.Parameter.empty
    if type_ is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_tuple = typing.get_origin(type_) is tuple
        kwargs = {
            "type": (typing.get_args(type_) or [type_])[0],
            "nargs": "+" if is_tuple else None,
        }
    help_text = "required" if required else f"default: {default}"
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, required=required, default=default, help=help_text, **kwargs
    )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments, reconstructing dataclasses from per-field options."""
    kwargs = {}
    for parameter in _get_keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {name: getattr(args, name) for name in vars(parameter.default)}
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job named on the command line and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skysift").setLevel(logging.INFO)
    spark, job = build_session(), jobs[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args)
        if "out_dir" in inspect.signature(job).parameters:
            result_df = job(spark, args.data_dir, args.out_dir, **job_kwargs)
        else:
            result_df = job(spark, args.data_dir, **job_kwargs)
            if args.out_dir:
                result_df = Workspace(spark, args.out_dir).write(
                    f"results/{args.job}", result_df
                )
        if args.show:
            result_df.show(args.show, truncate=40)
    except (JobError, ValueError) as error:
        print(f"skysift {args.job}: {error}", file=sys.stderr)
        return 1
    return 0
