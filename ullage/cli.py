"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from ullage.catalog import Job, get_all_jobs
from ullage.session import build_session

_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, required: bool
):
    arg_type = parameter.annotation
    arg_type = (
        get_args(arg_type)[0]
        if isinstance(arg_type, UnionType)
        else get_origin(arg_type) or arg_type
    )
    parse_kwargs = (
        {"nargs": "+"}
        if arg_type is Sequence
        else {"type": _TYPE_PARSERS.get(arg_type, arg_type)}
    )
    has_scalar_default = isinstance(parameter.default, int | float | str)
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required or parameter.annotation in (date, datetime),
        default=argparse.SUPPRESS,
        help=f"default: {parameter.default}" if has_scalar_default else None,
        **parse_kwargs,
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser for `jobs` (default: all). Dataclass parameters get one option per field."""
    parser = argparse.ArgumentParser("ullage", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in _get_parameters(parameter.annotation):
                    _add_option(subparser, field, required=False)
            else:
                required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                _add_option(subparser, parameter, required)
        subparser.add_argument(
            "--result", help="write the returned rows here, as Parquet"
        )
    return parser


def job_arguments(options: argparse.Namespace) -> dict:
    """Build the selected job's keyword arguments from the parsed options."""
    option_values = vars(options)
    kwargs = {}
    for parameter in _get_parameters(options.job):
        if dataclasses.is_dataclass(parameter.annotation):
            names = option_values.keys() & {
                field.name for field in _get_parameters(parameter.annotation)
            }
            overrides = {name: option_values[name] for name in names}
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **overrides)
        elif parameter.name in option_values:
            kwargs[parameter.name] = option_values[parameter.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and write its output to `--result` if given; otherwise show the first rows."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ullage").setLevel(logging.INFO)
    df = options.job(
        build_session(f"ullage {options.job.__name__}"), **job_arguments(options)
    )
    if options.result:
        df.write.parquet(options.result)
    else:
        df.show(truncate=False)
