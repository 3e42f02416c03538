"""Command-line interface: `python -m landfall <job> --source <folder> [--output <folder>] [options]`."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import chain
from types import NoneType, UnionType
from typing import get_args, get_origin

from landfall.jobs import JOBS_BY_SUBJECT
from landfall.operators.html import SelectorChains, Step
from landfall.operators.translation import Translator
from landfall.runtime.session import build_session
from landfall.settings import Market


def _market(text: str) -> Market:
    return Market(**json.loads(text))


def _chains(text: str) -> SelectorChains:
    return {
        name: [Step(**step) for step in steps]
        for name, steps in json.loads(text).items()
    }


# Maps each supported job parameter type to its argparse converter and metavar.
_CONVERTERS = {
    str: (str, None),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Market: (_market, "JSON"),
    SelectorChains: (_chains, "JSON"),
    Translator: (pkgutil.resolve_name, "MODULE:FUNCTION"),
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_list = get_origin(param_type) is Sequence
    converter, metavar = _CONVERTERS[get_args(param_type)[0] if is_list else param_type]
    required = parameter.default is parameter.empty or parameter.name == "output"
    parser.add_argument(
        flag,
        type=converter,
        metavar=metavar,
        nargs="+" if is_list else None,
        required=required,
    )


def _add_job(subparsers: argparse.Action, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        job.__name__,
        help=summary,
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        _add_option(parser, parameter)
    parser.add_argument(
        "--local", type=int, default=None, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--save",
        default=None,
        metavar="FOLDER",
        help="write the result to a new Parquet folder",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )


def build_jobs_parser(
    jobs: Iterable[Callable], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        _add_job(subparsers, job)
    return parser


def build_parser() -> argparse.ArgumentParser:
    return build_jobs_parser(
        chain(*JOBS_BY_SUBJECT.values()),
        "landfall",
        "Run one of the relocation data jobs.",
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job, cores, save_path, show_rows = (
        options.pop(name) for name in ("job", "local", "save", "show")
    )
    spark = build_session(cores)
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if show_rows:
        result_df.show(show_rows)
