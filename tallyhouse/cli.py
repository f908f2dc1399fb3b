"""Command-line interface. Each entry point becomes a subcommand, and its keyword arguments become options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.budget import queries as budget
from tallyhouse.fleet import queries as fleet
from tallyhouse.plans import queries as plans
from tallyhouse.rental import queries as rental
from tallyhouse.session import start_session
from tallyhouse.shop import queries as shop
from tallyhouse.sources.feed import RejectedCall
from tallyhouse.sources.tables import MissingTable, SchemaMismatch
from tallyhouse.sources.warehouse import ConcurrentChange, SourceConflict
from tallyhouse.streaming import queries as streaming
from tallyhouse.university import queries as university
from tallyhouse.world import queries as world

MODULES = (rental, budget, university, shop, fleet, world, streaming, plans)

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    dict: json.loads,
}
_HELP = {
    "data_dir": "folder with the input tables",
    "out_dir": "warehouse to write to; without it, a trial run",
    "strict": "write nothing if any call is rejected",
}


def discover_entry_points(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry point."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Back-office reports and jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_entry_points(modules).items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder instead",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = MODULES,
    settings: Mapping[str, str] | None = None,
) -> int:
    """Run one command and return its exit code. Starts a session with ``settings`` if ``spark`` is not provided."""
    args = vars(build_parser(modules).parse_args(argv))
    function, num_rows, output_path, file_format = (
        args.pop(name) for name in ("function", "show", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = function(spark or start_session(settings=settings), **args)
    except (
        RejectedCall,
        MissingTable,
        SchemaMismatch,
        SourceConflict,
        ConcurrentChange,
    ) as error:
        print(f"{function.__name__} stopped: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.format(file_format).option("header", True).save(output_path)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    help_text = _HELP.get(parameter.name)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        help_text = help_text if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option,
            type=_PARSERS.get(arg_type, str),
            default=parameter.default,
            help=help_text,
        )
