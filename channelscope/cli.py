"""Command-line interface: ``python -m channelscope <name> --input <folder> [--output <location>]``.

Each catalog entry is a subcommand, and its keyword arguments of supported types are exposed as options.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from channelscope.catalog import QUERIES
from channelscope.errors import ChannelScopeError
from channelscope.session import build_session
from channelscope.sources.store import FORMAT_OPTIONS, publish
from channelscope.sources.workspace import resolve_output_folder

logger = logging.getLogger("channelscope")

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def _get_keyword_defaults(func: Callable) -> dict[str, object]:
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_options(
    parser: argparse.ArgumentParser,
    defaults: dict[str, object],
    hints: dict[str, object],
) -> None:
    """Add an option for each scalar or string-sequence parameter, recursing into dataclass fields."""
    for name, default in defaults.items():
        option_type = next(
            (
                scalar
                for scalar in (bool, *_TYPE_PARSERS)
                if hints[name] in (scalar, scalar | None)
            ),
            None,
        )
        flag = f"--{name.replace('_', '-')}"
        help_text = f"default: {default}"
        if dataclasses.is_dataclass(default):
            _add_options(parser, vars(default), typing.get_type_hints(type(default)))
        elif hints[name] == Sequence[str]:
            parser.add_argument(
                flag,
                nargs="*",
                default=default,
                help=f"default: {' '.join(default) or 'none'}",
            )
        elif option_type is bool:
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        elif option_type and name != "output_dir":
            parser.add_argument(
                flag, type=_TYPE_PARSERS[option_type], default=default, help=help_text
            )


def _resolve_options(
    defaults: dict[str, object], options: dict[str, object]
) -> dict[str, object]:
    return {
        name: (
            dataclasses.replace(default, **_resolve_options(vars(default), options))
            if dataclasses.is_dataclass(default)
            else options.get(name, default)
        )
        for name, default in defaults.items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "channelscope",
        description="Find the best sales channel for every city and week.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in QUERIES.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds the input tables or files",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help="where to store results (default: the shared folder)",
        )
        if "output_dir" not in _get_keyword_defaults(query):
            subparser.add_argument(
                "--format",
                choices=FORMAT_OPTIONS,
                default="parquet",
                help="of the stored result",
            )
        subparser.add_argument(
            "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _add_options(
            subparser, _get_keyword_defaults(query), typing.get_type_hints(query)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Jobs write their own tables; a query's result is written under the query name."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    query = QUERIES[options["command"]]
    spark = build_session(options["master"])
    try:
        output_path = options["output_dir"] = resolve_output_folder(
            spark, options["output_dir"]
        )
        kwargs = _resolve_options(_get_keyword_defaults(query), options)
        result_df = query(spark, options["input"], **kwargs)
        if "output_dir" not in kwargs:
            result_df = publish(
                result_df, f"{output_path}/{query.__name__}", options["format"]
            )
        if options["show"]:
            result_df.show(options["show"])
    except ChannelScopeError as error:
        logger.error("%s failed: %s", query.__name__, error)
        return 1
    print(f"{query.__name__} wrote its results to {output_path}")
    return 0
