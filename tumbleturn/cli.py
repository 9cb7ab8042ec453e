"""Command-line interface: ``python -m tumbleturn COMMAND ARGUMENTS``.

Every public function in the job packages that takes ``spark`` as its first parameter and returns a
DataFrame is exposed as a command. Required parameters become positional arguments, and parameters
with defaults become options.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tumbleturn.session import build_session
from tumbleturn.sources.csv_files import write_csv
from tumbleturn.sources.workbooks import workbook_scan

Command = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "streaming",
    "cleaning",
    "quality",
    "views",
    "analytics",
    "models",
    "questions",
)


def discover_commands() -> dict[str, Command]:
    """Return all commands, keyed by name."""
    commands: dict[str, Command] = {workbook_scan.__name__: workbook_scan}
    for package in (
        importlib.import_module(f"tumbleturn.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands |= get_module_commands(importlib.import_module(module_info.name))
    return commands


def get_module_commands(module: ModuleType) -> dict[str, Command]:
    """Return the commands defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_command(member) and member.__module__ == module.__name__
    }


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Command] | None = None
) -> None:
    """Run a command and show or save its result. ``available`` defaults to the league commands."""
    available = available or discover_commands()
    args = _build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tumbleturn").setLevel(logging.INFO)

    command = available[args.command]
    result_df = command(build_session(args.master), **_build_call_kwargs(command, args))
    if args.order_by:
        result_df = result_df.orderBy(*args.order_by)
    if args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    elif args.save_csv:
        write_csv(result_df, args.save_csv)
    else:
        result_df.show(args.show, truncate=False)


def _is_command(member: Any) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    takes_session = next(iter(signature.parameters), None) == "spark"
    return takes_session and signature.return_annotation is DataFrame


def _build_parser(available: Mapping[str, Command]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
    )
    output = common.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print this many rows"
    )
    output.add_argument(
        "--save-parquet", metavar="DIR", help="write the result to a new folder"
    )
    output.add_argument(
        "--save-csv", metavar="DIR", help="write the result to a new folder"
    )

    parser = argparse.ArgumentParser(prog="tumbleturn")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in available.items():
        doc = inspect.getdoc(command).replace("``", "")
        summary = doc.partition("\n")[0].replace("%", "%%")
        _add_parameters(
            subparsers.add_parser(
                name, help=summary, description=doc, parents=[common]
            ),
            command,
        )
    return parser


def _get_user_parameters(target: Callable) -> list[tuple[inspect.Parameter, Any]]:
    """Return each user-supplied parameter and its type, with any ``| None`` removed."""
    parameters = []
    for parameter in inspect.signature(target).parameters.values():
        annotation = parameter.annotation
        kind = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        if kind is not SparkSession:
            parameters.append((parameter, kind))
    return parameters


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, kind in _get_user_parameters(target):
        if dataclasses.is_dataclass(kind):
            _add_parameters(parser, kind)
            continue
        kwargs = _get_argument_kwargs(kind)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            kwargs.update(default=parameter.default, help="default: %(default)s")
            parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _get_argument_kwargs(kind: Any) -> dict[str, Any]:
    if kind is bool:
        return {"action": "store_true"}
    return (
        {"type": get_args(kind)[0], "nargs": "+"}
        if get_origin(kind)
        else {"type": kind}
    )


def _build_call_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: (
            kind(**_build_call_kwargs(kind, args))
            if dataclasses.is_dataclass(kind)
            else getattr(args, parameter.name)
        )
        for parameter, kind in _get_user_parameters(target)
    }
