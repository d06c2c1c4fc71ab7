"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from hyphae import plans, streaming
from hyphae.config import apply_overrides
from hyphae.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Find public functions in `modules` whose first parameters are `spark` and `data_dir`."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            leading_params = list(inspect.signature(function).parameters)[:2]
            if is_public and leading_params == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def get_default_jobs() -> Jobs:
    """Return the jobs defined in the `plans` and `streaming` packages."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def _moment(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the argparse options for a parameter based on its type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if is_dataclass(param_type):
        return dict(
            type=lambda text: apply_overrides(parameter.default, json.loads(text)),
            metavar="JSON",
        )
    if get_origin(param_type) is Mapping:
        return dict(type=json.loads, metavar="JSON")
    if get_origin(param_type) is Sequence:
        return dict(type=get_args(param_type)[0], nargs="+")
    return dict(
        type={date: date.fromisoformat, datetime: _moment}.get(param_type, param_type)
    )


def _add_job_subcommand(
    subparsers, name: str, job: Callable, session_parser: argparse.ArgumentParser
) -> None:
    description = inspect.getdoc(job)
    summary = description.partition("\n")[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        name,
        help=summary,
        description=description,
        parents=[session_parser],
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        is_required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=None if is_required else parameter.default,
            help=(
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            ),
            **_get_argument_options(parameter),
        )
    subparser.add_argument(
        "--result", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered` (default: `get_default_jobs()`)."""
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser("hyphae")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (offered or get_default_jobs()).items():
        _add_job_subcommand(subparsers, name, job, session_parser)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    offered = offered or get_default_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hyphae").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    command = options.pop("command")
    result_path = options.pop("result")
    n_rows_to_show = options.pop("show")
    result_df = offered[command](spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(n_rows_to_show, truncate=40)
