"""Command-line interface: ``python -m barwright JOB --data FOLDER [options]``.

Each job's options are generated from its keyword parameters, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.catalog import JOBS
from barwright.errors import DataError, require_empty
from barwright.session import build_session
from barwright.sources.filesystem import Folder

DESCRIPTION = "Continuous, audited minute bars on Spark."
RUNNER_PARAMS = ("spark", "data_dir", "out_dir")
TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
# Help text for shared options. Job-specific options are documented in the job's description.
OPTION_HELP = {
    "pairs": "only these pairs, instead of all",
    "side": "bid or ask",
    "first_date": "first UTC date to include",
    "last_date": "last UTC date to include",
    "file_list": "text file naming the CSV files in --data, one per line, in order of precedence",
    "fill": "fill missing minutes from earlier bars",
    "strict": "stop at an absent file or unreadable line",
    "source": "name of the data source in metadata and summaries",
    "batches": "number of batches in which the input is loaded",
    "cutoff": "a UTC time",
}


def _get_cli_params(func: Callable) -> Iterator[inspect.Parameter]:
    params = inspect.signature(func, eval_str=True).parameters.values()
    return (param for param in params if param.name not in RUNNER_PARAMS)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_cli_params(func):
        param_type = (
            get_args(param.annotation)[0]
            if isinstance(param.annotation, UnionType)
            else param.annotation
        )
        if is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if param_type is bool:
            argparse_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is Sequence:
            argparse_kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
        else:
            argparse_kwargs = {"type": TYPE_PARSERS.get(param_type, param_type)}
        flag = "--" + param.name.replace("_", "-")
        help_text = OPTION_HELP.get(param.name, "") + (
            "" if param.default is None else " (default: %(default)s)"
        )
        parser.add_argument(
            flag, default=param.default, help=help_text, **argparse_kwargs
        )


def _build_job_kwargs(func: Callable, arguments: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for param in _get_cli_params(func):
        param_type = param.annotation
        is_group = is_dataclass(param_type)
        kwargs[param.name] = (
            param_type(**_build_job_kwargs(param_type, arguments))
            if is_group
            else getattr(arguments, param.name)
        )
    return kwargs


def build_parser(
    jobs: Sequence[Callable] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="barwright", description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="folder of the input")
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out",
                required=True,
                help="folder for the files and tables that the job keeps",
            )
        subparser.add_argument(
            "--result",
            help="write the returned rows here as Parquet instead of showing the first",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_options(subparser, job)
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job, then write its result as Parquet or show a preview."""
    if arguments.result and Folder(spark, arguments.result).exists():
        raise FileExistsError(f"--result {arguments.result} exists already")
    dirs = [arguments.data, arguments.out] if "out" in arguments else [arguments.data]
    result_df = arguments.job(
        spark, *dirs, **_build_job_kwargs(arguments.job, arguments)
    )
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=40)
    return result_df


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job. Return exit code 1 on a data error, an output path conflict or a row where ``ok`` is false."""
    arguments = (parser or build_parser()).parse_args(argv)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        result_df = run_job(spark, arguments)
        if "ok" in result_df.columns:
            require_empty(result_df.filter(~col("ok")), "validation failed")
    except (DataError, FileExistsError) as error:
        print(f"barwright: {error}", file=sys.stderr)
        return 1
    return 0
