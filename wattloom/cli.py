"""Command-line interface: ``python -m wattloom JOB SOURCE [options]``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc

from wattloom.domain import TimeWindow, utc
from wattloom.jobs import Job, all_jobs
from wattloom.plans.quality import DataQualityError
from wattloom.session import build_session
from wattloom.sources.store import MissingTableError
from wattloom.streaming.runner import Pace


def _parse_window(text: str) -> TimeWindow:
    return TimeWindow.of(*text.split("/"))


def _parse_sort_key(text: str) -> Column:
    return (
        desc(text.removesuffix(":desc"))
        if text.endswith(":desc")
        else asc(text.removesuffix(":asc"))
    )


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": utc, "metavar": "TIME"},
    TimeWindow: {"type": _parse_window, "metavar": "START/END"},
    Sequence[str]: {"nargs": "*"},
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = (
            get_args(type_hints[name])[0]
            if isinstance(type_hints[name], UnionType)
            else type_hints[name]
        )
        # Default to strict so that a scheduler sees a failed data quality check as a failed run.
        default = True if name == "strict" else parameter.default
        if param_type is Pace:
            parser.add_argument(
                "--every",
                help="keep running, with a batch this often, like '30 seconds'",
            )
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files that one batch takes",
            )
        elif param_type in _ARGPARSE_KWARGS_BY_TYPE:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Spark jobs for five-minute electricity telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the input folder")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN[:desc]",
            help="sort the result by these columns",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder as Parquet instead",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_name, rows_to_show, sort_keys, output_path = map(
        options.pop, ("job", "show", "order_by", "save")
    )
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    try:
        result_df = all_jobs()[job_name](build_session(), **options)
    except (DataQualityError, MissingTableError, FileNotFoundError) as error:
        print(f"wattloom: {error}", file=sys.stderr)
        return 1
    if sort_keys:
        result_df = result_df.orderBy(*map(_parse_sort_key, sort_keys))
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show, truncate=False)
    return 0
