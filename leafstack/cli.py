"""Command-line interface to list and run jobs, query them in SQL, and inspect their output."""

import argparse
import inspect
import json
import logging
import re
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leafstack.jobs import Job, get_all_jobs
from leafstack.plans.reporting.history import VIEWS, read_view
from leafstack.session import build_session
from leafstack.sinks.output import Output
from leafstack.views import register_views, list_view_names

_DEFAULT_HELP = "default: %(default)s"
_SHARED_OPTION_HELP = {
    "output_dir": "where tables, reports and models go; without it the job is a trial run",
    "as_of": "the time to take for now; default: the latest time in the data",
    "since": "merge only what arrived from this time on; overlapping an earlier run does no harm",
    "days_back": "how many days up to yesterday to summarise again; default: all",
    "dry_run": "compute the result but write nothing",
}


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _json_setting(text: str) -> Any:
    return json.loads(
        text
        if text.lstrip().startswith("{")
        else Path(text).read_text(encoding="utf-8")
    )


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type hint, or None if the type can only be passed from Python."""
    if isinstance(type_hint, types.UnionType):
        type_hint = next(
            member
            for member in typing.get_args(type_hint)
            if member is not types.NoneType
        )
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if type_hint in (int, float, str):
        return {"type": type_hint}
    if type_hint in (date, datetime):
        return {
            "type": type_hint.fromisoformat,
            "metavar": f"ISO_{type_hint.__name__.upper()}",
        }
    if origin in (tuple, Sequence):
        return {
            "type": type_args[0],
            "nargs": len(type_args) if origin is tuple else "+",
            "metavar": "VALUE",
        }
    if origin is Mapping:
        return {"type": _json_setting, "metavar": "JSON_OR_FILE"}
    return None


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [
        param
        for param in params
        if param.kind is param.KEYWORD_ONLY and _get_argparse_kwargs(param.annotation)
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands, exposing each job's keyword-only parameters as options."""
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, not where spark-submit points",
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark session setting",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    output_parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result as Parquet to a new folder instead",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    input_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )

    parser = argparse.ArgumentParser(prog="leafstack", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job")
    jobs = commands.add_parser("run", help="run one job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in get_all_jobs().items():
        job_parser = jobs.add_parser(
            name, parents=[input_parser], description=inspect.getdoc(job)
        )
        for param in _get_cli_parameters(job):
            flag = "--" + param.name.replace("_", "-")
            help_text = _SHARED_OPTION_HELP.get(
                param.name, "" if isinstance(param.default, Mapping) else _DEFAULT_HELP
            )
            job_parser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_get_argparse_kwargs(param.annotation),
            )
    sql_parser = commands.add_parser(
        "sql", parents=[input_parser], help="query input tables and read-only jobs"
    )
    sql_parser.add_argument("statement")
    for name, parent, help_text in (
        ("table", output_parser, "read a stored table"),
        ("folders", session_parser, "list the folders that make up a stored table"),
        (
            "compact",
            session_parser,
            "merge the small files of a stored table, while no job writes to it",
        ),
        (
            "superseded",
            session_parser,
            "list the folders that a stored table no longer needs, while no job writes to it",
        ),
    ):
        table_parser = commands.add_parser(name, parents=[parent], help=help_text)
        table_parser.add_argument("output_dir")
        table_parser.add_argument("name")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "table" and args.name in VIEWS:
        return read_view(spark, args.output_dir, args.name)
    if args.command == "table":
        return Output(spark, args.output_dir).table(args.name).read()
    if args.command == "sql":
        sql_tokens = set(re.findall(r"\w+", args.statement.lower()))
        register_views(
            spark,
            args.data_dir,
            [name for name in list_view_names() if name in sql_tokens],
        )
        return spark.sql(args.statement)
    job = get_all_jobs()[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(job)
    }
    return job(spark, args.data_dir, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:32}{_get_job_summary(job)}")
        return
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leafstack").setLevel(logging.INFO)
    spark = build_session(
        args.local_cores, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == "compact":
        Output(spark, args.output_dir).table(args.name).compact()
    elif args.command in ("folders", "superseded"):
        table = Output(spark, args.output_dir).table(args.name)
        for folder in (
            table.folders() if args.command == "folders" else table.superseded_folders()
        ):
            print(folder)
    elif args.save_to:
        _run_command(spark, args).write.parquet(args.save_to)
    else:
        _run_command(spark, args).show(args.show, truncate=40)
