"""The command line: list the jobs, run one, take in dropped files, or run an SQL file."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from caremart.catalog import Job, discover_jobs, discover_drop_dir_jobs
from caremart.functions.table_functions import register_table_functions
from caremart.session import build_session
from caremart.sources import Sources
from caremart.sources.landing import land
from caremart.time_window import ALL_HISTORY, TimeWindow


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    jobs = discover_jobs()
    parser = _build_parser(sorted(jobs))
    options = parser.parse_args(argv)
    if options.command == "list":
        for name in sorted(jobs):
            print(f"{name:34}{inspect.getdoc(jobs[name]).splitlines()[0]}")
    elif options.command == "describe":
        print(inspect.getdoc(jobs[options.job]), end="\n\n")
        for parameter in list(inspect.signature(jobs[options.job]).parameters.values())[
            2:
        ]:
            print(f"  {parameter.name} = {parameter.default!r}")
    elif options.command == "land":
        sources = Sources(build_session(options.master), options.source)
        land(sources, options.drop, _build_time_window(options)).show(truncate=False)
    elif options.command == "ingest":
        spark = build_session(options.master)
        _output_result(
            discover_drop_dir_jobs()[options.job](
                spark, options.drop, options.warehouse
            ),
            options,
        )
    elif options.command == "sql":
        spark = build_session(options.master)
        Sources(spark, options.source).create_views()
        register_table_functions(spark)
        query = options.file.read_text(encoding="utf-8")
        _output_result(
            spark.sql(
                query, _build_time_window(options).as_parameters() | dict(options.set)
            ),
            options,
        )
    else:
        try:
            job_kwargs = build_job_kwargs(jobs[options.job], options)
        except (TypeError, ValueError) as error:
            parser.error(f"{options.job}: {error}")
        result_df = jobs[options.job](
            build_session(options.master), options.source, **job_kwargs
        )
        _output_result(result_df, options)


def build_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Build the job's kwargs and validate them against its signature before Spark starts."""
    signature = inspect.signature(job)
    job_kwargs = dict(options.set)
    if "warehouse_dir" in signature.parameters:
        job_kwargs["warehouse_dir"] = options.warehouse
    elif not (options.output or options.show):
        raise ValueError("this job stores nothing, so it needs --output or --show")
    if (window := _build_time_window(options)) != ALL_HISTORY:
        window_kwargs = {
            name: window
            for name in ("window", "landed")
            if name in signature.parameters
        }
        if not window_kwargs:
            raise ValueError("this job takes no time window")
        job_kwargs |= window_kwargs
    signature.bind(None, options.source, **job_kwargs)
    return job_kwargs


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    if options.show:
        result_df.show(options.show)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caremart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="explain a job and its parameters"
    )
    run = subparsers.add_parser("run", help="run a job")
    landing = subparsers.add_parser(
        "land", help="add dropped files and workbooks to the sources"
    )
    ingest = subparsers.add_parser(
        "ingest", help="load dropped files straight into the warehouse"
    )
    sql = subparsers.add_parser(
        "sql", help="run a Spark SQL query over the source tables"
    )

    for command in (describe, run):
        command.add_argument("job", choices=job_names, metavar="JOB")
    ingest.add_argument("job", choices=sorted(discover_drop_dir_jobs()))
    sql.add_argument("file", type=Path, help="the query, with :name for each parameter")
    for command in (run, landing, ingest, sql):
        command.add_argument(
            "--master", help="the Spark master, unless the launcher sets it"
        )
    for command in (run, landing, sql):
        command.add_argument(
            "--source", required=True, help="the folder of source tables"
        )
        start_group = command.add_mutually_exclusive_group()
        start_group.add_argument(
            "--from", dest="start", help="the window's first moment"
        )
        start_group.add_argument(
            "--look-back", type=int, metavar="DAYS", help="start this long ago"
        )
        command.add_argument(
            "--until", dest="end", help="the first moment after the window"
        )
    for command in (landing, ingest):
        command.add_argument(
            "--drop", required=True, help="the folder with a subfolder per feed"
        )
    for command in (run, ingest):
        command.add_argument(
            "--warehouse", help="the folder of stored tables; else a trial run"
        )
    for command in (run, ingest, sql):
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=0, metavar="ROWS", help="print some rows"
        )
    for command in (run, sql):
        command.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="another parameter, as a Python literal, a text or a list like a,b",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_time_window(options: argparse.Namespace) -> TimeWindow:
    if options.look_back is None:
        return TimeWindow.of(options.start, options.end)
    return TimeWindow.of(date.today() - timedelta(days=options.look_back), options.end)
