"""Command-line interface. See `python -m wreckon --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from wreckon.catalog import QUERIES
from wreckon.jobs import report
from wreckon.jobs.config import ReportConfig
from wreckon.plans.report.layout import SHEETS
from wreckon.session import start_session
from wreckon.sources.parquet import table_path, write_parquet
from wreckon.streaming.runtime import TriggerConfig


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using `spark` if provided or starting a new session otherwise."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_queries()
    elif spark is not None:
        arguments.run(spark, arguments)
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("wreckon").setLevel(logging.INFO)
        with start_session(master=arguments.master) as session:
            try:
                arguments.run(session, arguments)
            except (ValueError, FileNotFoundError, SparkRuntimeException) as error:
                parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wreckon", description="Vehicle crash analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    report_parser = subparsers.add_parser(
        "report", help="turn four CSV inputs into eight CSV results"
    )
    report_parser.add_argument(
        "--config", required=True, help="JSON file with input and output paths"
    )
    report_parser.add_argument(
        "--only",
        type=int,
        nargs="+",
        choices=SHEETS,
        default=SHEETS,
        help="the analyses to run",
    )
    report_parser.add_argument(
        "--show", action="store_true", help="also print each result's first rows"
    )
    report_parser.set_defaults(run=_run_report)

    extract_parser = subparsers.add_parser(
        "extract", help="load the four CSV inputs and print their sizes"
    )
    extract_parser.add_argument(
        "--config", required=True, help="JSON file with input paths"
    )
    extract_parser.add_argument(
        "--output", help="folder to keep them in as Parquet, for `query --data`"
    )
    extract_parser.set_defaults(run=_run_extract)

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="a query from `list`"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="folder to write to; without it the first rows are printed"
    )
    query_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query: a whole number, a date, or dates with commas between them",
    )
    trigger_group = query_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help="keep a stream running, with a batch every, say, '1 minute'"
    )
    trigger_group.add_argument(
        "--peek", action="store_true", help="print what a stream has stored so far"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _parse_setting(text: str) -> tuple[str, int | date | list[date]]:
    name, value = text.split("=")
    if value.isdigit():
        return name, int(value)
    dates = [date.fromisoformat(part) for part in value.split(",")]
    return name, dates if len(dates) > 1 else dates[0]


def _list_queries() -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    results = report.run(
        spark, ReportConfig.read(spark, arguments.config, arguments.only)
    )
    if arguments.show:
        for number, result_df in results.items():
            sheet = SHEETS[number]
            print(f"Analysis {number}: {sheet.name}")
            sorted_df = result_df.orderBy(*(sheet.order_by or sheet.columns))
            sorted_df.select(*sheet.header).show(truncate=False)


def _run_extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = ReportConfig.read(spark, arguments.config, only=())
    report.extract(spark, config, arguments.output).account().show()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    query_params = inspect.signature(query).parameters
    trigger = TriggerConfig(every=arguments.every, peek=arguments.peek)
    if trigger != TriggerConfig() and not ("pace" in query_params and arguments.output):
        raise ValueError(
            "--every and --peek are for streams, and need their --output folder"
        )
    options = {"output_dir": arguments.output, "pace": trigger}
    options = {name: value for name, value in options.items() if name in query_params}
    settable = [name for name in list(query_params)[2:] if name not in options]
    for name, value in arguments.set:
        if name not in settable:
            raise ValueError(
                f"{arguments.name} has no parameter {name}; it takes {settable}"
            )
        options[name] = value
    result_df = query(spark, arguments.data, **options)
    if arguments.output is None or trigger.peek:
        result_df.show(truncate=False)
    else:
        write_parquet(result_df, table_path(arguments.output, arguments.name))
