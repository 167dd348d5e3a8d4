"""Command-line interface to run the daily job, inspect its output, and run individual queries."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, time
from types import UnionType

from pyspark.sql import SparkSession

from repairlens.catalog import Query, discover_queries
from repairlens.checks.standard import open_rma_received_by, repair_close_except
from repairlens.checks.suite import Suite
from repairlens.plans.daily import run_daily, run_history, superseded_output
from repairlens.plans.takeover import import_ledgers
from repairlens.rules import Rules
from repairlens.schemas import LABEL_COLUMN
from repairlens.session import build_session
from repairlens.settings import CONFIG_PREFIX, overriding
from repairlens.sources.csv_files import CsvOptions, CsvOutput, write_csv

SHOWN_ROWS = 20


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _pair(text: str) -> tuple[str, str]:
    first, second = text.split(":")
    return first, second


def _get_converter(annotation: object) -> Callable[[str], object]:
    """Return the argument converter for a type annotation, or for a sequence's element type."""
    origin = typing.get_origin(annotation)
    if origin in (UnionType, Sequence):
        return _get_converter(typing.get_args(annotation)[0])
    if origin is tuple:
        return _pair
    return (
        annotation.fromisoformat if annotation in (date, datetime, time) else annotation
    )


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    suite = Suite().replacing(repair_close_except(arguments.allowed))
    if arguments.received_by:
        suite = suite.replacing(open_rma_received_by(arguments.received_by))
    result = run_daily(
        spark,
        arguments.input_dir,
        arguments.output_dir,
        arguments.run_date,
        suite=suite,
        merged_dir=arguments.merged_dir,
        growing_ledger=arguments.growing_ledger,
    )
    summary = {
        "critical_error": result.critical_error,
        "findings": result.finding_counts,
        "reports": result.output.report_paths(),
        "new_cases": result.output.new_cases_path(),
    }
    print(json.dumps(summary))


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ledger_paths = (arguments.steps_csv, arguments.rmas_csv)
    label_mapping = dict(arguments.labels)
    import_ledgers(
        spark, arguments.output_dir, *ledger_paths, arguments.last_run, label_mapping
    )


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    # Safe to collect: there is only one row per run and check.
    for row in (
        run_history(spark, arguments.output_dir)
        .orderBy("run_date", LABEL_COLUMN)
        .collect()
    ):
        print(json.dumps(row.asDict(), default=str))


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in superseded_output(spark, arguments.output_dir):
        print(path)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(arguments.query)
    }
    result_df = arguments.query(spark, arguments.data_dir, **options)
    if arguments.to_csv:
        write_csv(result_df, arguments.to_csv)
    elif arguments.to_parquet:
        result_df.write.parquet(arguments.to_parquet)
    else:
        result_df.show(SHOWN_ROWS, truncate=False)


def _add_daily_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.set_defaults(action=_daily)
    subparser.add_argument("input_dir", help="folder with the eight extracts")
    subparser.add_argument(
        "output_dir", help="folder for reports, new cases and ledgers"
    )
    subparser.add_argument("run_date", type=date.fromisoformat, help="YYYY-MM-DD")
    subparser.add_argument(
        "--merged-dir",
        metavar="FOLDER",
        help="merge the delivered files into copies of the extracts kept here, and check those",
    )
    subparser.add_argument(
        "--growing-ledger",
        action="store_true",
        help="never raise a step case twice, even if it cleared in between",
    )
    subparser.add_argument(
        "--received-by",
        type=datetime.fromisoformat,
        help="flag an absent unit only if it was received by this time",
    )
    subparser.add_argument(
        "--allowed",
        type=_pair,
        nargs="+",
        default=(),
        metavar="OPERATION:STATUS",
        help="current steps to accept for a closed repair",
    )


def _add_import_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.set_defaults(action=_import)
    subparser.add_argument("output_dir", help="the output folder of the daily runs")
    subparser.add_argument(
        "steps_csv", help="the old step cases, with a file_date column"
    )
    subparser.add_argument("rmas_csv", help="the old RMA cases")
    subparser.add_argument(
        "last_run", type=date.fromisoformat, help="when they were last written"
    )
    subparser.add_argument(
        "--labels",
        type=_pair,
        nargs="+",
        default=(),
        metavar="OLD:NEW",
        help="labels to rename",
    )


def _add_query_arguments(subparser: argparse.ArgumentParser, query: Query) -> None:
    subparser.set_defaults(action=_query, query=query)
    subparser.add_argument("data_dir", help="folder with the input tables")
    for option in _get_query_options(query):
        is_required = option.default is option.empty
        subparser.add_argument(
            _format_flag(option.name),
            type=_get_converter(option.annotation),
            nargs="*" if typing.get_origin(option.annotation) is Sequence else None,
            required=is_required,
            default=option.default,
            help=None if is_required else "default: %(default)s",
        )
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="write all rows to this new folder"
    )
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="the same as Parquet"
    )


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("settings that every command takes")
    for field in (*fields(Rules), *fields(CsvOptions), *fields(CsvOutput)):
        default = (
            ",".join(field.default)
            if isinstance(field.default, tuple)
            else field.default
        )
        group.add_argument(
            _format_flag(field.name),
            dest=CONFIG_PREFIX + field.name,
            default=argparse.SUPPRESS,
            metavar="VALUE",
            help=f"default: {default!r}",
        )
    group.add_argument(
        "--conf",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the recommended ones",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, exposing each query's keyword-only parameters as subcommand flags."""
    parser = argparse.ArgumentParser(
        prog="repairlens",
        description="Reconcile shop-floor repair records with a returns portal.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(function)
        summary = text.splitlines()[0]
        return subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=text
        )

    _add_daily_arguments(add_command("daily", run_daily))
    _add_import_arguments(add_command("import_ledgers", import_ledgers))
    for function, handler in (
        (run_history, _history),
        (superseded_output, _superseded),
    ):
        subparser = add_command(function.__name__, function)
        subparser.set_defaults(action=handler)
        subparser.add_argument("output_dir", help="the output folder of the daily runs")
    for name, query in discover_queries().items():
        _add_query_arguments(add_command(name, query), query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("repairlens").setLevel(logging.INFO)
    spark = spark or build_session("repairlens", dict(arguments.conf))
    settings = {
        key: value
        for key, value in vars(arguments).items()
        if key.startswith(CONFIG_PREFIX)
    }
    with overriding(spark, settings):
        arguments.action(spark, arguments)
