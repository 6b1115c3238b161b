"""Command-line interface. Exits with status 1 if a check fails or no prices are extracted."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yieldmill.catalog import all_queries
from yieldmill.incremental.prices import PriceStore
from yieldmill.models.relations import Models
from yieldmill.plans.backfill import backfill_signals, quarter_starts
from yieldmill.plans.extraction import NoPricesExtracted, run_extraction
from yieldmill.plans.findings import top_lists
from yieldmill.plans.full_refresh import run_full_refresh
from yieldmill.plans.publication import Publication
from yieldmill.plans.warehouse import Warehouse, build_warehouse
from yieldmill.quality.dictionary import data_dictionary
from yieldmill.quality.freshness import SOURCE_LIMITS, check_freshness
from yieldmill.quality.rules import parse_rules, run_rules
from yieldmill.quality.suite import run_checks
from yieldmill.session import build_session
from yieldmill.sources.company_list import (
    load_company_list,
    parse_company_list,
    read_list_file,
)
from yieldmill.sources.mixed_files import read_mixed_files
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.tables import read_table
from yieldmill.storage.workspace import write_output, write_parquet

log = logging.getLogger(__name__)

_QUERY_SETTINGS = ("run_date", "location")


def load_list(spark: SparkSession, args: Namespace) -> None:
    """Load the company list from a CSV file, and show the rejected lines."""
    _show(
        load_company_list(read_list_file(spark, args.file), args.output).rejected, args
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Parse landed vendor responses into the raw tables, and show the failed tickers."""
    companies = None
    if args.list_file:
        companies = parse_company_list(read_list_file(spark, args.list_file)).accepted
    result = run_extraction(
        spark, args.input, args.output, _resolve_run_date(args), companies, args.dry_run
    )
    _show(result.failed, args)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert another extractor's Parquet files, of any layout, to an input table's schema."""
    df = read_mixed_files(
        spark, args.files, SCHEMAS[args.table], key_from_file_name="ticker"
    )
    _show(write_parquet(df, f"{args.output}/{args.table}.parquet"), args)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the warehouse from the raw tables, or resume an interrupted build."""
    settings = _get_provided_args(args, "lookback_years", "min_years")
    warehouse = build_warehouse(
        spark, args.input, args.warehouse, _resolve_run_date(args), **settings
    )
    if args.register_as:
        warehouse.register(args.register_as)
    _show(warehouse.finished_tables(), args)


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks, and show those that don't pass."""
    result = run_checks(Warehouse(spark, args.warehouse).as_built(), args.output)
    _show(result.report.filter("status != 'pass'"), args)
    return result.failed


def freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check the freshness of the raw sources."""
    sources = {name: read_table(spark, args.input, name) for name in SOURCE_LIMITS}
    result = check_freshness(sources, [_resolve_timestamp(args)], args.output)
    _show(result.report, args)
    return result.failed


def rules(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality and freshness checks defined in a rule file."""
    parsed_rules = parse_rules(Path(args.rule_file).read_text(encoding="utf-8"))
    relations = Models.over(spark, args.input, _resolve_run_date(args))
    result = run_rules(parsed_rules, relations, _resolve_timestamp(args), args.output)
    _show(result.report, args)
    return result.failed


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored price table, expire old data, and print the obsolete directories."""
    for directory in PriceStore(spark, args.prices).maintain(_resolve_run_date(args)):
        print(directory)


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Run a full refresh (load the list, extract, build, check), and show the top rankings."""
    lines = read_list_file(spark, args.list_file) if args.list_file else None
    result = run_full_refresh(
        spark, args.input, args.output, _resolve_run_date(args), lines
    )
    _show(top_lists(result.warehouse), args)
    return result.checks.failed or result.freshness.failed


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a warehouse's marts together, excluding rows that fail a check."""
    publication = Publication(spark, args.output)
    publication.publish(Warehouse(spark, args.warehouse))
    _show(publication.row_counts(), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill buy signals for the first day of each quarter in a date range."""
    run_dates = quarter_starts(args.first, args.last)
    signals = backfill_signals(
        spark, args.input, args.output, run_dates, rerun=args.rerun
    )
    _show(signals.groupBy("run_date").count().orderBy("run_date"), args)


def document(spark: SparkSession, args: Namespace) -> None:
    """Write a warehouse's data dictionary."""
    dictionary = data_dictionary(Warehouse(spark, args.warehouse))
    _show(write_output(dictionary, args.output, "data_dictionary"), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on a warehouse, whose relations are named like marts__mart_sectors."""
    Warehouse(spark, args.warehouse).expose()
    _show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    result = all_queries()[args.name](
        spark, args.input, **_get_provided_args(args, *_QUERY_SETTINGS)
    )
    _show(
        write_output(result, args.save_in, args.name) if args.save_in else result, args
    )


_ARGUMENTS = {
    "name": {
        "metavar": "NAME",
        "choices": all_queries(),
        "help": "see the command 'list'",
    },
    "table": {"choices": ["raw_prices", "raw_dividends", "raw_fundamentals"]},
    "statement": {"help": "a Spark SQL statement"},
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--file": {"required": True, "help": "the company list as CSV"},
    "--files": {"required": True, "help": "a Parquet file, or a folder of them"},
    "--rule-file": {"required": True, "help": "a local TOML file of rules"},
    "--prices": {"required": True, "help": "location of the stored price table"},
    "--list-file": {
        "help": "the company list as CSV (default: the one among the input tables)"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day that the run stands for",
    },
    "--lookback-years": {
        "type": int,
        "help": "years in the rolling mean yield (default: 5)",
    },
    "--min-years": {
        "type": int,
        "help": "leave out companies with fewer raises in a row",
    },
    "--register-as": {
        "help": "prefix of the metastore databases to put the stored tables in"
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "moment of the check, UTC (default: now)",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of the range",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day of the range",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "only the list file's first three companies",
    },
    "--rerun": {
        "action": "store_true",
        "help": "also redo the dates that are finished",
    },
    "--location": {"help": "where the job keeps its table, report or model"},
    "--save-in": {"help": "folder to write the whole result to"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: 20)",
    },
}

_COMMANDS = {
    load_list: ["--file", "--output"],
    extract: ["--input", "--output", "--run-date", "--list-file", "--dry-run"],
    convert: ["table", "--files", "--output"],
    build: [
        "--input",
        "--warehouse",
        "--run-date",
        "--lookback-years",
        "--min-years",
        "--register-as",
    ],
    check: ["--warehouse", "--output"],
    freshness: ["--input", "--output", "--at"],
    rules: ["--rule-file", "--input", "--output", "--run-date", "--at"],
    maintain: ["--prices", "--run-date"],
    refresh: ["--input", "--output", "--run-date", "--list-file"],
    publish: ["--warehouse", "--output"],
    backfill: ["--input", "--output", "--first", "--last", "--rerun"],
    document: ["--warehouse", "--output"],
    sql: ["statement", "--warehouse"],
    query: ["name", "--input", "--run-date", "--location", "--save-in"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name:31}{inspect.getdoc(query_fn)}")
        return 0
    if args.command == "query":
        query_params = inspect.signature(all_queries()[args.name]).parameters
        for setting in (
            _get_provided_args(args, *_QUERY_SETTINGS).keys() - query_params.keys()
        ):
            parser.error(f"{args.name} takes no --{setting.replace('_', '-')}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("yieldmill").setLevel(logging.INFO)
    try:
        failed = args.run(SparkSession.getActiveSession() or build_session(), args)
    except NoPricesExtracted as exc:
        log.error("%s", exc)
        _show(exc.report, args)
        return 1
    return 1 if failed else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yieldmill", description="Dividend analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in [*arguments, "--rows"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _get_provided_args(args: Namespace, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _resolve_run_date(args: Namespace) -> date:
    return args.run_date or datetime.now(UTC).date()


def _resolve_timestamp(args: Namespace) -> datetime:
    timestamp = args.at or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=40)
