"""Entry points that run the multi-step jobs on the tables in a data directory.

Output is written to ``location``, which defaults to a new shared temporary directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.models.relations import RELATIONS, Models
from yieldmill.plans.backfill import backfill_signals, quarter_starts
from yieldmill.plans.extraction import (
    NoPricesExtracted,
    select_dry_run_companies,
    read_listed_companies,
    run_extraction,
)
from yieldmill.plans.findings import TOP_LISTS, top_lists
from yieldmill.plans.full_refresh import run_full_refresh
from yieldmill.plans.publication import Publication
from yieldmill.plans.warehouse import BuildRun, Warehouse, build_warehouse
from yieldmill.settings import NEXT_RUN_DATE, RUN_DATE
from yieldmill.storage.workspace import new_temp_path

BACKFILL_FROM = date(2021, 1, 1)


def extract_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Load the landed responses into the three raw tables and report on every listed ticker."""
    output_dir = location or new_temp_path(spark, "extraction")
    return run_extraction(spark, data_dir, output_dir, run_date).report


def extract_dry_run(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Dry-run the extraction on the first three companies in the company list."""
    output_dir = new_temp_path(spark, "dry-run")
    try:
        report = run_extraction(
            spark, data_dir, output_dir, run_date, dry_run=True
        ).report
    except NoPricesExtracted as exc:
        report = exc.report
    sample_report = select_dry_run_companies(
        read_listed_companies(spark, data_dir)
    ).join(report, "ticker")
    return sample_report.select(
        "line_no", "ticker", "status", "price_rows", "dividend_rows"
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the full warehouse from the raw tables and list its relations."""
    location = location or new_temp_path(spark, "warehouse")
    return build_warehouse(spark, data_dir, location, run_date).inventory()


def warehouse_build_resume(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate an interrupted build, resume it, and report which run committed each table."""
    location = new_temp_path(spark, "warehouse")
    interrupted_run = BuildRun(spark, data_dir, location, run_date)
    interrupted_run.store(["companies", "mart_valuation", "mart_sectors"])
    interrupted_run.write("mart_buy_signals")
    return build_warehouse(spark, data_dir, location, run_date).finished_tables()


def checked_mart_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Publish the five marts atomically, excluding rows that fail their checks."""
    publication = Publication(spark, location or new_temp_path(spark, "publication"))
    publication.publish(Models.over(spark, data_dir, run_date).share_steps())
    return publication.row_counts()


def key_findings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top five dividend growers, buy signals and sectors from stored marts."""
    location = new_temp_path(spark, "warehouse")
    BuildRun(spark, data_dir, location, run_date).store(
        mart for mart, _, _ in TOP_LISTS.values()
    )
    return top_lists(Warehouse(spark, location))


def buy_signals_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    start_date: date = BACKFILL_FROM,
) -> DataFrame:
    """Backfill point-in-time buy signals for each quarter start up to the run date."""
    run_dates = quarter_starts(start_date, run_date)
    return backfill_signals(
        spark, data_dir, new_temp_path(spark, "backfill"), run_dates
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Run a full refresh from the company list and responses, and return the new buy signals."""
    refresh = run_full_refresh(
        spark, data_dir, location or new_temp_path(spark, "refresh"), run_date
    )
    return RELATIONS["mart_buy_signals"].present(refresh.warehouse["mart_buy_signals"])
