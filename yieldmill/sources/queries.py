"""Ingestion jobs that run on the tables in a data folder.

Output is written to ``location``, which defaults to a new path in the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.settings import NEXT_RUN_DATE
from yieldmill.sources import vendor
from yieldmill.sources.company_list import load_company_list
from yieldmill.sources.tables import read_table, read_tables
from yieldmill.storage.workspace import new_temp_path, write_output


def seed_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the company list from its CSV lines, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "company_list_lines")
    return load_company_list(
        lines, location or new_temp_path(spark, "company-list")
    ).accepted


def extract_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Parse the vendor's price histories into ten years of raw daily bars."""
    bars = vendor.unpack_prices(_load_feeds(spark, data_dir), run_date)
    output_dir = location or new_temp_path(spark, "extraction")
    return write_output(bars, output_dir, "raw_prices", period=F.year("date"))


def extract_dividends(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the vendor's dividend histories into raw payments."""
    payments = vendor.unpack_dividends(_load_feeds(spark, data_dir))
    return write_output(
        payments, location or new_temp_path(spark, "extraction"), "raw_dividends"
    )


def extract_fundamentals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flatten the vendor's company profiles into raw snapshots."""
    snapshots = vendor.flatten_snapshots(_load_feeds(spark, data_dir))
    return write_output(
        snapshots, location or new_temp_path(spark, "extraction"), "raw_fundamentals"
    )


def _load_feeds(spark: SparkSession, data_dir: str) -> vendor.Feeds:
    return vendor.resolve_company_feeds(
        *read_tables(spark, data_dir, "companies", "vendor_responses")
    )
