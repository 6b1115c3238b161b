"""Extraction job that loads landed vendor responses into the three raw tables."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.operators.cleaning import union_all
from yieldmill.sources import vendor
from yieldmill.sources.company_list import parse_company_list
from yieldmill.sources.tables import read_table
from yieldmill.storage.editions import publish_tables_atomically
from yieldmill.storage.workspace import write_output

log = logging.getLogger(__name__)

DRY_RUN_COMPANIES = 3

# Maps each output table to its row count column in the report.
_ROW_COUNT_COLUMNS = {
    "raw_prices": "price_rows",
    "raw_dividends": "dividend_rows",
    "raw_fundamentals": "fundamental_rows",
}


class ExtractionResult(NamedTuple):
    """A report with one row per listed ticker, and the row count of each output table."""

    report: DataFrame
    row_counts: dict[str, int]

    @property
    def failed(self) -> DataFrame:
        """The excluded tickers, each with its first failed feed."""
        return self.report.filter(F.col("status") == "failed").select(
            "ticker", "failed_feed"
        )


class NoPricesExtracted(RuntimeError):
    """No prices were extracted, so the stored tables are unchanged. See ``report`` for details."""

    def __init__(self, report: DataFrame):
        super().__init__("The extraction holds no price row; nothing was stored")
        self.report = report


def read_listed_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid records of the input company list, with their ``line_no``."""
    return parse_company_list(
        read_table(spark, input_dir, "company_list_lines")
    ).accepted


def select_dry_run_companies(companies: DataFrame) -> DataFrame:
    """Return the first ``DRY_RUN_COMPANIES`` companies with a non-null ticker, by ``line_no``."""
    return companies.dropna(subset="ticker").orderBy("line_no").limit(DRY_RUN_COMPANIES)


def run_extraction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    companies: DataFrame | None = None,
    dry_run: bool = False,
) -> ExtractionResult:
    """Replace the three raw tables and ``extraction_report`` in ``output_dir``.

    A company is kept only if all three of its feeds loaded. The tables are published atomically,
    so they always reflect the same set of companies. A failed run replaces none of them.

    A dry run processes only the first few ``companies`` by ``line_no``. ``companies`` defaults to
    the input company list file for a dry run, and to the input ``companies`` table otherwise.
    """
    responses = read_table(spark, input_dir, "vendor_responses")
    if dry_run:
        all_companies = (
            read_listed_companies(spark, input_dir) if companies is None else companies
        )
        companies = select_dry_run_companies(all_companies)
        responses = responses.join(F.broadcast(companies), "ticker", "left_semi")
    elif companies is None:
        companies = read_table(spark, input_dir, "companies")

    feeds = vendor.resolve_company_feeds(companies, responses)
    tables = {
        "raw_prices": vendor.unpack_prices(feeds, run_date),
        "raw_dividends": vendor.unpack_dividends(feeds),
        "raw_fundamentals": vendor.flatten_snapshots(feeds),
    }

    def require_prices(written: Mapping[str, DataFrame]) -> None:
        if written["raw_prices"].isEmpty():
            raise NoPricesExtracted(_build_report(feeds, tables))

    written = publish_tables_atomically(
        tables, output_dir, {"raw_prices": F.year("date")}, require_prices
    )

    report = write_output(
        _build_report(feeds, written), output_dir, "extraction_report"
    )
    *totals, failed_count = report.agg(
        *map(F.sum, _ROW_COUNT_COLUMNS.values()), F.count("failed_feed")
    ).first()
    row_counts = dict(zip(_ROW_COUNT_COLUMNS, totals))
    log.info(
        "Extracted %s; extraction_report lists %d failed tickers",
        row_counts,
        failed_count,
    )
    return ExtractionResult(report, row_counts)


def _build_report(feeds: vendor.Feeds, tables: dict[str, DataFrame]) -> DataFrame:
    indicators = [
        tables[name].select("ticker", F.lit(1).alias(_ROW_COUNT_COLUMNS[name]))
        for name in tables
    ]
    grouped = union_all(indicators).groupBy("ticker")
    counts = grouped.agg(
        *[F.count(name).alias(name) for name in _ROW_COUNT_COLUMNS.values()]
    )
    status = F.when(F.col("failed_feed").isNull(), "loaded").otherwise("failed")
    outcomes = feeds.outcomes.select("ticker", status.alias("status"), "failed_feed")
    return outcomes.join(counts, "ticker", "left").fillna(0)
