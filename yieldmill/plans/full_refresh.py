"""End-to-end pipeline from the company list and vendor responses to validated marts."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from yieldmill.plans.extraction import ExtractionResult, run_extraction
from yieldmill.plans.warehouse import Warehouse, build_warehouse
from yieldmill.quality.freshness import SOURCE_LIMITS, check_freshness
from yieldmill.quality.suite import Verdict, run_checks
from yieldmill.sources.company_list import load_company_list
from yieldmill.sources.tables import read_table


class RefreshResult(NamedTuple):
    """The outputs of a full refresh."""

    extraction: ExtractionResult
    warehouse: Warehouse
    checks: Verdict
    freshness: Verdict


def run_full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    list_lines: DataFrame | None = None,
) -> RefreshResult:
    """Load the company list, extract the raw tables, build the warehouse and run the checks.

    Output is written to ``raw``, ``warehouse`` and ``reports``. ``list_lines`` defaults to the
    input ``company_list_lines`` table. An extraction without prices aborts the run before the
    build. Failed checks are reported but do not remove rows.
    """
    raw_dir = f"{output_dir}/raw"
    reports_dir = f"{output_dir}/reports"
    if list_lines is None:
        list_lines = read_table(spark, input_dir, "company_list_lines")

    companies = load_company_list(list_lines, raw_dir).accepted
    extraction = run_extraction(spark, input_dir, raw_dir, run_date, companies)
    warehouse = build_warehouse(spark, raw_dir, f"{output_dir}/warehouse", run_date)
    checks = run_checks(warehouse.as_built(), reports_dir)

    end_of_day = datetime.combine(run_date + timedelta(days=1), time.min)
    sources = {name: read_table(spark, raw_dir, name) for name in SOURCE_LIMITS}
    freshness = check_freshness(sources, [end_of_day], reports_dir)
    return RefreshResult(extraction, warehouse, checks, freshness)
