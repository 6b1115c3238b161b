"""Query entry points that build each warehouse relation from the raw tables in a data directory.

Mart queries overwrite their table in ``location``, which defaults to a new shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.models.marts import members_by_sector
from yieldmill.models.relations import RELATIONS, Models
from yieldmill.settings import RUN_DATE
from yieldmill.storage.workspace import new_temp_path, write_output


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price bars with a positive close, cast to the staging schema."""
    return Models.over(spark, data_dir).stg_prices


def stg_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dividend payments with a positive amount, cast to the staging schema."""
    return Models.over(spark, data_dir).stg_dividends


def stg_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor snapshots inner-joined to the company list for sector and years of growth."""
    return Models.over(spark, data_dir).stg_fundamentals


def int_annual_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual dividends per company, with growth over the previous paying year."""
    return Models.over(spark, data_dir).int_annual_dividends


def int_dividend_cagr(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return five- and ten-year dividend CAGR through the last full year before the run date."""
    return Models.over(spark, data_dir, run_date).int_dividend_cagr


def int_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's annual yield on its year-end price, with a five-year rolling mean."""
    return Models.over(spark, data_dir).int_yield_history


def year_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last close and its date per company and year, as used to compute yields."""
    return Models.over(spark, data_dir).year_end_prices.dropna(subset="dividend_year")


def market_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return latest price, mean yield and dividend growth per ticker, on the list or not."""
    return Models.over(spark, data_dir, run_date).market_summary


def mart_company_overview(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the mart of latest price, valuation, yield and dividend growth per company."""
    return _write_mart(
        Models.over(spark, data_dir, run_date), "mart_company_overview", location
    )


def mart_dividend_growth(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the mart of compound and recent dividend growth, highest five-year CAGR first."""
    return _write_mart(
        Models.over(spark, data_dir, run_date), "mart_dividend_growth", location
    )


def mart_valuation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the mart comparing each company's valuation multiples with its sector medians."""
    models = Models.over(spark, data_dir).share_steps(["stg_fundamentals"])
    return _write_mart(models, "mart_valuation", location)


def mart_sectors(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the mart of size, valuation, yield, dividend growth and members per sector."""
    steps = ["stg_fundamentals", "int_dividend_cagr"]
    models = Models.over(spark, data_dir, run_date).share_steps(steps)
    return _write_mart(models, "mart_sectors", location)


def sector_members(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each sector's tickers as numbered rows, which scales to sectors of any size."""
    members = members_by_sector(Models.over(spark, data_dir).stg_fundamentals)
    return write_output(
        members, location or new_temp_path(spark, "marts"), "sector_members"
    )


def mart_buy_signals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Build the mart of companies yielding above their five-year mean, highest premium first."""
    return _write_mart(
        Models.over(spark, data_dir, run_date), "mart_buy_signals", location
    )


def _write_mart(models: Models, name: str, location: str | None) -> DataFrame:
    output_dir = location or new_temp_path(models[name].sparkSession, "marts")
    return RELATIONS[name].present(write_output(models[name], output_dir, name))
