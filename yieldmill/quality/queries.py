"""Data quality checks and audits for the tables in a data directory.

Reports are written to ``location``, which defaults to a new shared temporary directory.
"""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yieldmill.models.histories import daily_closes
from yieldmill.models.relations import Models
from yieldmill.operators.cleaning import union_labelled
from yieldmill.plans.warehouse import Warehouse
from yieldmill.quality import bars, freshness, profiles, reconciliation, rules, suite
from yieldmill.quality.checks import find_failing_values
from yieldmill.quality.dictionary import data_dictionary
from yieldmill.settings import NEXT_RUN_DATE, RUN_DATE
from yieldmill.sources import vendor
from yieldmill.sources.tables import read_table, read_tables
from yieldmill.storage.workspace import new_temp_path

# A day, a week and a month after the run date.
FRESHNESS_CHECK_TIMES = (
    datetime(2026, 5, 10),
    datetime(2026, 5, 16),
    datetime(2026, 6, 8),
)

RULE_FILE = Path(__file__).with_name("rules.toml")
RULES_CHECK_TIME = datetime(2026, 6, 15)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Report pass, warn or error per built-in check, using a warehouse's stored marts if given."""
    if warehouse:
        relations = Warehouse(spark, warehouse).as_built()
    else:
        relations = Models.over(spark, data_dir).share_steps()
    return suite.run_checks(
        relations, location or new_temp_path(spark, "reports")
    ).report


def declared_rules_run(
    spark: SparkSession,
    data_dir: str,
    rule_file: str | Path = RULE_FILE,
    check_time: datetime = RULES_CHECK_TIME,
    location: str | None = None,
) -> DataFrame:
    """Run a rule file's data quality and freshness checks on any source or warehouse relation."""
    parsed_rules = rules.parse_rules(Path(rule_file).read_text(encoding="utf-8"))
    output_dir = location or new_temp_path(spark, "reports")
    result = rules.run_rules(
        parsed_rules, Models.over(spark, data_dir), check_time, output_dir
    )
    return result.report.drop("severity", "warn_after_days", "error_after_days")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null in a required column."""
    return suite.find_null_rows(Models.over(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in relations that have a uniqueness check."""
    return suite.find_duplicate_keys(Models.over(spark, data_dir).share_steps())


def check_accepted_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sector names that are not in the accepted values."""
    return find_failing_values(
        Models.over(spark, data_dir).stg_fundamentals, suite.KNOWN_SECTOR
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative dividends and yields as errors, and implausible payout ratios as warnings."""
    return suite.find_out_of_range_values(Models.over(spark, data_dir))


def warehouse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary with each warehouse column's type, checks and value count."""
    return data_dictionary(Models.over(spark, data_dir).share_steps())


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
    location: str | None = None,
) -> DataFrame:
    """Check the freshness of the price and fundamentals sources at the given times."""
    sources = {
        name: read_table(spark, data_dir, name) for name in freshness.SOURCE_LIMITS
    }
    output_dir = location or new_temp_path(spark, "reports")
    return freshness.check_freshness(sources, check_times, output_dir).report


def ticker_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the age of each listed company's latest price."""
    tables = read_tables(spark, data_dir, "companies", "raw_prices")
    return freshness.company_freshness(*tables, run_date)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the price histories that exceed the freshness warning threshold."""
    return freshness.find_history_gaps(read_table(spark, data_dir, "raw_prices"))


def price_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split the raw bars into accepted and quarantined ones, and return the latter."""
    raw_prices = read_table(spark, data_dir, "raw_prices")
    return bars.quarantine_bars(
        raw_prices, location or new_temp_path(spark, "quarantine")
    ).quarantined


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes above or below both adjacent closes by more than a factor of ten."""
    closes = daily_closes(read_table(spark, data_dir, "raw_prices"))
    return bars.flag_spikes(closes).dropna(subset="direction")


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticker is missing from the company list or any of the three feeds."""
    feeds = {
        "price_rows": read_table(spark, data_dir, "raw_prices"),
        "dividend_rows": read_table(spark, data_dir, "raw_dividends"),
        "fundamental_rows": read_table(spark, data_dir, "raw_fundamentals"),
    }
    return profiles.ticker_coverage(read_table(spark, data_dir, "companies"), feeds)


def repeated_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (ticker, date) keys in prices and dividends, and whether the rows match."""
    duplicates = {
        name: profiles.find_duplicate_days(
            read_table(spark, data_dir, name), value_column
        )
        for name, value_column in {
            "raw_prices": "close",
            "raw_dividends": "amount",
        }.items()
    }
    return union_labelled("source_name", duplicates)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure: null, zero, negative and distinct counts, min, max and mean."""
    source_profiles = {
        name: profiles.profile_measures(read_table(spark, data_dir, name))
        for name in ("raw_prices", "raw_dividends", "raw_fundamentals")
    }
    return union_labelled("source_name", source_profiles)


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tickers and ticker-days per month and year to detect partial or duplicate loads."""
    return profiles.price_coverage(read_table(spark, data_dir, "raw_prices"))


def vendor_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in vendor responses to detect schema drift early."""
    return profiles.profile_vendor_fields(
        read_table(spark, data_dir, "vendor_responses")
    )


def extract_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Reconcile landed prices against stored prices, counting restated, added and missing days."""
    feeds = vendor.resolve_company_feeds(
        *read_tables(spark, data_dir, "companies", "vendor_responses")
    )
    stored_prices = read_table(spark, data_dir, "raw_prices")
    return reconciliation.compare_extractions(
        stored_prices, vendor.unpack_prices(feeds, run_date)
    )


def vendor_metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor's yield and 52-week high against the price and dividend histories."""
    tables = read_tables(
        spark, data_dir, "raw_fundamentals", "raw_prices", "raw_dividends"
    )
    return reconciliation.compare_vendor_metrics(*tables)


def company_list_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest case and whitespace corrections for tickers and sectors in the company list."""
    tables = read_tables(spark, data_dir, "companies", "raw_fundamentals")
    return reconciliation.suggest_list_corrections(*tables)
