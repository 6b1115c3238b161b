"""Jobs that initialize each table from a data directory's extraction and apply its updates.

Tables are stored in ``location``, which defaults to a new shared directory. Rerunning a job with
the same location merges into the existing table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.incremental.companies import CompanyRegistry, FundamentalsVersions
from yieldmill.incremental.dividends import AnnualDividends
from yieldmill.incremental.prices import AdjustedCloses, PriceStore
from yieldmill.incremental.signals import BuySignalStore
from yieldmill.incremental.splits import SplitAdjustedValues
from yieldmill.incremental.updates import split_into_batches
from yieldmill.models.relations import Models
from yieldmill.settings import NEXT_RUN_DATE, RUN_DATE
from yieldmill.sources import vendor
from yieldmill.sources.company_list import parse_company_list
from yieldmill.sources.tables import read_table, read_tables
from yieldmill.storage.workspace import materialize, new_temp_path

NUM_BATCHES = 3


def prices_upsert(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = NUM_BATCHES,
    location: str | None = None,
) -> DataFrame:
    """Merge all new, corrected and withdrawn bars, and return the stored daily bars."""
    return _build_updated_price_store(spark, data_dir, num_batches, location).read()


def price_table_maintenance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Compact and expire the stored bars, replay the updates and return monthly statistics."""
    store = _build_updated_price_store(spark, data_dir, NUM_BATCHES, location)
    month = F.trunc("price_date", "month").alias("month_start")
    before = materialize(
        store.read().groupBy(month).agg(F.count("*").alias("bars_before"))
    )
    store.maintain(run_date)
    store.merge(read_table(spark, data_dir, "price_updates"))
    counts = {
        "kept_bars": F.count("*"),
        "updated_bars": F.count("update_id"),
        "ticker_count": F.count_distinct("ticker"),
    }
    after = (
        store.read()
        .groupBy(month)
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum("close_price").alias("close_sum"),
        )
    )
    expired_count = (F.col("bars_before") - F.col("kept_bars")).alias("expired_bars")
    monthly_stats = before.join(after, "month_start", "left").fillna(0, list(counts))
    return monthly_stats.select(
        "month_start", "bars_before", expired_count, *counts, "close_sum"
    )


def split_readjust(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Restate the stored closes, volumes and payments for splits reported since the extraction."""
    values = SplitAdjustedValues(
        spark, location or new_temp_path(spark, "splits"), RUN_DATE
    )
    values.start_from(*read_tables(spark, data_dir, "raw_prices", "raw_dividends"))
    values.merge(read_table(spark, data_dir, "stock_splits"), run_date)
    return values.read()


def price_history_readjust(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Restate the stored closes for dividends paid since the extraction."""
    closes = AdjustedCloses(
        spark, location or new_temp_path(spark, "closes"), adjusted_until=run_date
    )
    closes.start_from(read_table(spark, data_dir, "raw_prices"))
    closes.merge(read_table(spark, data_dir, "dividend_updates"))
    return closes.read()


def annual_dividends_incremental(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = NUM_BATCHES,
    location: str | None = None,
) -> DataFrame:
    """Merge all payment updates and return the stored annual totals and growth rates."""
    totals = AnnualDividends(
        spark, location or new_temp_path(spark, "annual-dividends")
    )
    totals.start_from(read_table(spark, data_dir, "raw_dividends"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "dividend_updates"), num_batches
    ):
        totals.merge(batch)
    return totals.read()


def company_list_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the next edition of the company list, flagging additions, changes and removals."""
    registry = CompanyRegistry(spark, location or new_temp_path(spark, "companies"))
    registry.start_from(read_table(spark, data_dir, "companies"))
    registry.merge(
        parse_company_list(read_table(spark, data_dir, "company_list_lines")).accepted
    )
    return registry.read()


def fundamentals_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the version history of each company's name, industry, currency and dividend rate."""
    versions = FundamentalsVersions(
        spark, location or new_temp_path(spark, "fundamentals")
    )
    versions.merge(read_table(spark, data_dir, "fundamentals_history"))
    versions.merge(read_table(spark, data_dir, "raw_fundamentals"), precedence=1)
    return versions.read()


def buy_signal_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Refresh buy signals from the landed vendor fundamentals and return the changes by ticker."""
    models = Models.over(spark, data_dir, run_date)
    store = BuySignalStore(
        spark, location or new_temp_path(spark, "signals"), models.companies
    )
    store.start_from(
        read_table(spark, data_dir, "raw_fundamentals"), models.market_summary
    )
    feeds = vendor.resolve_company_feeds(
        models.companies, read_table(spark, data_dir, "vendor_responses")
    )
    return store.refresh(vendor.flatten_snapshots(feeds))


def _build_updated_price_store(
    spark: SparkSession, data_dir: str, num_batches: int, location: str | None
) -> PriceStore:
    store = PriceStore(spark, location or new_temp_path(spark, "prices"))
    store.start_from(read_table(spark, data_dir, "raw_prices"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "price_updates"), num_batches
    ):
        store.merge(batch)
    return store
