"""Incremental updates to annual dividends as payments are added, corrected or withdrawn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.incremental.updates import last_word
from yieldmill.models.histories import daily_payments
from yieldmill.models.intermediate import with_yearly_growth
from yieldmill.storage.tables import KeyedTable, AppendOnlyTable, partition_by_ticker
from yieldmill.storage.workspace import materialize, temporary_steps

YEAR_KEY = ("ticker", "dividend_year")
YEAR_PARTITION = "dividend_year"


class PaymentStore:
    """Payments from a full extraction and their per-day updates, both partitioned by year."""

    def __init__(self, spark: SparkSession, location: str):
        self._extracted = KeyedTable(
            spark, f"{location}/extracted", YEAR_KEY, YEAR_PARTITION
        )
        self._updates = AppendOnlyTable(
            spark, f"{location}/updates", YEAR_KEY, YEAR_PARTITION, _get_latest_updates
        )

    def start_from(self, raw_dividends: DataFrame) -> DataFrame:
        """Initialize the store unless it already exists, and return the extracted daily payments."""
        if not self._extracted.exists():
            payments = daily_payments(raw_dividends).toDF(
                "ticker", "date", "stored", "stored_count"
            )
            self._extracted.replace(_with_year(payments))
        return self._extracted.read()

    def merge(self, dividend_updates: DataFrame) -> DataFrame:
        """Append a batch and return the affected years' totals before and after all updates."""
        affected_keys = self._updates.add(dividend_updates).select(*YEAR_KEY).distinct()
        extracted = self._extracted.matching(affected_keys)
        updates = self._updates.matching(affected_keys)
        payments = extracted.join(updates, [*YEAR_KEY, "date"], "full")
        has_no_update = F.col("update_id").isNull()
        is_restated = ~F.col("withdrawn")
        amount = F.when(has_no_update, F.col("stored")).when(
            is_restated, F.col("amount")
        )
        count = F.when(has_no_update, F.col("stored_count")).when(is_restated, 1)
        return (
            payments.groupBy(*YEAR_KEY)
            .agg(
                F.count("update_id").alias("updated_days"),
                F.sum("stored").alias("stored_total"),
                F.sum(amount).alias("annual_dividend"),
                F.sum(count).alias("payment_count"),
            )
            .fillna(0)
        )


class AnnualDividends:
    """Stored annual totals and growth rates. A merge rewrites only the affected tickers."""

    def __init__(self, spark: SparkSession, location: str):
        self._book = PaymentStore(spark, location)
        self._totals = KeyedTable(
            spark, f"{location}/totals", ["ticker"], partition_by_ticker(spark)
        )

    def start_from(self, raw_dividends: DataFrame) -> None:
        """Initialize the totals from a full extraction, unless the table already exists."""
        if not self._totals.exists():
            by_year = self._book.start_from(raw_dividends).groupBy(*YEAR_KEY)
            totals = by_year.agg(
                F.sum("stored").alias("annual_dividend"),
                F.sum("stored_count").alias("payment_count"),
            )
            self._totals.replace(with_yearly_growth(totals))

    def merge(self, dividend_updates: DataFrame) -> None:
        """Apply a batch, delete years with no remaining payments and recompute growth rates."""
        with temporary_steps(dividend_updates.sparkSession):
            restated = self._book.merge(dividend_updates).drop(
                "updated_days", "stored_total"
            )
            restated = materialize(restated)
            affected_tickers = restated.select("ticker").distinct()
            stored = self._totals.matching(affected_tickers).select(*restated.columns)
            totals = stored.join(restated, list(YEAR_KEY), "left_anti").unionByName(
                restated
            )
            years_with_payments = totals.filter(F.col("payment_count") > 0)
            self._totals.replace_keys(
                affected_tickers, with_yearly_growth(years_with_payments)
            )

    def read(self) -> DataFrame:
        return self._totals.read()


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return _with_year(last_word(updates, "amount"))


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("dividend_year", F.year("date").cast("bigint"))
