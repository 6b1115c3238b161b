"""Streaming jobs that maintain tables from dividend updates and fundamentals snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.functions.numeric import round_to
from yieldmill.incremental.dividends import YEAR_PARTITION, YEAR_KEY, PaymentStore
from yieldmill.incremental.updates import RECENCY_COLUMNS, sets_positive_value
from yieldmill.operators.cleaning import union_all
from yieldmill.operators.ordered import last_before
from yieldmill.storage.tables import partition_by_month
from yieldmill.streaming.job import IncrementalRecomputeJob, UpsertJob

PRICE_MATCH_HOURS = 24


class RunningAnnualDividends(UpsertJob):
    """Maintains the originally extracted and current dividend totals for each updated year."""

    KEY = YEAR_KEY
    PARTITIONING = YEAR_PARTITION

    def __init__(self, spark: SparkSession, location: str, raw_dividends: DataFrame):
        super().__init__(spark, location)
        self._book = PaymentStore(spark, location)
        self._book.start_from(raw_dividends)

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def _merge(self, batch: DataFrame) -> None:
        annual_totals = self._book.merge(batch)
        rounded_totals = {
            name: round_to(name, 6) for name in ("stored_total", "annual_dividend")
        }
        self._table.upsert(annual_totals.withColumns(rounded_totals))


class RateChanges(IncrementalRecomputeJob):
    """Detects raises and cuts between consecutive snapshots. Late data revises adjacent changes."""

    KEY = ("ticker",)

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("ticker", "extracted_at", "dividend_rate").dropna()

    def _condense(self, records: DataFrame) -> DataFrame:
        return records.distinct()

    def _derive(self, records: DataFrame) -> DataFrame:
        snapshot = F.struct("extracted_at", "dividend_rate")
        old_rate = F.col("before.dividend_rate")
        new_rate = F.col("dividend_rate")
        return (
            last_before(records, self.KEY, ["extracted_at"], snapshot, "before")
            .filter(new_rate != old_rate)
            .select(
                "ticker",
                "extracted_at",
                F.col("before.extracted_at").alias("previous_at"),
                old_rate.alias("old_rate"),
                new_rate.alias("new_rate"),
                F.when(new_rate > old_rate, "raise")
                .otherwise("cut")
                .alias("change_kind"),
            )
        )


class PaymentYields(IncrementalRecomputeJob):
    """Matches each payment to the latest close for its date fetched within 24 hours of it.

    The input stream comes from :meth:`events`. A payment is written immediately and updated when
    its price arrives, so the result does not depend on arrival order across the two streams.
    """

    KEY = ("ticker", "dividend_date")
    PARTITIONING = partition_by_month("dividend_date")

    @staticmethod
    def events(dividend_updates: DataFrame, price_updates: DataFrame) -> DataFrame:
        """Union the two streams into rows with either a positive ``amount`` or ``close``."""
        return union_all(
            updates.filter(sets_positive_value(column)).select(
                "ticker", "date", *RECENCY_COLUMNS, column
            )
            for updates, column in [
                (dividend_updates, "amount"),
                (price_updates, "close"),
            ]
        )

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("dividend_date", to_calendar_date("date")).drop("date")

    def _condense(self, records: DataFrame) -> DataFrame:
        return records.distinct()

    def _derive(self, records: DataFrame) -> DataFrame:
        """Look up each payment's price as of the end of its match window, avoiding a range join."""
        tolerance = F.expr(f"INTERVAL {PRICE_MATCH_HOURS} HOURS")
        is_payment = F.col("amount").isNotNull()
        fetched_at = F.col("fetched_at")
        sort_time = F.when(is_payment, fetched_at + tolerance).otherwise(fetched_at)
        order_by = [sort_time, is_payment, "update_id"]
        price = F.when(~is_payment, F.struct("fetched_at", "close"))
        close = F.when(
            F.col("price.fetched_at") >= fetched_at - tolerance, F.col("price.close")
        )
        return (
            last_before(records, self.KEY, order_by, price, "price")
            .filter(is_payment)
            .select(
                "update_id",
                *self.KEY,
                F.col("amount").alias("dividend_amount"),
                close.alias("close_price"),
                (F.col("amount") / close).alias("payment_yield"),
            )
        )
