"""Incremental price updates that avoid reloading ten years of bars."""

from datetime import date
from functools import partial

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.functions.dates import timestamp_literal
from yieldmill.incremental.updates import (
    RECENCY_COLUMNS,
    last_word,
    filter_valid_updates,
)
from yieldmill.models.histories import daily_bars, daily_closes
from yieldmill.models.staging import PRICE_COLUMNS
from yieldmill.operators.cleaning import conform, select_schema_columns
from yieldmill.operators.series import latest_per_key
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.vendor import PRICE_HISTORY_YEARS
from yieldmill.storage.tables import (
    KeyedTable,
    AppendOnlyTable,
    partition_by_month,
    partition_by_ticker,
)

_DAY_KEY = ("ticker", "date")


class PriceStore:
    """One bar per ticker and day, which updates can insert, replace or withdraw.

    The table is partitioned by month and resolves each day to its latest update. A merge only
    appends to the affected partitions. Withdrawals are kept as tombstones, so an older update
    cannot restore a deleted bar.
    """

    def __init__(self, spark: SparkSession, location: str):
        deduplicate = partial(latest_per_key, keys=_DAY_KEY, order=RECENCY_COLUMNS)
        self._days = AppendOnlyTable(
            spark, f"{location}/bars", _DAY_KEY, partition_by_month("date"), deduplicate
        )

    def start_from(self, raw_prices: DataFrame) -> None:
        """Initialize the bars from a full extraction, unless the table already exists."""
        if not self._days.exists():
            bars = daily_bars(raw_prices, in_months=True).withColumn(
                "withdrawn", F.lit(False)
            )
            as_updates = select_schema_columns(bars, SCHEMAS["price_updates"])
            initial_bars = as_updates.withColumn("date", F.col("date").cast("date"))
            self._days.replace(initial_bars, gathered=True)

    def merge(self, price_updates: DataFrame) -> None:
        """Apply a batch. Superseded updates and updates for expired dates have no effect."""
        updates = filter_valid_updates(
            select_schema_columns(price_updates, SCHEMAS["price_updates"]), "close"
        )
        if self._days.exists() and (cutoff_date := self._days.notes().get("first_day")):
            updates = updates.filter(F.col("date") >= date.fromisoformat(cutoff_date))
        self._days.append(updates)

    def maintain(self, run_date: date) -> list[str]:
        """Compact the changed monthly partitions and expire bars older than ten years.

        Other partitions are neither read nor written. Superseded directories from this run are
        deleted; those from earlier runs are returned for the storage retention policy to handle.
        """
        cutoff_date = run_date - relativedelta(years=PRICE_HISTORY_YEARS)
        if previous_cutoff := self._days.notes().get("first_day"):
            cutoff_date = max(cutoff_date, date.fromisoformat(previous_cutoff))
        cutoff_month = cutoff_date.year * 100 + cutoff_date.month
        is_retained = F.col("date") >= cutoff_date

        partitions = self._days.partitions()
        expired = {month for month in partitions if month < cutoff_month}
        to_compact = {
            month for month, num_parts in partitions.items() if num_parts > 1
        } - expired
        if not self._days.read([cutoff_month]).filter(~is_retained).isEmpty():
            to_compact.add(cutoff_month)
        self._days.fold(
            to_compact,
            keep=is_retained,
            drop=expired,
            first_day=cutoff_date.isoformat(),
        )
        return self._days.release()

    def read(self) -> DataFrame:
        active_bars = self._days.read().filter(~F.col("withdrawn"))
        return conform(active_bars, PRICE_COLUMNS, keep=["update_id"])


class AdjustedCloses:
    """Daily closes with the full history back-adjusted for each new dividend, as the vendor does.

    Closes are always recomputed from the stored ``old_close`` and the full set of new payments, so
    no payment is applied twice and withdrawn payments are reversed.
    """

    def __init__(self, spark: SparkSession, location: str, adjusted_until: date):
        layout = (["ticker"], partition_by_ticker(spark))
        deduplicate = partial(last_word, value="amount")
        self._closes = KeyedTable(spark, f"{location}/closes", *layout)
        self._payments = AppendOnlyTable(
            spark, f"{location}/payments", *layout, deduplicate
        )
        self._adjusted_until = adjusted_until

    def start_from(self, raw_prices: DataFrame) -> None:
        """Initialize the closes from a full extraction, unless the table already exists."""
        if not self._closes.exists():
            closes = daily_closes(raw_prices).withColumnRenamed(
                "close_price", "old_close"
            )
            self._closes.replace(
                _restate_closes(closes.withColumn("factor", F.lit(1.0)))
            )

    def merge(self, dividend_updates: DataFrame) -> None:
        """Restate tickers with updates to payments that the extraction was not adjusted for."""
        new_updates = dividend_updates.filter(
            F.col("date") >= timestamp_literal(self._adjusted_until)
        )
        affected_tickers = self._payments.add(new_updates).select("ticker").distinct()
        closes = self._closes.matching(affected_tickers).drop("factor")
        base_prices = closes.groupBy("ticker").agg(
            F.max_by("old_close", "price_date").alias("base")
        )
        is_applicable = ~F.col("withdrawn") & (F.col("amount") < F.col("base"))
        payment_factor = F.when(
            is_applicable, 1 - F.col("amount") / F.col("base")
        ).otherwise(1.0)
        factors = (
            self._payments.matching(affected_tickers)
            .join(base_prices, "ticker")
            .groupBy("ticker")
            .agg(F.product(payment_factor).alias("factor"))
        )
        self._closes.upsert(_restate_closes(closes.join(factors, "ticker")))

    def read(self) -> DataFrame:
        return self._closes.read()


def _restate_closes(closes: DataFrame) -> DataFrame:
    new_close = (F.col("old_close") * F.col("factor")).alias("new_close")
    return closes.select("ticker", "price_date", "old_close", "factor", new_close)
