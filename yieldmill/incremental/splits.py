"""Stock split adjustments for stored closes, volumes and payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.incremental.updates import RECENCY_COLUMNS, filter_valid_updates
from yieldmill.models.histories import daily_bars, daily_payments
from yieldmill.operators.cleaning import union_labelled
from yieldmill.storage.tables import KeyedTable, AppendOnlyTable, partition_by_ticker
from yieldmill.storage.workspace import materialize, temporary_steps


class SplitAdjustedValues:
    """Split-adjusted daily closes and payments, stored in one table so they update together.

    Values are always recomputed from the extracted values, which reflect the share basis as of
    ``extracted_on``. No split is therefore applied twice, and withdrawn splits are reversed.
    """

    def __init__(self, spark: SparkSession, location: str, extracted_on: date):
        layout = ["ticker"], partition_by_ticker(spark)
        self._spark = spark
        self._values = KeyedTable(spark, f"{location}/values", *layout)
        self._applied = KeyedTable(spark, f"{location}/applied", *layout)
        self._reports = AppendOnlyTable(
            spark, f"{location}/reports", *layout, lambda df: df.distinct()
        )
        self._extracted_on = extracted_on

    def start_from(self, raw_prices: DataFrame, raw_dividends: DataFrame) -> None:
        """Initialize the values from a full extraction, unless the table already exists."""
        if self._values.exists():
            return
        bars = daily_bars(raw_prices).select("ticker", "date", "close", "volume")
        payments = daily_payments(raw_dividends).drop("payments")
        values_by_kind = {
            "close": bars.toDF("ticker", "value_date", "old_value", "old_volume"),
            "dividend": payments.toDF("ticker", "value_date", "old_value"),
        }
        self._values.replace(
            _restate_values(union_labelled("kind", values_by_kind), F.lit(1.0))
        )

    def merge(self, stock_splits: DataFrame, run_date: date) -> None:
        """Append split reports and restate tickers whose splits differ from those last applied.

        A future-dated split takes effect in the first run on or after its effective date.
        """
        self._reports.append(filter_valid_updates(stock_splits, "ratio"))
        changes = _find_split_ratio_changes(
            self._reports.read(), self._extracted_on, run_date
        )
        applied = self._applied.read() if self._applied.exists() else changes.limit(0)
        joined = changes.join(applied.toDF("ticker", "applied"), "ticker", "left")
        with temporary_steps(self._spark):
            has_changed = F.col("changes") != F.coalesce("applied", F.array())
            pending = materialize(joined.filter(has_changed).drop("applied"))
            later_splits = F.filter(
                "changes", lambda change: change.date > F.col("value_date")
            )
            factor = F.aggregate(
                later_splits, F.lit(1.0), lambda acc, change: acc * change.ratio
            )
            # Until the values are written, mark the tickers with a sentinel that matches no change.
            sentinel = F.array(F.lit(None)).cast(pending.schema["changes"].dataType)
            self._applied.upsert(pending.withColumn("changes", sentinel))
            self._values.upsert(
                _restate_values(
                    self._values.matching(pending).join(pending, "ticker"), factor
                )
            )
            self._applied.upsert(pending)

    def read(self) -> DataFrame:
        return self._values.read().drop("old_volume")


def _find_split_ratio_changes(
    reports: DataFrame, since: date, until: date
) -> DataFrame:
    """Collect each ticker's changes to known split ratios between ``since`` and ``until``."""

    def ratio_as_of(as_of_date: date) -> Column:
        is_known = (F.col("date") <= as_of_date) & (
            to_calendar_date("fetched_at") <= as_of_date
        )
        ratio = F.when(~F.col("withdrawn"), F.col("ratio"))
        return F.coalesce(
            F.max_by(ratio, F.when(is_known, F.struct(*RECENCY_COLUMNS))), F.lit(1.0)
        )

    change = F.when(F.col("ratio") != 1, F.struct("date", "ratio"))
    return (
        reports.groupBy("ticker", "date")
        .agg((ratio_as_of(until) / ratio_as_of(since)).alias("ratio"))
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(change)).alias("changes"))
    )


def _restate_values(values: DataFrame, factor: Column) -> DataFrame:
    with_factor = values.select(
        "ticker",
        "kind",
        "value_date",
        "old_value",
        "old_volume",
        factor.alias("factor"),
    )
    return with_factor.withColumns(
        {
            "new_value": F.try_divide("old_value", "factor"),
            "new_volume": F.col("old_volume") * F.col("factor"),
        }
    )
