"""Buy signals triggered by streaming price updates between warehouse builds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date, timestamp_literal
from yieldmill.incremental.updates import RECENCY_COLUMNS, sets_positive_value
from yieldmill.models.histories import newest_snapshots
from yieldmill.sources.company_list import listed_tickers
from yieldmill.storage.tables import partition_by_month
from yieldmill.storage.workspace import materialize
from yieldmill.streaming.job import IncrementalRecomputeJob


def compute_alert_baselines(
    companies: DataFrame, raw_fundamentals: DataFrame, market_summary: DataFrame
) -> DataFrame:
    """Return each listed company's ``dividend_rate`` and its alert threshold, ``average_yield``."""
    return (
        newest_snapshots(raw_fundamentals, "dividend_rate")
        .join(listed_tickers(companies), "ticker")
        .join(market_summary.select("ticker", "average_yield"), "ticker")
        .dropna()
    )


class YieldAlerts(IncrementalRecomputeJob):
    """Emit one alert per company and day, starting at ``since``, when yield exceeds its average.

    The alert reports the first triggering price and is not retracted if that price is withdrawn.
    """

    KEY = ("ticker", "price_date")
    PARTITIONING = partition_by_month("price_date")

    def __init__(
        self, spark: SparkSession, location: str, baselines: DataFrame, since: date
    ):
        super().__init__(spark, location)
        self._baselines = materialize(baselines)
        self._since = since

    def _plan(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                sets_positive_value("close")
                & (F.col("date") >= timestamp_literal(self._since))
            )
            .join(self._baselines, "ticker")
            .select(
                "ticker",
                to_calendar_date("date").alias("price_date"),
                *RECENCY_COLUMNS,
                F.col("close").alias("close_price"),
                F.try_divide("dividend_rate", "close").alias("live_yield"),
                "average_yield",
            )
            .filter(F.col("live_yield") > F.col("average_yield"))
        )

    def _condense(self, facts: DataFrame) -> DataFrame:
        return facts.distinct()

    def _derive(self, facts: DataFrame) -> DataFrame:
        alert_columns = ("update_id", "close_price", "live_yield", "average_yield")
        return (
            facts.groupBy(*self.KEY)
            .agg(
                F.min(F.struct("fetched_at", *alert_columns)).alias("first"),
                F.count_distinct("update_id").alias("trigger_count"),
            )
            .select(
                *self.KEY, *[f"first.{name}" for name in alert_columns], "trigger_count"
            )
        )
