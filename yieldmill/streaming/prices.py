"""Streaming jobs that maintain tables from price updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldmill.incremental.updates import (
    RECENCY_COLUMNS,
    last_word,
    sets_positive_value,
    filter_valid_updates,
)
from yieldmill.models.staging import PRICE_COLUMNS
from yieldmill.operators.cleaning import conform, union_all
from yieldmill.operators.series import latest_per_key
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.storage.tables import AppendOnlyTable, partition_by_month
from yieldmill.storage.workspace import materialize, temporary_steps
from yieldmill.streaming.job import StreamJob, UpsertJob

_DAILY_BAR_KEY = ["ticker", "date"]
_STAGED_COLUMNS = {
    "update_id": ("update_id", "bigint"),
    **PRICE_COLUMNS,
    "fetched_at": ("fetched_at", "timestamp_ntz"),
}


class PriceIngest(StreamJob):
    """Appends every delivered update exactly once, to the staged bars or to the side output.

    Both are partitions of one Parquet sink, whose metadata log commits each batch atomically.
    """

    def read(self) -> DataFrame:
        return (
            self._stored().filter(F.col("outcome") == "staged").select(*_STAGED_COLUMNS)
        )

    def set_aside(self) -> DataFrame:
        """Return withdrawn and invalid updates with their original columns and ``outcome``."""
        return (
            self._stored()
            .filter(F.col("outcome") != "staged")
            .select("delivered.*", "outcome")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._sorted_out(stream.dropDuplicates(["update_id"])).writeStream
        return (
            writer.format("parquet").partitionBy("outcome").option("path", self._path())
        )

    @staticmethod
    def _sorted_out(updates: DataFrame) -> DataFrame:
        """Return the staged columns and ``outcome``, keeping raw rejected rows in ``delivered``."""
        is_staged = sets_positive_value("close")
        outcome = F.when(is_staged, "staged").when(F.col("withdrawn"), "withdrawn")
        classified = updates.withColumns(
            {
                "outcome": outcome.otherwise("invalid"),
                "delivered": F.when(~is_staged, F.struct(*updates.columns)),
                "volume": F.when(is_staged, F.col("volume")),
            }
        )
        return conform(classified, _STAGED_COLUMNS, keep=["delivered", "outcome"])

    def _stored(self) -> DataFrame:
        schema = self._sorted_out(
            self._spark.createDataFrame([], SCHEMAS["price_updates"])
        ).schema
        return self._spark.read.schema(schema).parquet(self._path())

    def _path(self) -> str:
        return f"{self._location}/table"


class LatestPrices(UpsertJob):
    """Maintains each ticker's latest active bar, falling back to the previous one on withdrawal.

    A batch is compared against the month partitions for its own dates. Older partitions are read
    only for tickers whose latest bar was withdrawn.
    """

    KEY = ("ticker",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        deduplicate = partial(last_word, value="close")
        self._days = AppendOnlyTable(
            spark,
            f"{location}/ledger",
            _DAILY_BAR_KEY,
            partition_by_month("date"),
            deduplicate,
        )

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("ticker", "date", "close", "withdrawn", *RECENCY_COLUMNS)

    def _merge(self, batch: DataFrame) -> None:
        updates = self._days.add(batch)
        if not self._table.exists():
            self._table.replace(_get_latest_active_prices(updates))
            return
        existing = self._table.matching(updates).toDF(
            "ticker", "date", "close", "update_id"
        )
        latest_dates = existing.select("ticker", F.col("date").alias("newest_day"))
        candidates = updates.join(latest_dates, "ticker", "left").filter(
            F.col("date") >= F.coalesce("newest_day", "date")
        )
        with temporary_steps(self._spark):
            resolved = materialize(self._days.matching(candidates))
            affected_tickers = resolved.select("ticker").distinct()
            unchanged = existing.join(affected_tickers, "ticker").join(
                resolved, _DAILY_BAR_KEY, "left_anti"
            )
            latest_prices = _get_latest_active_prices(
                union_all([resolved, unchanged]).fillna(False)
            )
            unpriced_tickers = affected_tickers.join(
                latest_prices, "ticker", "left_anti"
            )
            if not unpriced_tickers.isEmpty():
                history = self._days.read().join(
                    unpriced_tickers, "ticker", "left_semi"
                )
                latest_prices = latest_prices.union(_get_latest_active_prices(history))
            self._table.replace_keys(affected_tickers, latest_prices)


class WeeklyBars(UpsertJob):
    """Aggregates active bars by week. A week whose bars are all withdrawn is deleted.

    State per week is bounded to the latest update for each of its seven days.
    """

    KEY = ("ticker", "week_start")
    PARTITIONING = partition_by_month("week_start")

    def _plan(self, stream: DataFrame) -> DataFrame:
        update = F.struct(*RECENCY_COLUMNS, "withdrawn", "close", "volume")
        daily_bars = F.array(
            *[F.max(F.when(F.weekday("date") == day, update)) for day in range(7)]
        )
        weeks = (
            filter_valid_updates(stream, "close")
            .groupBy("ticker", F.trunc("date", "week").alias("week_start"))
            .agg(F.filter(daily_bars, lambda bar: ~bar["withdrawn"]).alias("bars"))
        )
        closes = F.col("bars.close")
        volumes = F.array_compact("bars.volume")
        total_volume = F.aggregate(
            volumes, F.lit(0.0), lambda acc, volume: acc + volume
        )
        return weeks.select(
            *self.KEY,
            F.size(closes).cast("bigint").alias("trading_days"),
            F.try_element_at(closes, F.lit(1)).alias("first_close"),
            F.try_element_at(closes, F.lit(-1)).alias("last_close"),
            F.array_max(closes).alias("high_close"),
            F.array_min(closes).alias("low_close"),
            F.when(F.size(volumes) > 0, total_volume).alias("volume"),
        )

    def _merge(self, batch: DataFrame) -> None:
        self._table.upsert(batch, delete_where=F.col("trading_days") == 0)


def _get_latest_active_prices(daily_bars: DataFrame) -> DataFrame:
    active = daily_bars.filter(~F.col("withdrawn")).select(
        "ticker", "date", "close", "update_id"
    )
    latest = latest_per_key(active, ["ticker"], ["date"])
    return latest.toDF("ticker", "price_as_of", "current_price", "update_id")
