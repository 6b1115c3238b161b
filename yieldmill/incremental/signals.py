"""Incremental refresh of buy signals from new fundamentals, without rescanning the price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.models.marts import buy_signals
from yieldmill.models.staging import stage_fundamentals
from yieldmill.operators.cleaning import union_labelled
from yieldmill.storage.tables import KeyedTable, Table, partition_by_ticker
from yieldmill.storage.workspace import materialize


class BuySignalStore:
    """The stored buy-signal mart, its inputs and the changes from its latest refresh."""

    def __init__(self, spark: SparkSession, location: str, companies: DataFrame):
        layout = ["ticker"], partition_by_ticker(spark)
        self._companies = companies
        self._summary = Table(spark, f"{location}/market_summary")
        self.fundamentals = KeyedTable(spark, f"{location}/fundamentals", *layout)
        self.signals = KeyedTable(spark, f"{location}/signals", *layout)
        self.changes = Table(spark, f"{location}/changes")

    def start_from(
        self, raw_fundamentals: DataFrame, market_summary: DataFrame
    ) -> None:
        """Initialize the store with a full build, unless the signals table already exists."""
        if not self.signals.exists():
            self._summary.replace(market_summary)
            self.fundamentals.replace(raw_fundamentals)
            self.signals.replace(self._signals_of(self.fundamentals.read()))

    def refresh(self, snapshots: DataFrame) -> DataFrame:
        """Recompute the snapshots' signals and return which tickers entered, left or stayed.

        The mart is written last, so retrying an interrupted refresh reports the same changes.
        """
        snapshots = materialize(snapshots)
        before = self.signals.read()
        recomputed = self._signals_of(snapshots)
        after = before.join(snapshots, "ticker", "left_anti").unionByName(recomputed)
        self.fundamentals.upsert(snapshots)
        changes = self.changes.replace(_diff_signals(before, after))
        self.signals.replace_keys(snapshots, recomputed)
        return changes

    def _signals_of(self, snapshots: DataFrame) -> DataFrame:
        return buy_signals(
            stage_fundamentals(snapshots, self._companies), self._summary.read()
        )


def _diff_signals(before: DataFrame, after: DataFrame) -> DataFrame:
    is_old = F.col("side") == "old"
    premium = F.col("yield_premium_pct")
    change_kind = (
        F.when(F.bool_and(is_old), "left")
        .when(F.bool_or(is_old), "stayed")
        .otherwise("entered")
    )
    return (
        union_labelled("side", {"old": before, "new": after})
        .groupBy("ticker")
        .agg(
            change_kind.alias("change_kind"),
            F.max(F.when(is_old, premium)).alias("old_premium_pct"),
            F.max(F.when(~is_old, premium)).alias("new_premium_pct"),
        )
    )
