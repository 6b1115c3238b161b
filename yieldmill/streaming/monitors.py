"""Streaming monitors for data quality, feed gaps and per-company extract readiness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import SECONDS_PER_DAY, to_calendar_date, seconds_between
from yieldmill.operators.cleaning import union_all
from yieldmill.settings import WARN_AFTER_DAYS
from yieldmill.sources.company_list import listed_tickers
from yieldmill.sources.vendor import FEEDS, is_valid_response
from yieldmill.storage.tables import partition_by_month
from yieldmill.storage.workspace import materialize, temporary_steps
from yieldmill.streaming.job import UpsertJob

_GAP_THRESHOLD_SECONDS = WARN_AFTER_DAYS * SECONDS_PER_DAY


class QualityMonitor(UpsertJob):
    """Counts duplicate, withdrawn and invalid price updates over sliding 24-hour windows."""

    KEY = ("window_start",)
    PARTITIONING = partition_by_month("window_start")

    def _plan(self, stream: DataFrame) -> DataFrame:
        null_flags = F.array(
            *[F.isnull(name) for name in ("date", "open", "high", "low", "volume")]
        )
        kind = (
            F.when(F.col("withdrawn"), "withdrawals")
            .when(F.coalesce("close", F.lit(0.0)) <= 0, "bad_closes")
            .when(F.array_contains(null_flags, True), "null_failures")
            .otherwise("sound")
        )
        deliveries = stream.select("fetched_at")
        updates = stream.select("update_id", "fetched_at", kind.alias("kind"))
        window = F.window("fetched_at", "24 hours", "6 hours")
        counts = (
            union_all([deliveries, updates.dropDuplicates(["update_id"])])
            .groupBy(window["start"].alias("window_start"))
            .agg(
                F.count_if(F.isnull("kind")).alias("delivered_rows"),
                F.count("kind").alias("updates"),
                *[
                    F.count_if(F.col("kind") == name).alias(name)
                    for name in ("withdrawals", "bad_closes", "null_failures")
                ],
            )
        )
        status = F.when(F.col("null_failures") > 0, "error").otherwise("pass")
        return counts.withColumn("status", status)


class FeedGapMonitor(UpsertJob):
    """Reports gaps in a ticker's deliveries that exceed the freshness threshold.

    The table has one row per session of deliveries, with the gap that follows it. Later batches
    need only these boundaries, so individual deliveries are not retained. An open gap is measured
    up to the latest delivery across all tickers.
    """

    KEY = ("ticker",)

    def read(self) -> DataFrame:
        sessions = self._table.read()
        gap_end = F.coalesce(
            "resumed_at", sessions.select(F.max("silent_from")).scalar()
        )
        gaps = sessions.withColumn(
            "silent_seconds", seconds_between("silent_from", gap_end)
        )
        return gaps.filter(F.col("silent_seconds") > _GAP_THRESHOLD_SECONDS).drop(
            "heard_from"
        )

    def _plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("ticker", "fetched_at")

    def _merge(self, batch: DataFrame) -> None:
        # A reportable gap is longer than a day, so only each day's first and last delivery matter.
        daily_intervals = batch.groupBy(
            "ticker", to_calendar_date("fetched_at").alias("day")
        ).agg(
            F.min("fetched_at").alias("heard_from"),
            F.max("fetched_at").alias("silent_from"),
        )
        with temporary_steps(self._spark):
            intervals = materialize(daily_intervals.drop("day"))
            if self._table.exists():
                intervals = intervals.unionByName(
                    self._table.matching(intervals).drop("resumed_at")
                )
            self._table.upsert(self._joined_up(intervals))

    @staticmethod
    def _joined_up(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("ticker").orderBy("heard_from", "silent_from")
        previous_end = F.max("silent_from").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            seconds_between(previous_end, "heard_from") > _GAP_THRESHOLD_SECONDS
        )
        return (
            intervals.withColumn("resumes", is_new_session)
            .withColumn("stretch", F.count_if("resumes").over(window))
            .groupBy("ticker", "stretch")
            .agg(
                F.min("heard_from").alias("heard_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .drop("stretch")
            .withColumn("resumed_at", F.lead("heard_from").over(window))
        )


class ExtractReadinessMonitor(UpsertJob):
    """Tracks each listed company's response counts and when all of its feeds had loaded."""

    KEY = ("ticker",)

    def __init__(self, spark: SparkSession, location: str, companies: DataFrame):
        super().__init__(spark, location)
        self._listed = listed_tickers(companies)

    def _plan(self, stream: DataFrame) -> DataFrame:
        feed, is_valid = F.col("feed"), F.col("good")
        # Validate response bodies on read to keep them out of shuffles and the state store.
        responses = stream.filter(feed.isin(*FEEDS)).select(
            "response_id",
            "ticker",
            feed,
            "fetched_at",
            is_valid_response(feed, F.col("failure"), F.col("body")).alias("good"),
        )
        loaded_at = F.array_compact(
            F.array(
                *[
                    F.min(F.when(is_valid & (feed == name), F.col("fetched_at")))
                    for name in FEEDS
                ]
            )
        )
        readiness = (
            responses.dropDuplicates(["response_id"])
            .groupBy("ticker")
            .agg(
                F.count("*").alias("responses"),
                F.count_if(~is_valid).alias("bad_responses"),
                F.size(loaded_at).alias("good_feeds"),
                F.when(F.size(loaded_at) == len(FEEDS), F.array_max(loaded_at)).alias(
                    "ready_at"
                ),
            )
        )
        # Join after aggregating, so even a high-volume ticker contributes only one row.
        return readiness.join(self._listed, "ticker")
