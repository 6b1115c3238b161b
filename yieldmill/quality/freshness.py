"""Data freshness checks per source and per company, and gap detection in price histories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.functions.dates import timestamp_literal
from yieldmill.models.histories import dated_closes, last_closes
from yieldmill.models.relations import Relations
from yieldmill.quality.suite import Verdict
from yieldmill.session import run_concurrently
from yieldmill.settings import ERROR_AFTER_DAYS, WARN_AFTER_DAYS
from yieldmill.sources.company_list import listed_tickers

_REPORT_SCHEMA = """array<struct<
    source_name: string, checked_at: timestamp_ntz, max_loaded_at: timestamp_ntz,
    age_seconds: double, status: string, warn_after_days: double, error_after_days: double>>"""


@dataclass(frozen=True)
class FreshnessThreshold:
    """Maximum allowed age of a column's latest timestamp. Both thresholds are inclusive."""

    column: str
    warn_after_days: float = WARN_AFTER_DAYS
    error_after_days: float = ERROR_AFTER_DAYS

    def newest(self, df: DataFrame, check_time: datetime) -> datetime | None:
        """Return the latest timestamp. Older files are scanned only if the source is stale."""
        value = F.col(self.column)
        cutoff = check_time - timedelta(days=self.error_after_days)
        max_timestamp = F.max(value.cast("timestamp_ntz"))
        recent = df.filter(value >= timestamp_literal(cutoff))
        return recent.agg(max_timestamp).first()[0] or df.agg(max_timestamp).first()[0]

    def judge(self, latest: datetime | None, check_time: datetime) -> dict:
        """Return the age, status and thresholds. A missing timestamp has status ``error``."""
        max_days = {"pass": self.warn_after_days, "warn": self.error_after_days}
        matching_statuses = [
            status
            for status in max_days
            if latest and check_time - latest <= timedelta(max_days[status])
        ]
        return {
            "age_seconds": latest and (check_time - latest).total_seconds(),
            "status": next(iter(matching_statuses), "error"),
            "warn_after_days": self.warn_after_days,
            "error_after_days": self.error_after_days,
        }


# Dividends have no freshness threshold because payments are months apart.
SOURCE_LIMITS = {
    "raw_prices": FreshnessThreshold("date"),
    "raw_fundamentals": FreshnessThreshold("extracted_at"),
}


def freshness_status(age_days: Column) -> Column:
    """Map an age to ``pass``, ``warn`` or ``error``. Thresholds are inclusive; null is an error."""
    within_warn = age_days <= WARN_AFTER_DAYS
    within_error = age_days <= ERROR_AFTER_DAYS
    return F.when(within_warn, "pass").when(within_error, "warn").otherwise("error")


def check_freshness(
    sources: Relations,
    check_times: Sequence[datetime],
    output_dir: str,
    thresholds: Mapping[str, FreshnessThreshold] = SOURCE_LIMITS,
) -> Verdict:
    """Judge each source's age at each moment (UTC), and write ``source_freshness.json``."""
    spark = sources[next(iter(thresholds))].sparkSession
    latest_timestamps = run_concurrently(
        spark,
        lambda name: thresholds[name].newest(sources[name], min(check_times)),
        thresholds,
    )
    results = [
        {
            "source_name": name,
            "checked_at": check_time.isoformat(),
            "max_loaded_at": loaded_at and loaded_at.isoformat(),
            **thresholds[name].judge(loaded_at, check_time),
        }
        for name, loaded_at in zip(thresholds, latest_timestamps)
        for check_time in check_times
    ]
    report = spark.range(1, numPartitions=1).select(
        F.inline(constant(results, _REPORT_SCHEMA))
    )
    writer = report.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.mode("overwrite").json(f"{output_dir}/source_freshness.json")
    summary = report.drop("warn_after_days", "error_after_days")
    return Verdict.of(
        summary, "Source freshness", [result["status"] for result in results]
    )


def company_freshness(
    companies: DataFrame, raw_prices: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the age and status of each listed company's latest close on ``as_of_date``."""
    prices = raw_prices.filter(
        F.col("date") < timestamp_literal(as_of_date + timedelta(days=1))
    )
    return (
        listed_tickers(companies)
        .join(last_closes(prices), "ticker", "left")
        .withColumn("age_days", F.datediff(F.lit(as_of_date), "price_as_of"))
        .withColumn("status", freshness_status(F.col("age_days")))
    )


def find_history_gaps(raw_prices: DataFrame) -> DataFrame:
    """Find gaps longer than the warning threshold and count the market days missing in each."""
    closes = dated_closes(raw_prices)
    # Such a gap cannot fit inside one bucket, so only each bucket's min and max dates are shuffled.
    date_bucket = F.floor(F.unix_date("price_date") / (WARN_AFTER_DAYS + 1))
    bucket_bounds = closes.groupBy("ticker", date_bucket).agg(
        F.min("price_date").alias("next_date"), F.max("price_date").alias("span_end")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("next_date")
    gaps = (
        bucket_bounds.withColumn("last_date", F.lag("span_end").over(ticker_window))
        .withColumn("gap_days", F.datediff("next_date", "last_date"))
        .filter(F.col("gap_days") > WARN_AFTER_DAYS)
    )
    # Safe to broadcast: at most one row per calendar day, regardless of the number of companies.
    market_days = closes.select("price_date").distinct()
    day_index = market_days.agg(
        F.sort_array(F.collect_list("price_date")).alias("days")
    ).select(F.posexplode("days"))
    return (
        gaps.join(F.broadcast(day_index.toDF("last_no", "last_date")), "last_date")
        .join(F.broadcast(day_index.toDF("next_no", "next_date")), "next_date")
        .select(
            "ticker",
            "last_date",
            "next_date",
            "gap_days",
            (F.col("next_no") - F.col("last_no") - 1)
            .cast("bigint")
            .alias("missed_market_days"),
            freshness_status(F.col("gap_days")).alias("status"),
        )
    )
