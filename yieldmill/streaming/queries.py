"""Entry points that run each streaming job over all available files in a data directory.

Tables and checkpoints are stored in ``location``, which defaults to a new shared directory.
Rerunning a job with the same location resumes from its checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.models.relations import Models
from yieldmill.settings import RUN_DATE
from yieldmill.sources.tables import read_table, stream_table
from yieldmill.storage.workspace import new_temp_path
from yieldmill.streaming.alerts import YieldAlerts, compute_alert_baselines
from yieldmill.streaming.dividends import (
    PaymentYields,
    RateChanges,
    RunningAnnualDividends,
)
from yieldmill.streaming.monitors import (
    ExtractReadinessMonitor,
    FeedGapMonitor,
    QualityMonitor,
)
from yieldmill.streaming.prices import LatestPrices, PriceIngest, WeeklyBars


def stream_price_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage each bar exactly once, routing withdrawn and invalid ones to the side output."""
    job = PriceIngest(spark, location or new_temp_path(spark, "price-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_latest_price(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Keep each company's current price up to date."""
    job = LatestPrices(spark, location or new_temp_path(spark, "latest-prices"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_weekly_bars(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain weekly price summaries as bars are finalised, corrected and withdrawn."""
    job = WeeklyBars(spark, location or new_temp_path(spark, "weekly-bars"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Monitor the data quality of incoming bars over sliding 24-hour windows."""
    job = QualityMonitor(spark, location or new_temp_path(spark, "quality-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_feed_silences(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report every gap of more than seven days in a ticker's price updates."""
    job = FeedGapMonitor(spark, location or new_temp_path(spark, "feed-silences"))
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))


def stream_extract_gate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track vendor responses and mark a company as ready once its three feeds have loaded."""
    companies = read_table(spark, data_dir, "companies")
    job = ExtractReadinessMonitor(
        spark, location or new_temp_path(spark, "extract-gate"), companies
    )
    return job.catch_up(stream_table(spark, data_dir, "vendor_responses"))


def stream_annual_dividends(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running totals for the years affected by incoming payments and corrections."""
    raw_dividends = read_table(spark, data_dir, "raw_dividends")
    job = RunningAnnualDividends(
        spark, location or new_temp_path(spark, "dividends"), raw_dividends
    )
    return job.catch_up(stream_table(spark, data_dir, "dividend_updates"))


def stream_rate_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Detect dividend raises and cuts from successive snapshots as they arrive."""
    job = RateChanges(spark, location or new_temp_path(spark, "rate-changes"))
    return job.catch_up(stream_table(spark, data_dir, "fundamentals_history"))


def stream_payment_yields(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Match each incoming dividend to the streamed closing price for its date."""
    events = PaymentYields.events(
        stream_table(spark, data_dir, "dividend_updates"),
        stream_table(spark, data_dir, "price_updates"),
    )
    return PaymentYields(
        spark, location or new_temp_path(spark, "payment-yields")
    ).catch_up(events)


def stream_buy_signals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Alert once per company and day when a price update moves its yield above its mean."""
    models = Models.over(spark, data_dir, run_date)
    raw_fundamentals = read_table(spark, data_dir, "raw_fundamentals")
    baselines = compute_alert_baselines(
        models.companies, raw_fundamentals, models.market_summary
    )
    job = YieldAlerts(
        spark, location or new_temp_path(spark, "alerts"), baselines, since=run_date
    )
    return job.catch_up(stream_table(spark, data_dir, "price_updates"))
