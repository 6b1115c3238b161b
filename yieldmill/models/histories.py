"""Raw tables cleaned and aggregated to defined grains, for jobs that need more than annual data.

Each aggregation starts with a partial aggregate on a key finer than the ticker. This reduces
duplicates from repeated fetches before the shuffle and bounds each ticker's row count by the number
of calendar periods, so windows partitioned by ticker are safe. Only bars range-partitioned by month
are deduplicated after their shuffle, which distributes a skewed ticker by day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.functions.numeric import round_to
from yieldmill.models.staging import stage_dividends, stage_prices
from yieldmill.operators.cleaning import filter_positive
from yieldmill.operators.series import latest_per_key, period_end_value, period_totals
from yieldmill.operators.sizing import task_count

# Treat a monthly price move of more than tenfold as a data error.
PLAUSIBLE_PRICE_RATIOS = (0.1, 10.0)


def dated_closes(raw_prices: DataFrame) -> DataFrame:
    """Return positive closing prices with a non-null date, including duplicates."""
    staged = stage_prices(raw_prices.filter(F.col("date").isNotNull()))
    return staged.select("ticker", "price_date", "close_price")


def daily_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the highest close per ticker and day."""
    by_day = dated_closes(raw_prices).groupBy("ticker", "price_date")
    return by_day.agg(F.max("close_price").alias("close_price"))


def last_closes(raw_prices: DataFrame) -> DataFrame:
    """Return each ticker's latest daily close as ``price_as_of`` and ``current_price``."""
    latest = latest_per_key(
        dated_closes(raw_prices), ["ticker"], ["price_date", "close_price"]
    )
    return latest.toDF("ticker", "price_as_of", "current_price")


def daily_bars(raw_prices: DataFrame, in_months: bool = False) -> DataFrame:
    """Deduplicate to one full raw bar per ticker and day, with ``date`` truncated to the day.

    With ``in_months``, the deduplication shuffle also range-partitions the bars by month. The
    ranges split a skewed month by ticker, and a skewed ticker by day.
    """
    valid_prices = filter_positive(raw_prices, "close").filter(
        F.col("date").isNotNull()
    )
    bars = valid_prices.withColumn("date", to_calendar_date("date"))
    keys = ["ticker", "date"]
    if in_months:
        bars = bars.withColumn("_month", F.trunc("date", "month"))
        keys = ["_month", *keys]
        bars = bars.repartitionByRange(task_count(bars), *keys)
    return latest_per_key(bars, keys, ["close", "volume", "high", "low", "open"]).drop(
        "_month"
    )


def month_end_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the last daily close per ticker and month."""
    month = F.trunc("price_date", "month").alias("month_start")
    closes = dated_closes(raw_prices)
    return period_end_value(closes, ["ticker"], month, "price_date", "close_price")


def monthly_returns(raw_prices: DataFrame) -> DataFrame:
    """Compute returns between consecutive calendar month ends, excluding implausible values."""
    window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    ratio = F.when(
        is_consecutive, F.col("close_price") / F.lag("close_price").over(window)
    )
    return (
        month_end_closes(raw_prices)
        .withColumn("ratio", ratio)
        .filter(F.col("ratio").between(*PLAUSIBLE_PRICE_RATIOS))
        .select("ticker", "month_start", (F.col("ratio") - 1).alias("monthly_return"))
    )


def dated_payments(raw_dividends: DataFrame) -> DataFrame:
    """Return positive payments with a non-null date, including duplicates."""
    return stage_dividends(raw_dividends.filter(F.col("date").isNotNull()))


def daily_payments(raw_dividends: DataFrame) -> DataFrame:
    """Return the total ``amount`` and number of ``payments`` per ticker and day."""
    day = F.col("dividend_date")
    payments = dated_payments(raw_dividends)
    return period_totals(
        payments, ["ticker"], day, "dividend_amount", "amount", "payments"
    )


def yearly_totals(payments: DataFrame, last_year: int) -> DataFrame:
    """Sum payments per ticker and year, through ``last_year``.

    ``total`` is rounded so that floating-point error does not affect equality comparisons.
    """
    return (
        payments.groupBy("ticker", F.year("dividend_date").alias("year"))
        .agg(round_to(F.sum("dividend_amount"), 6).alias("total"))
        .filter(F.col("year") <= last_year)
    )


def newest_snapshots(raw_fundamentals: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each ticker's latest snapshot."""
    projected = raw_fundamentals.select(
        *dict.fromkeys(["ticker", "extracted_at", *columns])
    )
    return latest_per_key(projected, ["ticker"], ["extracted_at"]).select(
        "ticker", *columns
    )
