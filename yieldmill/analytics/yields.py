"""Dividend yields that avoid the partial-year and adjusted-price biases of the yearly yields."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.numeric import round_to
from yieldmill.operators.cleaning import union_all
from yieldmill.operators.series import as_of_join
from yieldmill.operators.sizing import spread
from yieldmill.settings import LOOKBACK_YEARS

TRAILING_DAYS = 365
PERCENTILES = (1, 10, 50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_trailing_yields(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the trailing 365-day payment count, dividend total and yield to each close.

    The trailing sum changes only when a payment enters or leaves the window, so it is computed on
    those dates and forward-filled to the closes. Each sum is recomputed from scratch, because a
    running total would propagate the rounding error of one very large payment to all later years.
    """
    entries = payments.withColumnRenamed("dividend_date", "price_date")
    exits = entries.select(
        "ticker", F.date_add("price_date", TRAILING_DAYS).alias("price_date")
    )
    daily_window = Window.partitionBy("ticker").orderBy(F.unix_date("price_date"))
    trailing_window = daily_window.rangeBetween(1 - TRAILING_DAYS, 0)
    trailing_totals = union_all([entries, exits]).select(
        "ticker",
        "price_date",
        F.sum("payments").over(trailing_window).alias("payment_count"),
        round_to(F.sum("amount").over(trailing_window), 6).alias("trailing_dividend"),
    )
    return (
        as_of_join(closes, trailing_totals, ["ticker"], "price_date")
        .fillna(0, ["payment_count", "trailing_dividend"])
        .withColumn("trailing_yield", F.col("trailing_dividend") / F.col("close_price"))
    )


def compute_yield_bands(
    closes: DataFrame, payments: DataFrame, run_date: date, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Classify each company's latest daily yield by percentile rank over the lookback period."""
    start_date = F.add_months(F.lit(run_date), -12 * years)
    recent_closes = closes.filter(
        F.col("price_date").between(start_date, run_date - timedelta(days=1))
    )
    yield_histories = (
        compute_trailing_yields(recent_closes, payments)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            F.sort_array(F.collect_list("trailing_yield")).alias("yields"),
            F.max_by("trailing_yield", "price_date").alias("latest_yield"),
        )
    )

    def interpolate_percentile(level: int) -> Column:
        position = (F.col("day_count") - 1) * (level / 100)
        low, high = (
            F.get("yields", round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return (low + (high - low) * (position - F.floor(position))).alias(
            f"yield_p{level}"
        )

    pct_rank = (F.array_position("yields", F.col("latest_yield")) - 1) / F.col(
        "day_count"
    )
    return yield_histories.select(
        "ticker",
        "day_count",
        *map(interpolate_percentile, (10, 50, 90)),
        "latest_yield",
        pct_rank.alias("share_below"),
        F.when(pct_rank >= 0.9, "cheap")
        .when(pct_rank < 0.1, "dear")
        .otherwise("fair")
        .alias("band"),
    )


def compute_market_quantiles(daily_yields: DataFrame) -> DataFrame:
    """Compute approximate monthly percentiles of positive daily yields across all companies."""
    probabilities = [level / 100 for level in PERCENTILES]
    quantiles = F.percentile_approx("trailing_yield", probabilities, _QUANTILE_ACCURACY)
    return (
        daily_yields.filter(F.col("trailing_yield") > 0)
        .groupBy(F.trunc("price_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("levels"),
        )
        .select("*", F.explode("levels").alias("percent_level", "approx_yield"))
        .select("month_start", "percent_level", "value_count", "approx_yield")
    )


def with_unadjusted_prices(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Union daily closes and payments, adding each close's unadjusted price as ``traded``.

    The vendor adjusts historical closes downward for every later dividend. To reverse this, each
    payment's weight (its amount divided by the previous close) is added back to all earlier closes.
    """
    is_close = F.col("close_price").isNotNull()
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("price_date", is_close)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    following_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("price_date"), is_close.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight = F.col("amount") / F.last("close_price", ignorenulls=True).over(
        preceding_window
    )
    timeline = union_all(
        [closes, payments.withColumnRenamed("dividend_date", "price_date")]
    )
    return (
        spread(timeline, "ticker")
        .withColumn("weight", F.coalesce(weight, F.lit(0.0)))
        .withColumn(
            "traded",
            F.col("close_price") * (1 + F.sum("weight").over(following_window)),
        )
    )


def compute_unadjusted_yields(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute yearly yields on both unadjusted and adjusted closing prices."""
    close_date = F.when(F.col("close_price").isNotNull(), F.col("price_date"))
    yearly = (
        with_unadjusted_prices(closes, payments)
        .groupBy("ticker", F.year("price_date").alias("dividend_year"))
        .agg(
            F.sum("amount").alias("annual_dividend"),
            F.max_by("close_price", close_date).alias("adjusted_price"),
            F.max_by("traded", close_date).alias("traded_price"),
        )
    )
    return yearly.dropna(subset=["annual_dividend", "adjusted_price"]).withColumns(
        {
            f"{basis}_yield": F.col("annual_dividend") / F.col(f"{basis}_price")
            for basis in ("adjusted", "traded")
        }
    )
