"""Price analytics: resampled bars, 52-week range, returns and drawdowns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldmill.operators.sizing import spread
from yieldmill.quality.bars import flag_spikes

GRAINS = ("week", "month", "quarter", "year")
RANGE_DAYS = 52 * 7
DAYS_PER_YEAR = 365.25


def resample_bars(daily_bars: DataFrame) -> DataFrame:
    """Resample daily OHLCV bars to weeks, months, quarters and years.

    Daily rows are pre-aggregated by (week, month). These groups never cross a period boundary,
    so only the partial aggregates need to be exploded across the four grains.
    """
    bars = daily_bars.repartition("ticker").select(
        "ticker",
        F.col("date").alias("last_date"),
        F.lit(1).alias("trading_days"),
        *[
            F.col(price).alias(f"{price}_price")
            for price in ("open", "high", "low", "close")
        ],
        "volume",
    )
    agg_exprs = [
        F.max("last_date").alias("last_date"),
        F.sum("trading_days").alias("trading_days"),
        F.min_by("open_price", "last_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "last_date").alias("close_price"),
        F.sum("volume").alias("volume"),
    ]
    starts = {grain: F.trunc("last_date", grain) for grain in GRAINS}
    periods = [
        F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start"))
        for g in GRAINS
    ]
    return (
        bars.groupBy("ticker", starts["week"], starts["month"])
        .agg(*agg_exprs)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(*agg_exprs)
    )


def compute_rolling_range(
    closes: DataFrame, window_days: int = RANGE_DAYS
) -> DataFrame:
    """Compute the high, low and discount from the high over the trailing ``window_days``.

    Spark re-evaluates a sliding frame for every row, scanning about 250 closes each time. To
    avoid that, dates are bucketed into blocks of the window length. Each window is then a prefix
    of its own block plus a suffix of the previous one, and both are running aggregates. The
    suffix is computed in reverse over copies of the closes, shifted to the day they leave the
    window.
    """
    is_shifted = F.col("echo")
    close = F.col("close_price")
    timeline = (
        spread(closes, "ticker")
        .withColumn("echo", F.explode(F.lit([False, True])))
        .withColumn(
            "day", F.unix_date("price_date") + is_shifted.cast("int") * window_days
        )
        .withColumn("block", F.floor(F.col("day") / window_days))
    )
    block_window = Window.partitionBy("ticker", "block")
    running_bounds = (Window.unboundedPreceding, 0)

    def build_range_columns(
        prefix: str, value: Column, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            f"{prefix}_days": F.count(value).over(window),
            f"{prefix}_low": F.min(value).over(window),
            f"{prefix}_high": F.max(F.struct(value.alias("price"), "price_date")).over(
                window
            ),
        }

    reverse_window = block_window.orderBy(F.desc("day"), is_shifted).rowsBetween(
        *running_bounds
    )
    partial_aggs = (
        timeline.withColumns(
            build_range_columns("older", F.when(is_shifted, close), reverse_window)
        )
        .filter(~is_shifted)
        .withColumns(
            build_range_columns(
                "newer", close, block_window.orderBy("day").rowsBetween(*running_bounds)
            )
        )
        .withColumn("high", F.greatest("older_high", "newer_high"))
    )
    return partial_aggs.select(
        "ticker",
        "price_date",
        close,
        (F.col("older_days") + F.col("newer_days")).alias("window_days"),
        F.col("high.price").alias("high_52w"),
        F.least("older_low", "newer_low").alias("low_52w"),
        (close / F.col("high.price") - 1).alias("off_high"),
        F.col("high.price_date").alias("high_date"),
    )


def compute_returns_and_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each company's annualised return and maximum drawdown, excluding price spikes."""
    close = F.col("close_price")
    day = F.col("price_date")
    ticker_window = Window.partitionBy("ticker")
    running_window = ticker_window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, 0
    )
    drawdown = F.struct((close / F.col("peak") - 1).alias("depth"), day, "peak")
    with_drawdown = (
        flag_spikes(closes)
        .filter(F.col("direction").isNull())
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn("worst", F.min(drawdown).over(ticker_window))
    )
    peak_price = F.col("worst.peak")
    trough_date = F.col("worst.price_date")
    has_drawdown = F.col("worst.depth") < 0
    growth_factor = F.max_by(close, day) / F.min_by(close, day)
    annualisation_exponent = F.try_divide(
        F.lit(DAYS_PER_YEAR), F.datediff(F.max(day), F.min(day))
    )
    return (
        with_drawdown.groupBy("ticker")
        .agg(
            (F.pow(growth_factor, annualisation_exponent) - 1).alias("annual_return"),
            F.min("worst.depth").alias("max_drawdown"),
            F.min(F.when(has_drawdown & (close == peak_price), day)).alias("peak_date"),
            F.min(F.when(has_drawdown, trough_date)).alias("trough_date"),
            F.min(
                F.when(has_drawdown & (day > trough_date) & (close >= peak_price), day)
            ).alias("recovery_date"),
        )
        .filter(F.col("annual_return").isNotNull())
    )
