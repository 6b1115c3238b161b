"""Buy signal sensitivity analysis, history and backtesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldmill.analytics.yields import compute_trailing_yields
from yieldmill.functions.dates import month_index
from yieldmill.functions.numeric import percent
from yieldmill.models import histories
from yieldmill.operators.crosssection import group_profile
from yieldmill.operators.ordered import running_totals
from yieldmill.operators.series import latest_per_key, with_run_id
from yieldmill.operators.skew import join_group_values
from yieldmill.settings import LOOKBACK_YEARS
from yieldmill.sources.company_list import listed_tickers
from yieldmill.storage.workspace import materialize

BASELINE_MONTHS = 12 * LOOKBACK_YEARS
MIN_BASELINE_MONTHS = 12
RETURN_HORIZONS = (3, 12, 36)

# Prevents floating-point error from triggering a signal when a yield equals its mean.
_SIGNAL_TOLERANCE = 1e-12


def compute_signals_by_lookback(
    companies: DataFrame,
    raw_fundamentals: DataFrame,
    yield_history: DataFrame,
    lookbacks: Sequence[int],
    min_years: int | None,
) -> DataFrame:
    """Compare each qualifying company's current yield with its mean over each lookback period."""
    current_yields = (
        histories.newest_snapshots(raw_fundamentals, "dividend_yield")
        .join(listed_tickers(companies, min_years), "ticker")
        .select("ticker", (F.col("dividend_yield") / 100).alias("current_yield"))
        .dropna()
    )
    year_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("dividend_year"))
    )
    average_yields = (
        yield_history.withColumn("age", year_rank)
        .withColumn("lookback_years", F.explode(F.lit(sorted(set(lookbacks)))))
        .filter(F.col("age") <= F.col("lookback_years"))
        .groupBy("ticker", "lookback_years")
        .agg(
            F.max("age").alias("years_used"),
            F.avg("dividend_yield").alias("average_yield"),
        )
    )
    return average_yields.join(current_yields, "ticker").select(
        "ticker",
        "lookback_years",
        "years_used",
        "current_yield",
        "average_yield",
        F.try_divide("current_yield", "average_yield").alias("yield_ratio"),
        _exceeds("current_yield", "average_yield").alias("is_signal"),
    )


def check_signals_on_complete_years(
    signals: DataFrame, yield_history: DataFrame, last_year: int
) -> DataFrame:
    """Check whether each signal still holds against the mean yield of complete years only.

    The mart's mean includes the current year, whose partial payments bias it downward. Early in
    the year, this makes many companies falsely appear undervalued.
    """
    current_col = "current_dividend_yield"
    complete_mean_col = "complete_mean"
    yields = signals.select("ticker", current_col, "average_yield")
    complete_year_means = (
        yield_history.filter(F.col("dividend_year") <= last_year)
        .groupBy("ticker")
        .agg(F.max_by("yield_5y_rolling_avg", "dividend_year").alias(complete_mean_col))
    )
    highest_yields = latest_per_key(yields, ["ticker"], [current_col])
    return highest_yields.join(complete_year_means, "ticker", "left").select(
        "ticker",
        percent(current_col, 3).alias("current_yield_pct"),
        percent("average_yield", 3).alias("yield_5y_avg_pct"),
        percent(complete_mean_col, 3).alias("complete_years_avg_pct"),
        (F.col(current_col) > F.col(complete_mean_col)).alias("still_signals"),
    )


def compute_monthly_signals(
    raw_prices: DataFrame, raw_dividends: DataFrame
) -> DataFrame:
    """Flag month ends where the trailing yield exceeds its rolling mean over prior months."""
    month_ends = compute_trailing_yields(
        histories.month_end_closes(raw_prices), histories.daily_payments(raw_dividends)
    )
    window = _monthly_window().rangeBetween(-BASELINE_MONTHS, -1)
    month_count = F.count("*").over(window)
    baseline = F.when(
        month_count >= MIN_BASELINE_MONTHS, F.avg("trailing_yield").over(window)
    )
    return month_ends.select(
        "ticker",
        "month_start",
        "close_price",
        "trailing_yield",
        month_count.alias("baseline_months"),
        baseline.alias("baseline_yield"),
    ).withColumn("is_signal", _exceeds("trailing_yield", "baseline_yield"))


def find_signal_episodes(monthly_signals: DataFrame) -> DataFrame:
    """Group consecutive signal months into episodes with entry and exit prices."""
    next_row = F.lead(F.struct("month_start", "close_price")).over(_monthly_window())
    signal_months = monthly_signals.withColumn("following", next_row).filter(
        "is_signal"
    )
    exit_row = F.max_by("following", "month_start")
    return (
        with_run_id(signal_months, ["ticker"], month_index("month_start"))
        .groupBy("ticker", "run_id")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").alias("month_count"),
            F.max("trailing_yield").alias("peak_yield"),
            F.min_by("close_price", "month_start").alias("entry_price"),
            exit_row["month_start"].alias("exit_month"),
            exit_row["close_price"].alias("exit_price"),
        )
        .drop("run_id")
    )


def compute_forward_returns(
    monthly_signals: DataFrame, horizons: Sequence[int] = RETURN_HORIZONS
) -> DataFrame:
    """Aggregate forward returns by year, horizon in months and signal flag."""
    forward_prices = [
        F.struct(
            F.lit(months).alias("horizon_months"),
            F.first("close_price")
            .over(_monthly_window().rangeBetween(months, months))
            .alias("later"),
        )
        for months in horizons
    ]
    ratio = F.col("later") / F.col("close_price")
    observations = (
        monthly_signals.withColumn("outcomes", F.array(*forward_prices))
        .select("*", F.inline("outcomes"))
        .filter(
            F.col("is_signal").isNotNull()
            & ratio.between(*histories.PLAUSIBLE_PRICE_RATIOS)
        )
        .select(
            F.year("month_start").alias("signal_year"),
            "horizon_months",
            "is_signal",
            (ratio - 1).alias("later_return"),
        )
    )
    group_keys = ["signal_year", "horizon_months", "is_signal"]
    return group_profile(
        materialize(observations),
        group_keys,
        F.count("*").alias("observations"),
        F.avg("later_return").alias("mean_return"),
        F.avg((F.col("later_return") > 0).cast("double")).alias("gain_share"),
        medians={"median_return": "later_return"},
    ).select(*group_keys, "observations", "mean_return", "median_return", "gain_share")


def apply_quality_screen(buy_signals: DataFrame) -> DataFrame:
    """Keep signals with a growing, earnings-covered dividend, ranked by yield premium per sector."""
    screened = buy_signals.dropna(subset=["sector", "yield_premium_pct"]).filter(
        F.col("payout_ratio_pct").between(0, 100) & (F.col("cagr_5y_pct") > 0)
    )
    metrics = screened.select(
        "sector", "ticker", "yield_premium_pct", "payout_ratio_pct", "cagr_5y_pct"
    )
    deduplicated = latest_per_key(
        metrics.withColumn("thrift", -F.col("payout_ratio_pct")),
        ["sector", "ticker"],
        ["yield_premium_pct", "thrift"],
    )
    candidates = materialize(deduplicated.drop("thrift"))
    rank_order = [F.desc("yield_premium_pct"), "ticker"]
    ranked = running_totals(candidates, ["sector"], rank_order, sector_rank=F.lit(1))
    sector_counts = candidates.groupBy("sector").agg(
        F.count("*").alias("sector_candidates")
    )
    return join_group_values(ranked, sector_counts, ["sector"], ["ticker"])


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(month_index("month_start"))


def _exceeds(value: str, baseline: str) -> Column:
    return F.col(value) - F.col(baseline) > _SIGNAL_TOLERANCE
