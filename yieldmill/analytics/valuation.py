"""Point-in-time valuation multiples, dividend discount model returns and capped index weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.models.histories import newest_snapshots
from yieldmill.operators.ordered import running_totals
from yieldmill.operators.series import as_of_join, latest_per_key
from yieldmill.operators.skew import join_group_values
from yieldmill.settings import MIN_CONSECUTIVE_YEARS
from yieldmill.sources.company_list import listed_tickers
from yieldmill.storage.workspace import materialize

# Two-stage model: dividends grow at their recent rate, then at a modest rate in perpetuity.
GROWTH_YEARS = 10
PERPETUAL_GROWTH = 0.02

# Maximum weight of an index constituent, as a multiple of the equal weight.
CAP_MULTIPLE = 3

# The log of any positive double lies in this range; 64 bisection steps reach full precision.
_LOG_RANGE = (-745.0, 709.0)
_BISECTION_STEPS = 64


def compute_point_in_time_multiples(
    closes: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute daily multiples from the latest snapshot available at the start of each day."""
    effective_snapshots = snapshots.select(
        "ticker",
        F.date_add(to_calendar_date("extracted_at"), 1).alias("price_date"),
        F.col("extracted_at").alias("snapshot_at"),
        "trailing_eps",
        "book_value",
        "dividend_rate",
    )
    daily_snapshots = latest_per_key(
        effective_snapshots, ["ticker", "price_date"], ["snapshot_at"]
    )
    close = F.col("close_price")

    def compute_multiple(per_share_col: str) -> Column:
        return F.when(F.col(per_share_col) > 0, close / F.col(per_share_col))

    return as_of_join(closes, daily_snapshots, ["ticker"], "price_date").select(
        "ticker",
        "price_date",
        close,
        "snapshot_at",
        compute_multiple("trailing_eps").alias("price_to_earnings"),
        compute_multiple("book_value").alias("price_to_book"),
        (F.col("dividend_rate") / close).alias("indicated_yield"),
    )


def compute_implied_returns(last_closes: DataFrame, cagr: DataFrame) -> DataFrame:
    """Solve for the discount rate at which the present value of future dividends equals the price.

    Present value decreases monotonically with the rate, so bisection finds the root. The search
    runs on the log of the rate's excess over perpetual growth, to avoid guessing an upper bound.
    """
    inputs = last_closes.join(cagr, "ticker").select(
        "ticker",
        "current_price",
        F.col("annual_dividend_current").alias("annual_dividend"),
        F.col("dividend_cagr_5y").alias("growth"),
    )
    log_min, log_max = _LOG_RANGE

    def bisect_step(log_excess: Column, step: Column) -> Column:
        midpoint = log_excess + (log_max - log_min) / F.pow(2.0, step)
        present_value = F.col("annual_dividend") * _value_per_dividend(
            F.exp(midpoint), F.col("growth")
        )
        return F.when(present_value >= F.col("current_price"), midpoint).otherwise(
            log_excess
        )

    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(log_min), bisect_step
    )
    return inputs.dropna().withColumn("implied_return", PERPETUAL_GROWTH + F.exp(root))


def _value_per_dividend(excess_rate: Column, growth: Column) -> Column:
    """Return the present value of the growth stage and terminal value per unit of dividend."""
    yearly_factor = (1 + growth) / (1 + PERPETUAL_GROWTH + excess_rate)
    terminal_value = (1 + PERPETUAL_GROWTH) / excess_rate
    factors = F.array_repeat(yearly_factor, GROWTH_YEARS)
    return F.aggregate(factors, terminal_value, lambda acc, factor: factor * (1 + acc))


def compute_capped_weights(
    companies: DataFrame,
    raw_fundamentals: DataFrame,
    min_years: int = MIN_CONSECUTIVE_YEARS,
) -> DataFrame:
    """Compute a dividend-weighted index per currency, redistributing weight above the cap.

    Capping the m largest constituents and rescaling the rest so the weights sum to 1 gives one
    scale factor for each m. Every incorrect m underestimates the true factor, so taking the
    maximum finds it without iteration.
    """
    snapshots = newest_snapshots(
        raw_fundamentals, "currency", "market_cap", "dividend_yield"
    )
    constituents = materialize(
        snapshots.join(listed_tickers(companies, min_years), "ticker")
        .filter((F.col("market_cap") > 0) & (F.col("dividend_yield") > 0))
        .select(
            "ticker",
            "currency",
            (F.col("market_cap") * F.col("dividend_yield")).alias("paid"),
        )
        .dropna()
    )
    index_totals = constituents.groupBy("currency").agg(
        F.count("*").alias("members"), F.sum("paid").alias("all_paid")
    )
    cumulative_totals = running_totals(
        constituents,
        ["currency"],
        ["paid", "ticker"],
        uncapped=F.lit(1),
        uncapped_paid=F.col("paid"),
    )
    weight_cap = CAP_MULTIPLE / F.col("members")
    remaining_weight = 1 - CAP_MULTIPLE * (
        F.col("members") - F.col("uncapped")
    ) / F.col("members")
    scale_factors = (
        join_group_values(cumulative_totals, index_totals, ["currency"], ["ticker"])
        .groupBy("currency", "members", "all_paid")
        .agg(F.max(remaining_weight / F.col("uncapped_paid")).alias("scale"))
    )
    return join_group_values(
        constituents, scale_factors, ["currency"], ["ticker"]
    ).select(
        "ticker",
        "currency",
        (F.col("paid") / F.col("all_paid")).alias("raw_weight"),
        F.least(weight_cap, F.col("scale") * F.col("paid")).alias("capped_weight"),
    )
