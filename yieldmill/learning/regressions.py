"""Least-squares regressions from Spark aggregates; no input rows are collected to the driver."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import month_index
from yieldmill.models.histories import newest_snapshots
from yieldmill.operators.skew import join_group_values
from yieldmill.storage.workspace import materialize, write_output

# Weight of each year relative to the following year when fitting a dividend trend.
YEARLY_DECAY = 0.8
MIN_TREND_YEARS = 5
FORECAST_YEARS = 5

MIN_FIT_MONTHS = 24

FAIR_PE_FEATURES = ("payout_ratio", "dividend_cagr_5y")

# Allows for the floating-point error from adding a value to a sum and subtracting it again.
_ROUNDING_TOLERANCE = 1e-14


def slope(y: Column, x: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x`` as an aggregate; null for constant ``x``."""
    return F.try_divide(F.covar_pop(y, x), F.var_pop(x))


def fit_dividend_trends(yearly_totals: DataFrame, last_year: int) -> DataFrame:
    """Fit a recency-weighted exponential dividend trend per company and project it forward."""
    window = Window.partitionBy("ticker")
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    # Normalise to each company's last year and peak total to keep the sums small and accurate.
    points = (
        yearly_totals.filter(F.col("total") > 0)
        .withColumns(
            {"end": F.max("year").over(window), "level": F.max("total").over(window)}
        )
        .withColumn("x", F.col("year") - F.col("end"))
        .withColumn("y", F.ln(F.col("total") / F.col("level")))
        .withColumn("weight", F.pow(YEARLY_DECAY, -x))
    )

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    trend = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(F.pow(x, 2)) - F.pow(mean(x), 2)
    )
    fits = points.groupBy("ticker", "end", "level").agg(
        F.count("*").alias("years_used"),
        trend.alias("rise"),
        mean(x).alias("x"),
        mean(y).alias("y"),
    )
    forecast_years = F.sequence(F.lit(last_year + 1), F.lit(last_year + FORECAST_YEARS))
    predicted_y = y + F.col("rise") * (F.col("forecast_year") - F.col("end") - x)
    return (
        fits.filter(F.col("years_used") >= MIN_TREND_YEARS)
        .withColumn("forecast_year", F.explode(forecast_years))
        .select(
            "ticker",
            "forecast_year",
            "years_used",
            F.exp("rise").alias("yearly_factor"),
            (F.col("level") * F.exp(predicted_y)).alias("forecast_dividend"),
        )
    )


def fit_yield_reversion(monthly_yields: DataFrame) -> DataFrame:
    """Fit an AR(1) model to monthly log yields, giving persistence, half-life and long-run yield."""
    previous_month_window = (
        Window.partitionBy("ticker")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    lagged = F.col("earlier")
    current = F.col("later")
    persistence = F.col("persistence")
    fits = (
        monthly_yields.filter(F.col("trailing_yield") > 0)
        .withColumn("later", F.ln("trailing_yield"))
        .withColumn("earlier", F.first(current).over(previous_month_window))
        .dropna(subset="earlier")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(_value_range(lagged) > 0, slope(current, lagged)).alias(
                "persistence"
            ),
            F.avg(lagged).alias("earlier"),
            F.avg(current).alias("later"),
        )
        .filter((F.col("pair_count") >= MIN_FIT_MONTHS) & persistence.isNotNull())
    )
    is_mean_reverting = (persistence > 0) & (persistence < 1)
    long_run_yield = F.exp((current - persistence * lagged) / (1 - persistence))
    return fits.select(
        "ticker",
        "pair_count",
        persistence,
        F.when(is_mean_reverting, math.log(0.5) / F.ln(persistence)).alias(
            "half_life_months"
        ),
        F.when(is_mean_reverting, long_run_yield).alias("long_run_yield"),
    )


def fit_sector_betas(members: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Regress each member's returns on the leave-one-out mean return of its sector.

    The mean is derived from the sector sum minus the member's own return, avoiding a pairwise join.
    """
    returns = materialize(monthly_returns.join(members, "ticker"))
    ret = F.col("monthly_return")
    keys = ["sector", "month_start"]
    sums = returns.groupBy(*keys).agg(
        F.sum(ret).alias("sum"), (F.count("*") - 1).alias("others")
    )
    benchmark = F.try_divide(F.col("sum") - ret, "others")
    return (
        join_group_values(
            returns, sums.filter(F.col("others") > 0), keys, ["ticker"], "inner"
        )
        .groupBy("sector", "ticker")
        .agg(
            F.count("*").alias("month_count"),
            slope(ret, benchmark).alias("beta"),
            (slope(ret, benchmark) * slope(benchmark, ret)).alias("r_squared"),
            (
                (_value_range(ret) > 0)
                & (_value_range(benchmark) > _ROUNDING_TOLERANCE)
            ).alias("both_vary"),
        )
        .filter((F.col("month_count") >= MIN_FIT_MONTHS) & F.col("both_vary"))
        .drop("both_vary")
    )


def fair_pe(
    members: DataFrame, raw_fundamentals: DataFrame, cagr: DataFrame, output_dir: str
) -> DataFrame:
    """Estimate each company's fair price-earnings ratio from its payout, growth and sector.

    Slopes are shared and each sector has its own intercept. The slopes are solved from the pooled
    within-sector covariances, a two-by-two system regardless of the number of sectors. Companies
    are scored with the saved ``fair_pe_coefficients``.
    """
    snapshots = newest_snapshots(raw_fundamentals, "trailing_pe", "payout_ratio")
    examples = materialize(
        members.join(snapshots, "ticker")
        .join(cagr, "ticker")
        .filter((F.col("trailing_pe") > 0) & F.col("payout_ratio").between(0, 2))
        .select("sector", "ticker", "trailing_pe", *FAIR_PE_FEATURES)
        .dropna()
    )
    log_pe = F.ln("trailing_pe")
    slopes = _fit_within_sector_slopes(
        examples, [F.col(name) for name in FAIR_PE_FEATURES], log_pe
    )
    linear_term = sum(F.col(f"{name}_slope") * F.col(name) for name in FAIR_PE_FEATURES)
    slope_cols = {
        f"{name}_slope": F.lit(value) for name, value in zip(FAIR_PE_FEATURES, slopes)
    }
    by_sector = examples.withColumns(slope_cols).groupBy("sector", *slope_cols)
    coefficients = write_output(
        by_sector.agg(F.avg(log_pe - linear_term).alias("intercept")),
        output_dir,
        "fair_pe_coefficients",
    )
    predicted_pe = F.exp(F.col("intercept") + linear_term)
    return join_group_values(examples, coefficients, ["sector"], ["ticker"]).select(
        "sector",
        "ticker",
        "trailing_pe",
        predicted_pe.alias("fair_pe"),
        (F.col("trailing_pe") / predicted_pe).alias("pe_to_fair"),
    )


def _fit_within_sector_slopes(
    examples: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Fit pooled slopes, using the minimum-norm solution if features are constant or collinear."""
    moments = [
        F.count("*") * F.covar_pop(x, y) for x in features for y in (*features, target)
    ]
    by_sector = examples.groupBy("sector").agg(F.array(*moments).alias("moments"))
    pooled = by_sector.agg(*[F.sum(F.col("moments")[i]) for i in range(len(moments))])
    system = np.array([moment or 0.0 for moment in pooled.first()]).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-13)[0].tolist()


def _value_range(value: Column) -> Column:
    return F.max(value) - F.min(value)
