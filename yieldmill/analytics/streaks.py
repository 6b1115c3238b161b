"""Dividend growth streaks, derived from payment history rather than the company list.

A raise year has a strictly higher dividend total than the previous calendar year. All functions
take the yearly totals up to ``last_year``, the last complete year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.operators.series import with_run_id
from yieldmill.settings import MIN_CONSECUTIVE_YEARS
from yieldmill.sources.company_list import claimed_years


def find_raise_streaks(totals: DataFrame, last_year: int) -> DataFrame:
    """Return every streak of consecutive raise years, with its length and outcome."""
    window = Window.partitionBy("ticker").orderBy("year")
    year, total = F.col("year"), F.col("total")
    is_raise = (F.lag(year).over(window) == year - 1) & (
        total > F.lag(total).over(window)
    )
    outcome = (
        F.when(year == last_year, "ongoing")
        .when(~F.lead(year).over(window).eqNullSafe(year + 1), "suspended")
        .when(F.lead(total).over(window) == total, "frozen")
        .otherwise("cut")
    )
    raise_years = totals.withColumns({"raised": is_raise, "outcome": outcome}).filter(
        "raised"
    )
    return (
        with_run_id(raise_years, ["ticker"], year)
        .groupBy("ticker", "run_id")
        .agg(
            F.min(year).alias("first_raise_year"),
            F.max(year).alias("last_raise_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.max_by("outcome", year).alias("outcome"),
        )
        .drop("run_id")
    )


def verify_reported_streaks(
    companies: DataFrame,
    totals: DataFrame,
    last_year: int,
    min_years: int = MIN_CONSECUTIVE_YEARS,
) -> DataFrame:
    """Compare each company's ongoing streak with the streak reported in the company list."""
    ongoing_streaks = find_raise_streaks(totals, last_year).filter(
        F.col("outcome") == "ongoing"
    )
    streak_years = F.coalesce("streak_years", F.lit(0))
    return (
        claimed_years(companies)
        .join(ongoing_streaks, "ticker", "left")
        .select(
            "ticker",
            streak_years.alias("streak_years"),
            F.col("consecutive_years").alias("claimed_years"),
            (F.col("consecutive_years").cast("bigint") - streak_years).alias(
                "overclaim_years"
            ),
            (streak_years >= min_years).alias("qualifies"),
        )
    )


def find_qualifying_streaks(
    totals: DataFrame, last_year: int, min_years: int = MIN_CONSECUTIVE_YEARS
) -> DataFrame:
    """Return past and ongoing streaks long enough to qualify for the company list."""
    return (
        find_raise_streaks(totals, last_year)
        .filter(F.col("streak_years") >= min_years)
        .withColumn("qualified_year", F.col("first_raise_year") + min_years - 1)
        .select(
            "ticker", "first_raise_year", "qualified_year", "last_raise_year", "outcome"
        )
    )


def estimate_survival_curve(totals: DataFrame, last_year: int) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of streak lengths, censoring ongoing streaks."""
    is_ongoing = F.col("outcome") == "ongoing"
    counts_by_length = (
        find_raise_streaks(totals, last_year)
        .groupBy(F.col("streak_years").alias("length"))
        .agg(
            F.count_if(~is_ongoing).alias("ended"),
            F.count_if(is_ongoing).alias("ongoing"),
        )
    )
    is_final_year = (F.col("streak_years") == F.col("length")).cast("int")
    life_table = (
        counts_by_length.withColumn(
            "streak_years", F.explode(F.sequence(F.lit(1), "length"))
        )
        .groupBy("streak_years")
        .agg(
            F.sum(F.col("ended") + F.col("ongoing")).alias("reached"),
            F.sum(F.col("ended") * is_final_year).alias("ended"),
            F.sum(F.col("ongoing") * is_final_year).alias("ongoing"),
        )
    )
    hazard = F.coalesce(
        F.try_divide("ended", F.col("reached") - F.col("ongoing")), F.lit(0.0)
    )
    # An unpartitioned window is safe here: there is only one row per year of the longest streak.
    survival = F.product(1 - hazard).over(Window.orderBy("streak_years"))
    return life_table.withColumns({"hazard": hazard, "survival": survival})
