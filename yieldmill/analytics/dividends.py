"""Dividend history analytics: cuts, payment frequency, special dividends and growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.operators.ordered import rank_within
from yieldmill.operators.series import compound_growth
from yieldmill.operators.sliding import values_at_ranks
from yieldmill.storage.workspace import materialize

# Maximum median gap between payments, in days, for each payment frequency.
FREQUENCY_LIMITS = {"monthly": 45, "quarterly": 135, "half_yearly": 270}

NEIGHBOUR_WINDOW_DAYS = 370
GROWTH_HORIZONS = (1, 3, 5, 10)


def cuts(yearly_totals: DataFrame, last_year: int) -> DataFrame:
    """Return each year-over-year dividend decrease and the year the prior total was regained."""
    totals_by_year = F.col("record")
    year_pairs = (
        yearly_totals.groupBy("ticker")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "total"))).alias(
                "record"
            )
        )
        .select(
            "ticker",
            totals_by_year,
            F.explode(totals_by_year).alias("prior_year", "prior_total"),
        )
        .withColumn("cut_year", F.col("prior_year") + 1)
    )
    cut_year = F.col("cut_year")
    prior_total = F.col("prior_total")
    cut_total = F.coalesce(totals_by_year[cut_year], F.lit(0.0))
    recovered = F.map_filter(
        totals_by_year, lambda year, total: (year > cut_year) & (total >= prior_total)
    )
    return year_pairs.filter(
        (cut_year <= last_year) & (cut_total < prior_total)
    ).select(
        "ticker",
        cut_year,
        prior_total,
        cut_total.alias("cut_total"),
        F.when(cut_total == 0, "suspended").otherwise("cut").alias("cut_kind"),
        (cut_total / prior_total).alias("kept_ratio"),
        F.array_min(F.map_keys(recovered)).alias("recovery_year"),
    )


def infer_payment_schedule(payments: DataFrame) -> DataFrame:
    """Infer each company's payment frequency and next date from its median gap between payments."""
    date_window = Window.partitionBy("ticker").orderBy("dividend_date")
    median_gap = F.col("median_gap_days")
    frequency_cases = [
        F.when(median_gap <= limit, name) for name, limit in FREQUENCY_LIMITS.items()
    ]
    return (
        payments.select("ticker", "dividend_date")
        .distinct()
        .withColumn(
            "gap", F.datediff("dividend_date", F.lag("dividend_date").over(date_window))
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("payment_days"),
            F.max("dividend_date").alias("last_date"),
            F.median("gap").alias("median_gap_days"),
        )
        .withColumn(
            "frequency",
            F.coalesce(*frequency_cases, F.when(median_gap.isNotNull(), "yearly")),
        )
        .withColumn(
            "next_date", F.date_add("last_date", F.floor(median_gap).cast("int"))
        )
    )


def find_special_payments(payments: DataFrame) -> DataFrame:
    """Return payments above twice the median of the company's other payments within about a year.

    A special payment is always in the upper half of its window, and excluding any value in that
    half gives the same median. The leave-one-out median is therefore computed once per day, by
    excluding the maximum, and only for days that could contain a special payment.
    """
    day = F.unix_date("dividend_date").alias("day")
    amount = F.col("value")
    distinct_payments = materialize(
        payments.select(
            "ticker", day, F.col("dividend_amount").alias("value")
        ).distinct()
    )
    day_window = Window.partitionBy("ticker").orderBy("day")
    neighbour_window = day_window.rangeBetween(
        -NEIGHBOUR_WINDOW_DAYS, NEIGHBOUR_WINDOW_DAYS
    )
    neighbour_count = F.col("others")
    median_ranks = F.array(
        F.ceil(neighbour_count / 2), F.floor(neighbour_count / 2) + 1
    )
    candidates = (
        distinct_payments.groupBy("ticker", "day")
        .agg(
            F.count("*").alias("paid"),
            F.min(amount).alias("least"),
            F.max(amount).alias("most"),
        )
        .withColumn("others", F.sum("paid").over(neighbour_window) - 1)
        .withColumn("least", F.min("least").over(neighbour_window))
        .filter((neighbour_count >= 2) & (F.col("most") > 2 * F.col("least")))
        .select("ticker", "day", F.explode(median_ranks).alias("rank"))
    )
    medians = (
        values_at_ranks(distinct_payments, candidates, "ticker", NEIGHBOUR_WINDOW_DAYS)
        .groupBy("ticker", "day")
        .agg(
            (F.min("rank") + F.max("rank") - 1).alias("neighbour_count"),
            F.avg(amount).alias("usual_amount"),
        )
    )
    return (
        distinct_payments.join(medians, ["ticker", "day"])
        .filter(amount > 2 * F.col("usual_amount"))
        .select(
            "ticker",
            F.date_from_unix_date("day").alias("dividend_date"),
            amount.alias("dividend_amount"),
            "neighbour_count",
            "usual_amount",
            (amount / F.col("usual_amount")).alias("multiple"),
        )
    )


def get_regular_payments(payments: DataFrame) -> DataFrame:
    """Drop duplicate and special payments, which would make the next year look like a cut."""
    return payments.distinct().join(
        find_special_payments(payments), payments.columns, "left_anti"
    )


def rank_dividend_growth(
    yearly_totals: DataFrame, horizons: Sequence[int] = GROWTH_HORIZONS
) -> DataFrame:
    """Rank companies by dividend CAGR for each end year and horizon."""
    year_window = Window.partitionBy("ticker").orderBy("year")
    start_totals = [
        F.struct(
            F.lit(years).alias("horizon_years"),
            F.first("total")
            .over(year_window.rangeBetween(-years, -years))
            .alias("start_total"),
        )
        for years in horizons
    ]
    periods = (
        yearly_totals.filter(F.col("total") > 0)
        .withColumn("starts", F.array(*start_totals))
        .select(
            "ticker",
            F.col("year").alias("ref_year"),
            F.inline("starts"),
            F.col("total").alias("end_total"),
        )
        .dropna(subset="start_total")
    )
    rates = materialize(periods).withColumn(
        "cagr", compound_growth("start_total", "end_total", F.col("horizon_years"))
    )
    growth_desc = -(F.col("end_total") / F.col("start_total"))
    return rank_within(
        rates, ["ref_year", "horizon_years"], growth_desc, "ticker", "growth_rank"
    )
