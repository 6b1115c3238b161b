"""Valuation history, market cap, returns and P/E ranges for the sectors in the company list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.models.histories import newest_snapshots
from yieldmill.operators.crosssection import clip_outliers, group_profile
from yieldmill.operators.series import latest_per_key

INDEX_BASE = 100
OUTLIER_DEVIATIONS = 3


def compute_valuation_history(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute sector median multiples and mean yield from each ticker's last snapshot per quarter."""
    quarterly = snapshots.select(
        "ticker",
        F.trunc(to_calendar_date("extracted_at"), "quarter").alias("quarter_start"),
        "extracted_at",
        "trailing_pe",
        "enterprise_to_ebitda",
        "dividend_yield",
    )
    latest_snapshots = latest_per_key(
        quarterly, ["ticker", "quarter_start"], ["extracted_at"]
    )
    sector_stats = group_profile(
        latest_snapshots.join(members, "ticker"),
        ["sector", "quarter_start"],
        F.count("*").alias("company_count"),
        F.avg("dividend_yield").alias("avg_yield_pct"),
        medians={
            "median_pe": "trailing_pe",
            "median_ev_ebitda": "enterprise_to_ebitda",
        },
    )
    window = Window.partitionBy("sector").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(window) == F.add_months(
        "quarter_start", -3
    )
    return sector_stats.select(
        "sector",
        "quarter_start",
        "company_count",
        "median_pe",
        "median_ev_ebitda",
        "avg_yield_pct",
        F.when(is_consecutive, F.lag("median_pe").over(window)).alias(
            "previous_median_pe"
        ),
    )


def compute_industry_rollup(
    members: DataFrame, raw_fundamentals: DataFrame
) -> DataFrame:
    """Roll up market cap and cap-weighted yield by industry, sector and currency.

    There is no grand total, because amounts in different currencies cannot be summed.
    """
    snapshots = newest_snapshots(
        raw_fundamentals,
        "currency",
        "industry",
        "market_cap",
        "dividend_yield",
        "trailing_pe",
    )
    level = F.col("group_level")
    exploded_by_level = (
        members.join(snapshots, "ticker")
        .withColumn("group_level", F.explode(F.lit(["industry", "sector", "currency"])))
        .withColumn("sector", F.when(level != "currency", F.col("sector")))
        .withColumn("industry", F.when(level == "industry", F.col("industry")))
    )
    market_cap = F.when(F.col("market_cap") > 0, F.col("market_cap"))
    weight = F.when(F.col("dividend_yield").isNotNull(), market_cap)
    return group_profile(
        exploded_by_level,
        ["group_level", "currency", "sector", "industry"],
        F.count("*").alias("company_count"),
        F.sum(market_cap).alias("market_cap"),
        (F.sum(weight * F.col("dividend_yield")) / F.sum(weight)).alias(
            "weighted_yield_pct"
        ),
        medians={"median_pe": "trailing_pe"},
    )


def compute_return_index(members: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Compute an equal-weighted total return index per sector, rebalanced monthly."""
    window = Window.partitionBy("sector").orderBy("month_start")
    return (
        monthly_returns.join(members, "ticker")
        .groupBy("sector", "month_start")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("monthly_return").alias("mean_return"),
        )
        .withColumn(
            "index_level", INDEX_BASE * F.product(1 + F.col("mean_return")).over(window)
        )
    )


def compute_clipped_pe_range(
    members: DataFrame, raw_fundamentals: DataFrame
) -> DataFrame:
    """Compute the mean and range of each sector's P/E ratios after removing all outliers."""
    ratios = members.join(newest_snapshots(raw_fundamentals, "trailing_pe"), "ticker")
    clipped = clip_outliers(ratios, "sector", "trailing_pe", OUTLIER_DEVIATIONS)
    return clipped.withColumnsRenamed(
        {name: f"{name}_pe" for name in ("mean", "low", "high")}
    )
