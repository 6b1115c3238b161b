"""Dividend reinvestment (DRIP) simulation for an initial position of one share."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldmill.analytics.yields import with_unadjusted_prices


def simulate_reinvestment(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute yearly shares, income and yield on cost with dividends reinvested.

    Each ticker starts with one share bought at its first unadjusted price. A dividend is paid on
    the shares held before its date and reinvested at the next available price, so the share count
    is the cumulative product of one growth factor per price. The result has a row for every year
    from the purchase to the last close or payment.
    """
    is_price = F.col("traded").isNotNull()
    window = _cumulative_window(F.col("price_date"), is_price)
    prior_price_count = F.count("traded").over(window) - is_price.cast("int")
    holding_period = (
        with_unadjusted_prices(closes, payments)
        .withColumn("prices_before", prior_price_count)
        .filter(is_price | (F.col("prices_before") > 0))
    )
    cash_per_share = F.sum("amount").over(Window.partitionBy("ticker", "prices_before"))
    yearly = (
        holding_period.withColumn(
            "growth", F.coalesce(1 + cash_per_share / F.col("traded"), F.lit(1.0))
        )
        .withColumn("shares", F.product("growth").over(window))
        .withColumn("cost", F.first("traded").over(window))
        .groupBy("ticker", F.year("price_date").alias("year"))
        .agg(
            F.max("cost").alias("cost"),
            F.max("shares").alias("shares"),
            F.sum(F.col("amount") * F.col("shares")).alias("income"),
            F.sum("amount").alias("plain_income"),
        )
    )

    def zero_fill_income(name: str) -> Column:
        return F.coalesce(
            F.when(F.col("income_year") == F.col("year"), F.col(name)), F.lit(0.0)
        )

    next_year = F.lead("year").over(Window.partitionBy("ticker").orderBy("year"))
    return (
        yearly.withColumn("until", F.coalesce(next_year - 1, "year"))
        .withColumn("income_year", F.explode(F.sequence("year", "until")))
        .withColumns(
            {name: zero_fill_income(name) for name in ("income", "plain_income")}
        )
        .select("ticker", "income_year", "cost", "shares", "income", "plain_income")
        .withColumn("yield_on_cost", F.col("income") / F.col("cost"))
    )


def _cumulative_window(*order: Column) -> WindowSpec:
    return (
        Window.partitionBy("ticker")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
