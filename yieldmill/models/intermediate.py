"""Intermediate layer: dividends, growth and yields per company and calendar year.

Prices and payments are partially aggregated by company and year before their first shuffle, so
downstream steps see at most a few dozen rows per company, regardless of duplicate loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.numeric import round_to
from yieldmill.operators import series
from yieldmill.settings import LOOKBACK_YEARS

GROWTH_HORIZONS = (5, 10)

_COMPANY_KEYS = ("ticker",)


def annual_totals(
    dividends: DataFrame, keys: Sequence[str] = _COMPANY_KEYS
) -> DataFrame:
    """Sum and count staged payments per year, grouping undated payments under a null year."""
    year = _year_of("dividend_date")
    return series.period_totals(
        dividends,
        keys,
        year,
        "dividend_amount",
        total="annual_dividend",
        count="payment_count",
    )


def year_end_prices(
    prices: DataFrame, keys: Sequence[str] = _COMPANY_KEYS
) -> DataFrame:
    """Return each year's last date in the staged bars, with the highest close on that date."""
    year = _year_of("price_date")
    year_ends = series.period_end_value(prices, keys, year, "price_date", "close_price")
    return year_ends.withColumnRenamed("close_price", "year_end_price")


def with_yearly_growth(totals: DataFrame) -> DataFrame:
    """Add each annual total's growth over the company's previous year with payments."""
    return series.prior_growth(
        totals,
        _COMPANY_KEYS,
        "dividend_year",
        "annual_dividend",
        prior="prior_year_dividend",
        growth="yoy_growth_pct",
    )


def dividend_cagr(totals: DataFrame, end_year: int) -> DataFrame:
    """Compute dividend CAGR over the five and ten calendar years ending in ``end_year``."""
    return totals.groupBy("ticker").agg(*growth_aggregates(end_year))


def growth_aggregates(end_year: Column | int) -> list[Column]:
    """Build per-company aggregate expressions for each horizon's start and end totals and CAGR."""

    def get_total(years_back: int) -> Column:
        return series.value_in_period(
            "annual_dividend", "dividend_year", end_year - years_back
        )

    end = get_total(0)
    starts = {years: get_total(years) for years in GROWTH_HORIZONS}
    return [
        end.alias("annual_dividend_current"),
        *[
            start.alias(f"annual_dividend_{years}y_ago")
            for years, start in starts.items()
        ],
        *[
            round_to(series.compound_growth(start, end, years), 6).alias(
                f"dividend_cagr_{years}y"
            )
            for years, start in starts.items()
        ],
    ]


def yield_history(
    totals: DataFrame, year_ends: DataFrame, lookback_years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Compute the year-end yield and its rolling mean for years with both payments and a price."""
    annual = totals.join(year_ends, ["ticker", "dividend_year"]).drop(
        "payment_count", "price_date"
    )
    return _with_yields(annual, _COMPANY_KEYS, lookback_years)


def company_years(
    totals: DataFrame, year_ends: DataFrame, keys: Sequence[str] = _COMPANY_KEYS
) -> DataFrame:
    """Full outer join totals and year-end prices, both already partitioned by the join key."""
    return totals.join(year_ends, [*keys, "dividend_year"], "full")


def market_summary(
    annual: DataFrame,
    end_year: Column | int,
    lookback_years: int = LOOKBACK_YEARS,
    keys: Sequence[str] = _COMPANY_KEYS,
) -> DataFrame:
    """Summarize each history for the marts: latest price, latest mean yield and growth rates.

    The latest price is taken from the year-end prices to avoid a second scan of the bars.
    """
    latest_bar = F.max(F.struct("price_date", "year_end_price"))
    year_with_yield = F.when(
        F.col("dividend_yield").isNotNull(), F.col("dividend_year")
    )
    return (
        _with_yields(annual, keys, lookback_years)
        .groupBy(*keys)
        .agg(
            latest_bar["year_end_price"].alias("current_price"),
            latest_bar["price_date"].alias("price_as_of"),
            F.max_by("yield_5y_rolling_avg", year_with_yield).alias("average_yield"),
            *growth_aggregates(end_year),
        )
    )


def _year_of(date_col: str) -> Column:
    return F.year(date_col).cast("bigint").alias("dividend_year")


def _with_yields(
    annual: DataFrame, keys: Sequence[str], lookback_years: int
) -> DataFrame:
    """Add the dividend yield and its rolling mean.

    The mean uses rounded yields so that it can be reproduced from the published values.
    """
    annual_yield = round_to(F.try_divide("annual_dividend", "year_end_price"), 6)
    avg_col = "yield_5y_rolling_avg"
    averaged = series.rolling_rows_avg(
        annual.withColumn("dividend_yield", annual_yield),
        keys,
        "dividend_year",
        "dividend_yield",
        size=lookback_years,
        name=avg_col,
    )
    return averaged.withColumn(avg_col, round_to(avg_col, 6))
