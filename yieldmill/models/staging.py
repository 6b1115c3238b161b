"""Staging models: cast and rename raw columns, dropping only unusable rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.operators.cleaning import filter_positive, conform, enrich_from_dimension

PRICE_COLUMNS = {
    "ticker": ("ticker", "string"),
    "price_date": ("date", "date"),
    "open_price": ("open", "double"),
    "high_price": ("high", "double"),
    "low_price": ("low", "double"),
    "close_price": ("close", "double"),
    "volume": ("volume", "bigint"),
}
DIVIDEND_COLUMNS = {
    "ticker": ("ticker", "string"),
    "dividend_date": ("date", "date"),
    "dividend_amount": ("amount", "double"),
}


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Stage bars with a positive close, leaving duplicates and other nulls for quality checks."""
    return conform(filter_positive(raw_prices, "close"), PRICE_COLUMNS)


def stage_dividends(raw_dividends: DataFrame) -> DataFrame:
    """Stage payments with a positive amount, keeping duplicates and rows with a null date."""
    return conform(filter_positive(raw_dividends, "amount"), DIVIDEND_COLUMNS)


def stage_fundamentals(raw_fundamentals: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner-join snapshots to the company list and convert the dividend yield to a ratio.

    Sector and consecutive years come from the company list. A duplicate ticker on either side
    produces duplicate rows, which the uniqueness check reports.
    """
    enriched = enrich_from_dimension(
        raw_fundamentals,
        companies,
        "ticker",
        overrides=["sector", "consecutive_years"],
        fallbacks={"long_name": "company_name"},
    )
    return enriched.select(
        "ticker",
        F.col("long_name").alias("company_name"),
        "sector",
        "industry",
        "consecutive_years",
        "market_cap",
        "enterprise_value",
        "trailing_pe",
        "forward_pe",
        "price_to_book",
        "ebitda",
        F.col("enterprise_to_ebitda").alias("ev_to_ebitda"),
        (F.col("dividend_yield") / 100).alias("current_dividend_yield"),
        F.col("dividend_rate").alias("annual_dividend_rate"),
        "payout_ratio",
        "trailing_eps",
        "book_value",
        "fifty_two_week_high",
        "fifty_two_week_low",
        "currency",
        "extracted_at",
    )
