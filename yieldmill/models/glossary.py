"""Data dictionary for the warehouse columns."""

from pyspark.sql.types import StructType

_COLUMN_DESCRIPTIONS = {
    "ticker": "The company's stock symbol, compared exactly",
    "company_name": "The vendor's name for the company, or else the list's",
    "sector": "The sector in which the company list puts the company",
    "industry": "The vendor's industry label",
    "consecutive_years": "Years of dividend raises in a row, as the list claims them",
    "price_date": "The trading day, in UTC",
    "open_price": "The day's first price, adjusted for dividends and splits",
    "high_price": "The day's highest price, adjusted for dividends and splits",
    "low_price": "The day's lowest price, adjusted for dividends and splits",
    "close_price": "The day's last price, adjusted for dividends and splits",
    "volume": "Shares traded that day",
    "dividend_date": "The ex-dividend day",
    "dividend_amount": "The payment per share, in the company's currency",
    "market_cap": "The market value of all shares",
    "enterprise_value": "Market value plus net debt",
    "trailing_pe": "Price over the last twelve months' earnings per share",
    "forward_pe": "Price over the earnings per share expected next year",
    "price_to_book": "Price over book value per share",
    "ebitda": "Earnings before interest, taxes, depreciation and amortisation",
    "ev_to_ebitda": "Enterprise value over EBITDA",
    "current_dividend_yield": "The vendor's dividend yield as a ratio: 0.03 is 3 percent",
    "annual_dividend_rate": "The vendor's dividend per share and year",
    "payout_ratio": "Dividends over earnings as a ratio: 1 is 100 percent",
    "trailing_eps": "Earnings per share of the last twelve months",
    "book_value": "Equity per share",
    "fifty_two_week_high": "The vendor's highest price of the last 52 weeks",
    "fifty_two_week_low": "The vendor's lowest price of the last 52 weeks",
    "currency": "The currency of prices and payments",
    "extracted_at": "When the snapshot was fetched, in UTC",
    "dividend_year": "The calendar year of the payments; null for undated ones",
    "annual_dividend": "The sum of the year's payments per share",
    "payment_count": "The number of payments in the year",
    "prior_year_dividend": "The total of the last earlier year with payments",
    "yoy_growth_pct": "Growth over the last earlier year with payments, in percent",
    "annual_dividend_current": "The total of the last complete year",
    "annual_dividend_5y_ago": "The total five years before the last complete year",
    "annual_dividend_10y_ago": "The total ten years before the last complete year",
    "dividend_cagr_5y": "Compound yearly dividend growth over five years, as a ratio",
    "dividend_cagr_10y": "Compound yearly dividend growth over ten years, as a ratio",
    "year_end_price": "The year's last close",
    "dividend_yield": "The year's dividends over its last close, as a ratio",
    "yield_5y_rolling_avg": "The mean of this and the last earlier yields, five by default",
    "current_price": "The latest close",
    "price_as_of": "The day of the latest close",
    "pct_off_52w_high": "Distance from the 52-week high as a ratio: -0.25 is 25 percent below",
    "current_yield_pct": "The vendor's dividend yield, in percent",
    "yield_5y_avg_pct": "The latest rolling mean yield, running year included, in percent",
    "yield_premium_pct": "How far the current yield lies above its mean, in percent of the mean",
    "payout_ratio_pct": "Dividends over earnings, in percent",
    "cagr_5y_pct": "Compound yearly dividend growth over five years, in percent",
    "cagr_10y_pct": "Compound yearly dividend growth over ten years, in percent",
    "ref_year": "The latest year with payments, even if it is still running",
    "avg_yoy_5y_pct": "The mean of the last five yearly changes, in percent",
    "min_yoy_5y_pct": "The least of the last five yearly changes, in percent",
    "max_yoy_5y_pct": "The greatest of the last five yearly changes, in percent",
    "years_positive_growth": "How many of the last five yearly changes were raises",
    "sector_median_pe": "The median price-earnings ratio of the company's sector",
    "sector_median_ev_ebitda": "The median of enterprise value over EBITDA in the company's sector",
    "pe_vs_sector_pct": "Distance from the sector's median as a ratio: -0.25 is 25 percent below",
    "below_sector_median_pe": "Whether the price-earnings ratio is under the sector's median",
    "company_count": "The number of distinct tickers in the sector",
    "avg_consecutive_years": "The mean of the claimed years of raises",
    "min_consecutive_years": "The shortest claimed run of raises",
    "max_consecutive_years": "The longest claimed run of raises",
    "median_trailing_pe": "The median price-earnings ratio",
    "median_ev_ebitda": "The median of enterprise value over EBITDA",
    "median_payout_ratio_pct": "The median payout ratio, in percent",
    "avg_yield_pct": "The mean current yield, in percent",
    "min_yield_pct": "The lowest current yield, in percent",
    "max_yield_pct": "The highest current yield, in percent",
    "avg_cagr_5y_pct": "The mean compound growth over five years, in percent",
    "avg_cagr_10y_pct": "The mean compound growth over ten years, in percent",
    "tickers": "The members in order, joined by commas; sector_members has them as rows",
}

# Columns whose meaning in a specific relation differs from the default description.
_DESCRIPTION_OVERRIDES = {
    ("companies", "company_name"): "The list's name for the company",
    ("mart_dividend_growth", "annual_dividend_current"): "The total of ref_year so far",
    ("mart_buy_signals", "annual_dividend"): "The total of the last complete year",
}


def column_description(relation: str, column: str) -> str:
    """Return a one-line description of a relation's column, including its unit."""
    return (
        _DESCRIPTION_OVERRIDES.get((relation, column)) or _COLUMN_DESCRIPTIONS[column]
    )


def with_column_comments(relation: str, schema: StructType) -> StructType:
    """Return the schema with descriptions as column comments, shown by ``DESCRIBE``."""
    commented_schema = StructType()
    for field in schema:
        comment = column_description(relation, field.name)
        commented_schema.add(field.name, field.dataType, metadata={"comment": comment})
    return commented_schema
