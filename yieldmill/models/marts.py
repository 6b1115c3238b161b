"""The five marts exposed to downstream consumers."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.numeric import ieee_divide, percent, round_to
from yieldmill.models.intermediate import growth_aggregates
from yieldmill.operators.crosssection import (
    discount_from_high,
    group_profile,
    mean_reversion_signal,
    with_group_medians,
)
from yieldmill.operators.ordered import running_totals
from yieldmill.operators.series import recent_growth_stats
from yieldmill.operators.skew import join_null_safe
from yieldmill.storage.workspace import materialize

RECENT_GROWTH_YEARS = 5

_MULTIPLES = ("trailing_pe", "forward_pe", "ev_to_ebitda", "price_to_book")
_PER_SHARE = (
    "trailing_eps",
    "book_value",
    "annual_dividend_5y_ago",
    "annual_dividend_10y_ago",
)

# Display expressions for company metrics, shared across marts for consistent formatting.
_DISPLAY_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "pct_off_52w_high": partial(
        discount_from_high, "current_price", "fifty_two_week_high"
    ),
    "current_yield_pct": partial(percent, "current_dividend_yield", 3),
    "yield_5y_avg_pct": partial(percent, "average_yield", 3),
    "yield_premium_pct": partial(F.col, "premium_pct"),
    "payout_ratio_pct": partial(percent, "payout_ratio", 2),
    "cagr_5y_pct": partial(percent, "dividend_cagr_5y", 2),
    "cagr_10y_pct": partial(percent, "dividend_cagr_10y", 2),
    **{name: partial(round_to, name, 2) for name in _MULTIPLES},
    **{name: partial(round_to, name, 4) for name in _PER_SHARE},
}


def show(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, applying the display expression for each name that has one."""
    return rows.select(
        *[
            (
                _DISPLAY_EXPRESSIONS[column]().alias(column)
                if isinstance(column, str) and column in _DISPLAY_EXPRESSIONS
                else column
            )
            for column in columns
        ]
    )


def company_overview(fundamentals_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return price, valuation, yield and dividend growth metrics for every staged company."""
    return show(
        fundamentals_df.join(summary_df, "ticker", "left"),
        "ticker",
        "company_name",
        "sector",
        "industry",
        "consecutive_years",
        "current_price",
        "price_as_of",
        "fifty_two_week_low",
        "fifty_two_week_high",
        "pct_off_52w_high",
        "market_cap",
        *_MULTIPLES,
        "current_yield_pct",
        "yield_5y_avg_pct",
        "annual_dividend_rate",
        "payout_ratio_pct",
        "cagr_5y_pct",
        "cagr_10y_pct",
        "extracted_at",
    )


def dividend_growth(
    fundamentals_df: DataFrame, annual_df: DataFrame, end_year: int
) -> DataFrame:
    """Compute dividend CAGR through ``end_year`` and statistics for the last five YoY changes.

    The latest annual total and the YoY statistics include the current year, even if incomplete.
    """
    latest_expr = F.max(F.struct("dividend_year", "annual_dividend")).alias("latest")
    history_df = annual_df.groupBy("ticker").agg(
        latest_expr, *growth_aggregates(end_year)
    )
    recent_growth_df = recent_growth_stats(
        annual_df, ["ticker"], "dividend_year", "yoy_growth_pct", RECENT_GROWTH_YEARS
    )
    return show(
        fundamentals_df.join(
            history_df.join(recent_growth_df, "ticker", "left"), "ticker", "left"
        ),
        "ticker",
        "company_name",
        "sector",
        "consecutive_years",
        round_to("latest.annual_dividend", 4).alias("annual_dividend_current"),
        F.col("latest.dividend_year").alias("ref_year"),
        "annual_dividend_5y_ago",
        "annual_dividend_10y_ago",
        "cagr_5y_pct",
        "cagr_10y_pct",
        F.col("mean_growth").alias("avg_yoy_5y_pct"),
        F.col("min_growth").alias("min_yoy_5y_pct"),
        F.col("max_growth").alias("max_yoy_5y_pct"),
        F.col("positive_periods").alias("years_positive_growth"),
    )


def valuation(fundamentals_df: DataFrame) -> DataFrame:
    """Compare valuation multiples with sector medians, sorted by sector and ascending P/E.

    The sort and both comparisons use the company's unrounded trailing P/E ratio.
    """
    medians = {
        "sector_median_pe": "trailing_pe",
        "sector_median_ev_ebitda": "ev_to_ebitda",
    }
    enriched_df = with_group_medians(
        fundamentals_df, "sector", medians, digits=2, spread_by="ticker"
    )
    return show(
        enriched_df.orderBy(
            F.asc_nulls_last("sector"), F.asc_nulls_last("trailing_pe"), "ticker"
        ),
        "ticker",
        "company_name",
        "sector",
        "market_cap",
        *_MULTIPLES,
        *medians,
        round_to(ieee_divide("trailing_pe", "sector_median_pe") - 1, 4).alias(
            "pe_vs_sector_pct"
        ),
        (F.col("trailing_pe") < F.col("sector_median_pe")).alias(
            "below_sector_median_pe"
        ),
        "current_yield_pct",
        "payout_ratio_pct",
        "trailing_eps",
        "book_value",
        "fifty_two_week_low",
        "fifty_two_week_high",
    )


def sectors(fundamentals_df: DataFrame, cagr_df: DataFrame) -> DataFrame:
    """Aggregate company count, valuation, yield, growth and tickers by sector, including null."""
    years = F.col("consecutive_years")
    current_yield = F.col("current_dividend_yield")
    profile_df = group_profile(
        fundamentals_df.join(cagr_df, "ticker", "left"),
        ["sector"],
        round_to(F.avg(years), 1).alias("avg_consecutive_years"),
        F.min(years).alias("min_consecutive_years"),
        F.max(years).alias("max_consecutive_years"),
        percent(F.avg(current_yield), 3).alias("avg_yield_pct"),
        percent(F.min(current_yield), 3).alias("min_yield_pct"),
        percent(F.max(current_yield), 3).alias("max_yield_pct"),
        percent(F.avg("dividend_cagr_5y"), 2).alias("avg_cagr_5y_pct"),
        percent(F.avg("dividend_cagr_10y"), 2).alias("avg_cagr_10y_pct"),
        medians={"pe": "trailing_pe", "ev": "ev_to_ebitda", "payout": "payout_ratio"},
    )
    return join_null_safe(
        profile_df, _aggregate_sector_members(fundamentals_df), ["sector"], "left"
    ).select(
        "sector",
        "company_count",
        "avg_consecutive_years",
        "min_consecutive_years",
        "max_consecutive_years",
        round_to("pe", 2).alias("median_trailing_pe"),
        round_to("ev", 2).alias("median_ev_ebitda"),
        percent("payout", 2).alias("median_payout_ratio_pct"),
        "avg_yield_pct",
        "min_yield_pct",
        "max_yield_pct",
        "avg_cagr_5y_pct",
        "avg_cagr_10y_pct",
        "tickers",
    )


def members_by_sector(fundamentals_df: DataFrame) -> DataFrame:
    """Return sector members as rows ranked by ticker, for sectors too large for one string."""
    ticker_counts_df = materialize(
        fundamentals_df.groupBy("sector", "ticker").agg(F.count("*").alias("row_count"))
    )
    ranked_df = running_totals(ticker_counts_df, ["sector"], ["ticker"], place=F.lit(1))
    return ranked_df.select("sector", "ticker", "place", "row_count")


def filter_buy_signals(
    fundamentals_df: DataFrame, summary_df: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return rows whose current yield exceeds the company's rolling mean, keeping all columns."""
    return mean_reversion_signal(
        fundamentals_df,
        summary_df,
        keys,
        current="current_dividend_yield",
        baseline="average_yield",
    )


def buy_signals(fundamentals_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return companies yielding above their historical average, indicating undervaluation."""
    return show(
        filter_buy_signals(fundamentals_df, summary_df),
        "ticker",
        "company_name",
        "sector",
        "consecutive_years",
        "current_price",
        "fifty_two_week_low",
        "fifty_two_week_high",
        "pct_off_52w_high",
        "current_yield_pct",
        "yield_5y_avg_pct",
        "yield_premium_pct",
        "payout_ratio_pct",
        "cagr_5y_pct",
        round_to("annual_dividend_current", 4).alias("annual_dividend"),
    )


def _aggregate_sector_members(fundamentals_df: DataFrame) -> DataFrame:
    """Return the company count and sorted, comma-separated tickers for each sector.

    Tickers are first sorted and concatenated in prefix buckets to distribute the work across
    the cluster. The final task for a sector only concatenates these partial results.
    """
    ticker_counts_df = fundamentals_df.groupBy("sector", "ticker").count()
    repeated_ticker = F.array_join(
        F.array_repeat("ticker", F.col("count").cast("int")), ", "
    )
    buckets_df = ticker_counts_df.groupBy(
        "sector", F.substring("ticker", 1, 3).alias("section")
    ).agg(
        F.count("ticker").alias("company_count"),
        _concat_tickers("ticker", repeated_ticker),
    )
    return buckets_df.groupBy("sector").agg(
        F.sum("company_count").alias("company_count"),
        _concat_tickers("section", F.col("tickers")),
    )


def _concat_tickers(order: str, text: Column) -> Column:
    sorted_entries = F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))
    return F.array_join(sorted_entries["text"], ", ").alias("tickers")
