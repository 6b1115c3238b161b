"""Query entry points that run the analytics on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.analytics import (
    dividends,
    prices,
    sectors,
    signals,
    streaks,
    valuation,
    yields,
)
from yieldmill.analytics.reinvestment import simulate_reinvestment
from yieldmill.models import histories, marts
from yieldmill.models.relations import Models
from yieldmill.operators.crosssection import approx_medians
from yieldmill.settings import MIN_CONSECUTIVE_YEARS, RUN_DATE, last_complete_year
from yieldmill.sources.company_list import sector_members
from yieldmill.sources.tables import read_table, read_tables


def growth_streaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each company's computed dividend growth streak with the one in the company list."""
    last_year = last_complete_year(run_date)
    companies = read_table(spark, data_dir, "companies")
    return streaks.verify_reported_streaks(
        companies, _totals(spark, data_dir, last_year), last_year
    )


def regular_growth_streaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return growth streaks excluding special and duplicate payments, which cause false cuts."""
    last_year = last_complete_year(run_date)
    regular_payments = dividends.get_regular_payments(_payments(spark, data_dir))
    totals = histories.yearly_totals(regular_payments, last_year)
    return streaks.verify_reported_streaks(
        read_table(spark, data_dir, "companies"), totals, last_year
    )


def qualifying_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return when each company reached 25 consecutive increases and why the streak ended."""
    last_year = last_complete_year(run_date)
    return streaks.find_qualifying_streaks(
        _totals(spark, data_dir, last_year), last_year
    )


def streak_survival(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the survival probability of dividend growth streaks at each length."""
    last_year = last_complete_year(run_date)
    return streaks.estimate_survival_curve(
        _totals(spark, data_dir, last_year), last_year
    )


def dividend_cuts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every dividend cut or suspension with its size and recovery year."""
    last_year = last_complete_year(run_date)
    return dividends.cuts(_totals(spark, data_dir, last_year), last_year)


def rolling_cagr(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank companies by dividend CAGR for each end year and horizon."""
    last_year = last_complete_year(run_date)
    return dividends.rank_dividend_growth(_totals(spark, data_dir, last_year))


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each company's payment frequency and next payment date."""
    return dividends.infer_payment_schedule(_payments(spark, data_dir))


def special_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large one-off payments that distort yearly totals."""
    return dividends.find_special_payments(_payments(spark, data_dir))


def trailing_yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month yield for every trading day."""
    return yields.compute_trailing_yields(
        _closes(spark, data_dir), _load_daily_payments(spark, data_dir)
    )


def yield_bands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each company's latest yield with its own five-year distribution."""
    return yields.compute_yield_bands(
        _closes(spark, data_dir), _load_daily_payments(spark, data_dir), run_date
    )


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of daily yields for each month using sketches."""
    return yields.compute_market_quantiles(trailing_yield_daily(spark, data_dir))


def unadjusted_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute yearly yields using unadjusted (as-traded) prices."""
    return yields.compute_unadjusted_yields(
        _closes(spark, data_dir), _load_daily_payments(spark, data_dir)
    )


def reinvested_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly income and yield on cost for one share with dividends reinvested."""
    return simulate_reinvestment(
        _closes(spark, data_dir), _load_daily_payments(spark, data_dir)
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weeks, months, quarters and years."""
    return prices.resample_bars(
        histories.daily_bars(read_table(spark, data_dir, "raw_prices"))
    )


def rolling_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high, low and discount from the high for every trading day."""
    return prices.compute_rolling_range(_closes(spark, data_dir))


def return_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's annualised total return and maximum drawdown."""
    return prices.compute_returns_and_drawdowns(_closes(spark, data_dir))


def buy_signals_by_lookback(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = (3, 5, 10),
    min_years: int | None = MIN_CONSECUTIVE_YEARS,
) -> DataFrame:
    """Compute buy signals for qualifying companies over each lookback period."""
    tables = read_tables(spark, data_dir, "companies", "raw_fundamentals")
    yield_history = Models.over(spark, data_dir).int_yield_history
    return signals.compute_signals_by_lookback(
        *tables, yield_history, lookbacks, min_years
    )


def buy_signals_on_complete_years(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check which buy signals still hold when the mean yield excludes the incomplete year."""
    models = Models.over(spark, data_dir, run_date).share_steps()
    buy_signals = marts.filter_buy_signals(
        models.stg_fundamentals, models.market_summary
    )
    last_year = last_complete_year(run_date)
    return signals.check_signals_on_complete_years(
        buy_signals, models.int_yield_history, last_year
    )


def monthly_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy signal at every month end over the full history."""
    return signals.compute_monthly_signals(
        *read_tables(spark, data_dir, "raw_prices", "raw_dividends")
    )


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, duration and exit of each run of consecutive monthly signals."""
    return signals.find_signal_episodes(monthly_signal_history(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns with and without the buy signal, by year and horizon."""
    return signals.compute_forward_returns(monthly_signal_history(spark, data_dir))


def signal_quality_screen(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return buy signals with a growing dividend covered by earnings, ranked within each sector."""
    return signals.apply_quality_screen(
        Models.over(spark, data_dir, run_date).mart_buy_signals
    )


def sector_valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's median valuation and mean yield by quarter."""
    snapshots = read_table(spark, data_dir, "fundamentals_history")
    return sectors.compute_valuation_history(
        _load_sector_members(spark, data_dir), snapshots
    )


def sector_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market cap and weighted yield by industry, with sector and currency subtotals."""
    snapshots = read_table(spark, data_dir, "raw_fundamentals")
    return sectors.compute_industry_rollup(
        _load_sector_members(spark, data_dir), snapshots
    )


def sector_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted monthly total return index for each sector."""
    returns = histories.monthly_returns(read_table(spark, data_dir, "raw_prices"))
    return sectors.compute_return_index(_load_sector_members(spark, data_dir), returns)


def clipped_sector_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's typical P/E range after removing all outliers."""
    snapshots = read_table(spark, data_dir, "raw_fundamentals")
    return sectors.compute_clipped_pe_range(
        _load_sector_members(spark, data_dir), snapshots
    )


def approx_sector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sector medians of the valuation ratios in one pass, within a small rank error."""
    fundamentals = Models.over(spark, data_dir).stg_fundamentals
    return approx_medians(
        fundamentals, "sector", ["trailing_pe", "ev_to_ebitda", "payout_ratio"]
    )


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's multiples from the fundamentals known as of each trading day."""
    snapshots = read_table(spark, data_dir, "fundamentals_history")
    return valuation.compute_point_in_time_multiples(
        _closes(spark, data_dir), snapshots
    )


def implied_return(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Solve for the annual rate that discounts each company's future dividends to its price."""
    last_closes = histories.last_closes(read_table(spark, data_dir, "raw_prices"))
    cagr = Models.over(spark, data_dir, run_date).int_dividend_cagr
    return valuation.compute_implied_returns(last_closes, cagr)


def capped_dividend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index weights by dividends paid, capped at three times the equal weight."""
    return valuation.compute_capped_weights(
        *read_tables(spark, data_dir, "companies", "raw_fundamentals")
    )


def _totals(spark: SparkSession, data_dir: str, last_year: int) -> DataFrame:
    return histories.yearly_totals(_payments(spark, data_dir), last_year)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.dated_payments(read_table(spark, data_dir, "raw_dividends"))


def _load_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.daily_payments(read_table(spark, data_dir, "raw_dividends"))


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.daily_closes(read_table(spark, data_dir, "raw_prices"))


def _load_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_members(read_table(spark, data_dir, "companies"))
