"""Entry points that fit the models on the tables in a data directory.

Models are saved to ``location``, which defaults to a new shared temporary directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmill.analytics.signals import compute_monthly_signals
from yieldmill.learning import (
    comovement,
    cut_risk,
    portfolio,
    regressions,
    sector_labels,
    styles,
)
from yieldmill.models import histories
from yieldmill.models.relations import Models
from yieldmill.settings import RUN_DATE, last_complete_year
from yieldmill.sources.company_list import sector_members
from yieldmill.sources.tables import read_table, read_tables
from yieldmill.storage.workspace import new_temp_path


def dividend_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project each company's dividend trend five years ahead."""
    last_year = last_complete_year(run_date)
    payments = histories.dated_payments(read_table(spark, data_dir, "raw_dividends"))
    return regressions.fit_dividend_trends(
        histories.yearly_totals(payments, last_year), last_year
    )


def yield_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether and how fast each company's yield mean-reverts, as the signal assumes."""
    monthly = compute_monthly_signals(
        *read_tables(spark, data_dir, "raw_prices", "raw_dividends")
    )
    return regressions.fit_yield_reversion(monthly)


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the beta of each company's monthly returns against the rest of its sector."""
    return regressions.fit_sector_betas(
        _load_sector_members(spark, data_dir), _load_monthly_returns(spark, data_dir)
    )


def fair_pe_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Estimate each company's fair price-earnings ratio from its sector, growth and payout."""
    return regressions.fair_pe(
        _load_sector_members(spark, data_dir),
        read_table(spark, data_dir, "raw_fundamentals"),
        Models.over(spark, data_dir, run_date).int_dividend_cagr,
        location or new_temp_path(spark, "fair-pe"),
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three sector peers whose returns are most correlated with each company's."""
    return comovement.find_correlated_members(
        _load_sector_members(spark, data_dir), _load_monthly_returns(spark, data_dir)
    )


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest valuation peers across the whole market."""
    features = styles.build_style_features(
        read_table(spark, data_dir, "raw_fundamentals")
    )
    return styles.find_nearest_peers(features)


def company_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster companies into six styles by valuation, yield and payout."""
    features = styles.build_style_features(
        read_table(spark, data_dir, "raw_fundamentals")
    )
    return styles.cluster_by_style(features, location or new_temp_path(spark, "styles"))


def dividend_cut_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    location: str | None = None,
) -> DataFrame:
    """Backtest each company's dividend cut risk in the last complete year, as of a year earlier."""
    last_year = last_complete_year(run_date)
    tables = read_tables(spark, data_dir, "raw_dividends", "fundamentals_history")
    return cut_risk.backtest(
        *tables, last_year - 1, location or new_temp_path(spark, "cut-model")
    )


def sector_label_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict each company's sector from vendor labels, even if it is not on the company list."""
    tables = read_tables(spark, data_dir, "companies", "raw_fundamentals")
    return sector_labels.predict_sectors(
        *tables, location or new_temp_path(spark, "sector-model")
    )


def income_portfolio_weights(
    spark: SparkSession,
    data_dir: str,
    target_yield_pct: float = portfolio.TARGET_YIELD_PCT,
    sector_limit: float = portfolio.SECTOR_LIMIT,
) -> DataFrame:
    """Compute minimum-variance weights at a target yield for companies with a buy signal."""
    signals = Models.over(spark, data_dir).mart_buy_signals
    returns = _load_monthly_returns(spark, data_dir)
    return portfolio.build_income_portfolio(
        signals, returns, target_yield_pct, sector_limit
    )


def _load_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_members(read_table(spark, data_dir, "companies"))


def _load_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.monthly_returns(read_table(spark, data_dir, "raw_prices"))
