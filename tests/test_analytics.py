"""Tests for analytics with no reference SQL: quantile sketches and numerical root finding."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_sorted_rows, get_reference_rows
from yieldmill.analytics import queries
from yieldmill.analytics.valuation import compute_implied_returns


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + error) * len(values) + 1


def present_value(dividend: float, growth: float, rate: float) -> float:
    factor = (1 + growth) / (1 + rate)
    return dividend * (
        sum(factor**t for t in range(1, 11)) + factor**10 * 1.02 / (rate - 0.02)
    )


def test_approx_sector_medians_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in get_reference_rows("stg_fundamentals", data_dir):
        for metric in ("trailing_pe", "ev_to_ebitda", "payout_ratio"):
            if row[metric] is not None:
                values[row["sector"], metric].append(row[metric])
    medians = queries.approx_sector_medians(spark, data_dir).collect()
    assert len(medians) == len(values)
    for sector, metric, count, median in medians:
        assert count == len(values[sector, metric])
        assert_approx_quantile(median, values[sector, metric], 0.5, error=0.01)


def test_approx_yield_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in get_reference_rows("trailing_yield_daily", data_dir):
        if row["trailing_yield"] > 0:
            values[row["price_date"].replace(day=1)].append(row["trailing_yield"])
    actual = defaultdict(list)
    percentiles = queries.approx_yield_quantiles(spark, data_dir).collect()
    for month, percentile, count, estimate in sorted(percentiles):
        assert count == len(values[month])
        assert_approx_quantile(estimate, values[month], percentile / 100, error=0.002)
        actual[month].append(estimate)
    assert actual.keys() == values.keys()
    assert all(
        len(estimates) == 5 and estimates == sorted(estimates)
        for estimates in actual.values()
    )


def test_present_value_at_implied_return_equals_price(spark, data_dir):
    expected = sorted(
        (row["ticker"], row["current_price"], row["dividend_cagr_5y"])
        for row in get_reference_rows("market_summary", data_dir)
        if row["price_as_of"] and row["dividend_cagr_5y"] is not None
    )
    returns_df = queries.implied_return(spark, data_dir)
    assert (
        collect_sorted_rows(returns_df, "ticker", "current_price", "growth") == expected
    )
    for _, price, dividend, growth, rate in returns_df.collect():
        assert present_value(dividend, growth, rate) == pytest.approx(price, rel=1e-9)


@pytest.mark.parametrize(
    "price, rate", [(34.0, 0.05), (1.02e-6, 1e6 + 0.02), (1.02e9, 0.02 + 1e-9)]
)
def test_implied_return_matches_gordon_model_for_constant_growth(spark, price, rate):
    prices_df = spark.createDataFrame(
        [("A", price)], "ticker string, current_price double"
    )
    growth_df = spark.createDataFrame(
        [("A", 1.0, 0.02)],
        "ticker string, annual_dividend_current double, dividend_cagr_5y double",
    )
    assert compute_implied_returns(
        prices_df, growth_df
    ).first().implied_return == pytest.approx(rate, rel=1e-12)


def test_lookbacks_and_min_years_are_configurable(spark, awkward_dir):
    signals_df = queries.buy_signals_by_lookback(
        spark, awkward_dir, lookbacks=[2], min_years=41
    )
    assert collect_sorted_rows(signals_df) == [("FLAT", 2, 2, 0.02, 0.02, 1.0, False)]
