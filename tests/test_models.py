"""Test the warehouse models against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.awkward import bar, make_snapshot
from tests.support import collect_sorted_rows, write_tables
from yieldmill.models import queries
from yieldmill.models.relations import Models
from yieldmill.settings import RUN_DATE


@pytest.fixture
def models(table):
    def build_models(run_date: date = RUN_DATE, **tables) -> Models:
        return Models(lambda name: table(name, *tables.get(name, [])), run_date)

    return build_models


def yearly(ticker: str, totals: dict[int, float]) -> list[tuple]:
    return [(ticker, f"{year}-03-01", total) for year, total in totals.items()]


def make_company_rows(*tickers: str, sector: str = "Energy") -> list[tuple]:
    return [(ticker, "Listed name", sector, 30) for ticker in tickers]


def test_staging_takes_sector_years_and_fallback_name_from_company_list(models):
    staged_df = models(
        companies=make_company_rows("AAA", "BBB"),
        raw_fundamentals=[
            make_snapshot("AAA"),
            make_snapshot("BBB", long_name=None),
            make_snapshot("aaa"),
        ],
    ).stg_fundamentals
    columns = "company_name", "sector", "consecutive_years", "current_dividend_yield"
    assert collect_sorted_rows(staged_df, *columns) == [
        ("AAA Inc", "Energy", 30, 0.09),
        ("Listed name", "Energy", 30, 0.09),
    ]


def test_yoy_growth_skips_missing_years_but_cagr_requires_exact_years(models):
    dividends = yearly("AAA", {2015: 1.0, 2020: 2.0, 2025: 4.0, 2026: 1.1})
    dividends += yearly("BBB", {2020: 1.0})
    warehouse = models(raw_dividends=dividends)
    growth_df = warehouse.int_annual_dividends.filter("ticker = 'AAA'")
    assert collect_sorted_rows(
        growth_df, "dividend_year", "prior_year_dividend", "yoy_growth_pct"
    ) == [
        (2015, None, None),
        (2020, 1.0, 100.0),
        (2025, 2.0, 100.0),
        (2026, 4.0, -72.5),
    ]
    assert collect_sorted_rows(warehouse.int_dividend_cagr) == [
        ("AAA", 4.0, 2.0, 1.0, 0.148698, 0.148698),
        ("BBB", None, 1.0, None, None, None),
    ]
    earlier_cagr_df = models(
        date(2021, 1, 1), raw_dividends=dividends
    ).int_dividend_cagr
    assert collect_sorted_rows(earlier_cagr_df)[0] == (
        "AAA",
        2.0,
        1.0,
        None,
        0.148698,
        None,
    )


def test_rolling_yield_averages_last_five_years_with_prices(models):
    totals = {
        2019: 1.0,
        2020: 2.0,
        2021: 3.0,
        2023: 3.0,
        2024: 4.0,
        2025: 5.0,
        2026: 1.0,
    }
    closes = {
        2020: 100.0,
        2021: 100.0,
        2023: 80.0,
        2024: 100.0,
        2025: 90.0,
        2026: 110.0,
    }
    bars = [bar("AAA", f"{year}-05-01", close) for year, close in closes.items()]
    bars.append(bar("AAA", "2020-01-02", 7.0))
    warehouse = models(raw_dividends=yearly("AAA", totals), raw_prices=bars)
    history_df = warehouse.int_yield_history
    assert collect_sorted_rows(
        history_df, "dividend_year", "dividend_yield", "yield_5y_rolling_avg"
    ) == [
        (2020, 0.02, 0.02),
        (2021, 0.03, 0.025),
        (2023, 0.0375, 0.029167),
        (2024, 0.04, 0.031875),
        (2025, 0.055556, 0.036611),
        (2026, 0.009091, 0.034429),
    ]
    assert collect_sorted_rows(
        warehouse.market_summary, "current_price", "average_yield"
    ) == [(110.0, 0.034429)]


def test_recent_growth_uses_last_five_yoy_changes(models):
    totals = {
        2019: 1.0,
        2020: 100.0,
        2021: 98.0,
        2022: 98.0,
        2023: 196.0,
        2024: 245.0,
        2025: 49.0,
    }
    growth_df = models(
        companies=make_company_rows("AAA", "BBB"),
        raw_fundamentals=[make_snapshot("AAA"), make_snapshot("BBB")],
        raw_dividends=yearly("AAA", totals) + yearly("BBB", {2024: 1.0}),
    ).mart_dividend_growth
    assert collect_sorted_rows(growth_df, "ref_year", *growth_df.columns[-4:]) == [
        (2024, None, None, None, None),
        (2025, 8.6, -80.0, 100.0, 2),
    ]


def test_buy_signal_requires_yield_strictly_above_average(models):
    yields = {"ABOVE": 5.0, "EQUAL": 4.0, "UNKNOWN": None, "NOTHING": 2.0}
    signals_df = models(
        companies=make_company_rows(*yields),
        raw_fundamentals=[
            make_snapshot(ticker, dividend_yield=y) for ticker, y in yields.items()
        ],
        raw_prices=[bar(ticker, "2025-12-31", 90.0) for ticker in yields],
        raw_dividends=[
            (t, "2025-03-01", 1e-9 if t == "NOTHING" else 3.6) for t in yields
        ],
    ).mart_buy_signals
    assert collect_sorted_rows(
        signals_df, "ticker", "yield_premium_pct", "pct_off_52w_high"
    ) == [
        ("ABOVE", 25.0, -0.25),
        ("NOTHING", None, -0.25),
    ]


def test_valuation_compares_pe_with_interpolated_sector_median(models):
    pe_ratios = {
        "A": 10.0,
        "B": None,
        "C": 20.0,
        "D": 31.0,
        "E": 40.0,
        "X": -8.0,
        "Y": 8.0,
    }
    valuation_df = models(
        companies=make_company_rows(*"ABCDE")
        + make_company_rows("X", "Y", sector="Utilities"),
        raw_fundamentals=[
            make_snapshot(ticker, trailing_pe=pe) for ticker, pe in pe_ratios.items()
        ],
    ).mart_valuation
    actual = collect_sorted_rows(
        valuation_df,
        "ticker",
        "sector_median_pe",
        "pe_vs_sector_pct",
        "below_sector_median_pe",
    )
    assert actual[:2] == [("A", 25.5, -0.6078, True), ("B", 25.5, None, None)]
    assert actual[-2:] == [("X", 0.0, -math.inf, True), ("Y", 0.0, math.inf, False)]


def test_valuation_mart_is_sorted_by_unrounded_pe(
    spark, every_group_is_large, tmp_path
):
    pe_ratios = {"NONE": None, **{f"T{i:02d}": 20.004 - i / 1e4 for i in range(30)}}
    data_dir = write_tables(
        tmp_path,
        companies=make_company_rows(*pe_ratios)
        + make_company_rows("LOST", sector=None),
        raw_fundamentals=[
            make_snapshot(t, trailing_pe=pe)
            for t, pe in {**pe_ratios, "LOST": 1.0}.items()
        ],
    )
    ordered_tickers = [
        row.ticker for row in queries.mart_valuation(spark, data_dir).collect()
    ]
    assert ordered_tickers == [*reversed(pe_ratios), "LOST"]


@pytest.mark.parametrize(
    "query, column, descending",
    [
        (queries.mart_company_overview, "sector", False),
        (queries.mart_dividend_growth, "cagr_5y_pct", True),
        (queries.mart_sectors, "company_count", True),
        (queries.mart_buy_signals, "yield_premium_pct", True),
    ],
)
def test_marts_are_sorted_with_nulls_last(
    spark, awkward_dir, query, column, descending
):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))
