"""Edge-case tests for the analytics queries, with hand-computed expected results."""

from datetime import date, timedelta
from itertools import accumulate
from operator import mul

from pytest import approx

from tests.awkward import bar, make_snapshot
from tests.support import closes, day, make_company_rows, yearly


def month(offset: int) -> str:
    """Return the first day of the month ``offset`` months after January 2020."""
    return f"{2020 + offset // 12}-{offset % 12 + 1:02d}-01"


def make_monthly_closes(ticker: str, prices: list[float | None]) -> list[dict]:
    return [
        bar(ticker, month(offset), price)
        for offset, price in enumerate(prices)
        if price
    ]


def make_increasing_dividends(
    ticker: str, first_year: int, last_year: int
) -> list[tuple]:
    return yearly(ticker, {year: year for year in range(first_year - 1, last_year + 1)})


# The trailing dividend is always 1. After a year at 100 the price dips twice, with a month missing.
SIGNAL_TABLES = {
    "raw_prices": make_monthly_closes("A", [100] * 13 + [50, 40, None, 50, 400]),
    "raw_dividends": [("A", "2019-12-15", 1.0), ("A", "2020-12-15", 1.0)],
}


def test_growth_streaks(answer):
    payments = (
        make_increasing_dividends("A", 2001, 2026)
        + make_increasing_dividends("B", 2002, 2025)
        + make_increasing_dividends("C", 1990, 2024)
    )
    assert answer(
        "growth_streaks",
        companies=[*make_company_rows(*"ABC"), ("D",)],
        raw_dividends=payments,
    ) == [
        ("A", 25, 30, 5, True),
        ("B", 24, 30, 6, False),
        ("C", 0, 30, 30, False),
        ("D", 0, None, None, False),
    ]


def test_regular_growth_streaks(answer):
    regular_payments = make_increasing_dividends("A", 2021, 2025)
    tables = {
        "companies": make_company_rows("A"),
        "raw_dividends": [
            *regular_payments,
            regular_payments[1],
            ("A", "2023-07-01", 9000.0),
        ],
    }
    assert answer("regular_growth_streaks", **tables) == [("A", 5, 30, 25, False)]


def test_qualifying_history(answer):
    payments = [
        row for ticker in "CFS" for row in make_increasing_dividends(ticker, 1990, 2014)
    ]
    payments += yearly("C", {2015: 1}) + yearly("F", {2015: 2014})
    payments += make_increasing_dividends("O", 2000, 2025) + make_increasing_dividends(
        "SHORT", 2002, 2025
    )
    assert answer("qualifying_history", raw_dividends=payments) == [
        ("C", 1990, 2014, 2014, "cut"),
        ("F", 1990, 2014, 2014, "frozen"),
        ("O", 2000, 2024, 2025, "ongoing"),
        ("S", 1990, 2014, 2014, "suspended"),
    ]


def test_streak_survival(answer):
    streaks = {
        "A": (2000, 2000),
        "B": (2025, 2025),
        "C": (2023, 2024),
        "D": (2023, 2025),
    }
    payments = [
        row
        for ticker, years in streaks.items()
        for row in make_increasing_dividends(ticker, *years)
    ]
    assert answer("streak_survival", raw_dividends=payments) == [
        (1, 4, 1, 1, approx(1 / 3), approx(2 / 3)),
        (2, 2, 1, 0, 0.5, approx(1 / 3)),
        (3, 1, 0, 1, 0, approx(1 / 3)),
    ]


def test_rolling_cagr(answer):
    payments = yearly("A", {2022: 1, 2024: 4, 2025: 8, 2026: 9})
    payments += yearly("B", {2024: 1, 2025: 2}) + yearly("C", {2024: 2, 2025: 1})
    assert answer("rolling_cagr", raw_dividends=payments) == [
        ("A", 2025, 1, 4, 8, 1, 1),
        ("A", 2025, 3, 1, 8, 1, 1),
        ("B", 2025, 1, 1, 2, 1, 1),
        ("C", 2025, 1, 2, 1, -0.5, 3),
    ]


def test_payment_schedule(answer):
    day_offsets = {
        "A": [0, 0, 45],
        "B": [0, 45, 91],
        "C": [0, 135],
        "D": [0, 270],
        "E": [0, 271],
        "F": [0],
    }
    payments = [
        (ticker, day(n), 1.0) for ticker in day_offsets for n in day_offsets[ticker]
    ]
    assert answer("payment_schedule", raw_dividends=payments) == [
        ("A", 2, day(45), 45, "monthly", day(90)),
        ("B", 3, day(91), 45.5, "quarterly", day(136)),
        ("C", 2, day(135), 135, "quarterly", day(270)),
        ("D", 2, day(270), 270, "half_yearly", day(540)),
        ("E", 2, day(271), 271, "yearly", day(542)),
        ("F", 1, day(0), None, None, None),
    ]


def test_special_dividends(answer):
    amounts = {
        "A": {0: 1, 370: 5, 740: 3},
        "B": {0: 1, 370: 4, 740: 3},
        "C": {0: 1, 371: 5, 741: 3},
    }
    payments = [
        (t, day(n), amount) for t in amounts for n, amount in amounts[t].items()
    ]
    assert answer("special_dividends", raw_dividends=payments * 2) == [
        ("A", day(370), 5, 2, 2, 2.5)
    ]


def test_trailing_yield_daily(answer):
    assert answer(
        "trailing_yield_daily",
        raw_prices=closes("A", {-1: 10, 0: 10, 364: 20, 365: 20}),
        raw_dividends=[("A", day(0), 1.0)] * 2,
    ) == [
        ("A", day(-1), 10, 0, 0, 0),
        ("A", day(0), 10, 2, 2, 0.2),
        ("A", day(364), 20, 2, 2, 0.1),
        ("A", day(365), 20, 0, 0, 0),
    ]


def test_yield_bands(answer):
    bars = [bar(t, f"2026-04-{n:02d}", 100.0) for t in "AB" for n in range(1, 9)]
    bars += [
        bar(t, boundary, 1.0)
        for t in "AB"
        for boundary in ("2021-05-08", "2021-05-09", "2026-05-09")
    ]
    bars += [
        bar("A", "2026-05-08", 50.0),
        bar("B", "2026-05-08", 100.0),
        bar("C", "2026-05-08", 1.0),
    ]
    payments = [(ticker, "2026-01-01", 1.0) for ticker in "AB"]
    assert answer("yield_bands", raw_prices=bars, raw_dividends=payments) == [
        ("A", 10, 0.009, 0.01, 0.011, 0.02, 0.9, "cheap"),
        ("B", 10, 0.009, 0.01, 0.01, 0.01, 0.1, "fair"),
        ("C", 1, 0, 0, 0, 0, 0, "dear"),
    ]


def test_unadjusted_yield_history(answer):
    assert answer(
        "unadjusted_yield_history",
        raw_prices=[bar("A", "2024-12-31", 40.0), bar("A", "2025-06-01", 50.0)],
        raw_dividends=[("A", "2024-12-31", 2.0), ("A", "2025-06-01", 10.0)],
    ) == [("A", 2024, 2, 40, 50, 0.05, 0.04), ("A", 2025, 10, 50, 50, 0.2, 0.2)]


def test_reinvested_income(answer):
    # The payments' adjustment weights are 0, 0.25, 0.25 and 0.5, so unadjusted prices are 80 and 30.
    payments = {
        "2020-01-02": 7.0,
        "2020-06-01": 10.0,
        "2022-01-03": 10.0,
        "2023-06-01": 10.0,
    }
    assert answer(
        "reinvested_income",
        raw_prices=[bar("A", "2020-01-02", 40.0), bar("A", "2022-01-03", 20.0)],
        raw_dividends=[
            *[("A", *payment) for payment in payments.items()],
            ("NO PRICE", day(0), 1.0),
        ],
    ) == [
        ("A", 2020, 80, 1, 10, 10, 0.125),
        ("A", 2021, 80, 1, 0, 0, 0),
        ("A", 2022, 80, approx(5 / 3), 10, 10, 0.125),
        ("A", 2023, 80, approx(5 / 3), approx(50 / 3), 10, approx(50 / 240)),
    ]


def test_period_bars(answer):
    sunday = "2024-03-31"
    monday = "2024-04-01"
    tuesday = "2024-04-02"
    bars = [
        bar("A", sunday, 1.0),
        bar("A", monday, 5.0, open=None, volume=0.5),
        bar("A", monday, 4.0),
        bar("A", tuesday, 3.0, volume=None),
    ]
    march_bar = (sunday, 1, 1, 1, 1, 1, 100)
    april_bar = (tuesday, 2, None, 5, 3, 3, 0.5)
    assert answer("period_bars", raw_prices=bars) == [
        ("A", "month", "2024-03-01", *march_bar),
        ("A", "month", monday, *april_bar),
        ("A", "quarter", "2024-01-01", *march_bar),
        ("A", "quarter", monday, *april_bar),
        ("A", "week", "2024-03-25", *march_bar),
        ("A", "week", monday, *april_bar),
        ("A", "year", "2024-01-01", tuesday, 3, 1, 5, 1, 3, 100.5),
    ]


def test_rolling_52_week_range(answer):
    assert answer(
        "rolling_52_week_range", raw_prices=closes("A", {0: 20, 363: 10, 364: 10})
    ) == [
        ("A", day(0), 20, 1, 20, 20, 0, day(0)),
        ("A", day(363), 10, 2, 20, 10, -0.5, day(0)),
        ("A", day(364), 10, 2, 10, 10, 0, day(364)),
    ]


def test_return_and_drawdown(answer):
    bars = closes("A", {0: 10, 1: 20, 2: 20, 3: 5, 4: 900, 5: 5, 6: 20, 1461: 160})
    bars += closes("B", {0: 3, 9: 3}) + closes("C", {0: 3})
    assert answer("return_and_drawdown", raw_prices=bars) == [
        ("A", 1, -0.75, day(1), day(3), day(6)),
        ("B", 0, 0, None, None, None),
    ]


def test_buy_signals_on_complete_years(answer):
    assert answer(
        "buy_signals_on_complete_years",
        companies=make_company_rows("A", "B"),
        raw_fundamentals=[make_snapshot(ticker, dividend_yield=4.0) for ticker in "AB"],
        raw_dividends=yearly("A", {2025: 4}) + yearly("B", {2025: 4, 2026: 1}),
        raw_prices=[
            bar("A", "2025-12-31", 100.01),
            bar("B", "2025-12-31", 100.0),
            bar("B", "2026-05-08", 100.0),
        ],
    ) == [("A", 4, 4, 4, True), ("B", 4, 2.5, 4, False)]


def test_monthly_signal_history(answer):
    assert answer("monthly_signal_history", **SIGNAL_TABLES)[11:] == [
        ("A", month(11), 100, 0.01, 11, None, None),
        ("A", month(12), 100, 0.01, 12, 0.01, False),
        ("A", month(13), 50, 0.02, 13, 0.01, True),
        ("A", month(14), 40, 0.025, 14, approx(0.15 / 14), True),
        ("A", month(16), 50, 0.02, 15, approx(0.175 / 15), True),
        ("A", month(17), 400, 0.0025, 16, approx(0.195 / 16), False),
    ]


def test_signal_episodes(answer):
    assert answer("signal_episodes", **SIGNAL_TABLES) == [
        ("A", month(13), month(14), 2, 0.025, 50, month(16), 50),
        ("A", month(16), month(16), 1, 0.02, 50, month(17), 400),
    ]


def test_signal_forward_returns(answer):
    assert answer("signal_forward_returns", **SIGNAL_TABLES) == [
        (2021, 3, True, 2, 4.5, 4.5, 0.5)
    ]


def test_signal_quality_screen(answer):
    payouts = {"A": 1.0, "B": 0.0, "C": 1.001, "D": None, "FLAT": 0.5}
    start_totals = dict.fromkeys(payouts, 1) | {"FLAT": 32}
    assert answer(
        "signal_quality_screen",
        companies=make_company_rows(*payouts),
        raw_fundamentals=[
            make_snapshot(t, dividend_yield=6.4, payout_ratio=p)
            for t, p in payouts.items()
        ],
        raw_dividends=[
            row
            for t in start_totals
            for row in yearly(t, {2020: start_totals[t], 2025: 32})
        ],
        raw_prices=[bar(ticker, "2025-12-31", 1000.0) for ticker in payouts],
    ) == [("Energy", "A", 100, 100, 100, 1, 2), ("Energy", "B", 100, 0, 100, 2, 2)]


def test_sector_valuation_history(answer):
    pe_ratios = [
        ("A", "2025-01-01", 99.0),
        ("A", "2025-03-31T23:59", 10.0),
        ("B", "2025-02-01", -4.0),
        ("A", "2025-04-01", 7.0),
        ("A", "2025-10-01", None),
    ]
    history = [
        make_snapshot(ticker, ts, trailing_pe=ratio) for ticker, ts, ratio in pe_ratios
    ]
    assert answer(
        "sector_valuation_history",
        companies=make_company_rows(*"AAB"),
        fundamentals_history=history,
    ) == [
        ("Energy", "2025-01-01", 2, 3, 10, 9, None),
        ("Energy", "2025-04-01", 1, 7, 10, 9, 3),
        ("Energy", "2025-10-01", 1, None, 10, 9, None),
    ]


def test_sector_industry_rollup(answer):
    snapshots = [
        make_snapshot("A", market_cap=100.0, dividend_yield=1.0, trailing_pe=10.0),
        make_snapshot("B", market_cap=300.0, dividend_yield=5.0),
        make_snapshot("C", market_cap=0.0, industry=None, trailing_pe=60.0),
    ]
    assert answer(
        "sector_industry_rollup",
        companies=make_company_rows(*"ABC"),
        raw_fundamentals=snapshots,
    ) == [
        ("currency", "USD", None, None, 3, 400, 4, 20),
        ("industry", "USD", "Energy", "Drilling", 2, 400, 4, 15),
        ("industry", "USD", "Energy", None, 1, None, None, 60),
        ("sector", "USD", "Energy", None, 3, 400, 4, 20),
    ]


def test_sector_return_index(answer):
    bars = make_monthly_closes("A", [1, 10, 5, None, 7]) + make_monthly_closes(
        "B", [2, 4, 41]
    )
    assert answer(
        "sector_return_index", companies=make_company_rows("A", "B"), raw_prices=bars
    ) == [
        ("Energy", month(1), 2, 5, 600),
        ("Energy", month(2), 1, -0.5, 300),
    ]


def test_point_in_time_valuation(answer):
    assert answer(
        "point_in_time_valuation",
        raw_prices=closes("A", {0: 80, 1: 80, 2: 80}),
        fundamentals_history=[
            make_snapshot("A", day(0)),
            make_snapshot(
                "A", f"{day(1)}T23:59:59", trailing_eps=0.0, dividend_rate=None
            ),
        ],
    ) == [
        ("A", day(0), 80, None, None, None, None),
        ("A", day(1), 80, f"{day(0)}T00:00:00", 16, 2, 0.05),
        ("A", day(2), 80, f"{day(1)}T23:59:59", None, 2, None),
    ]


def test_capped_dividend_weights(answer):
    # Capping A pushes B over the 0.3 cap as well, which leaves 0.4 for the other eight.
    market_caps = {
        "A": 72.0,
        "B": 20.0,
        **dict.fromkeys("CDEFGHIJ", 1.0),
        "YOUNG": 500.0,
    }
    assert answer(
        "capped_dividend_weights",
        companies=[
            *make_company_rows(*"ABCDEFGHIJ"),
            ("K", None, None, 25),
            ("YOUNG", None, None, 24),
        ],
        raw_fundamentals=[
            *[
                make_snapshot(ticker, market_cap=value)
                for ticker, value in market_caps.items()
            ],
            make_snapshot("K", currency="CAD"),
        ],
    ) == [
        ("A", "USD", 0.72, 0.3),
        ("B", "USD", 0.2, 0.3),
        *[(ticker, "USD", 0.01, 0.05) for ticker in "CDEFGHIJ"],
        ("K", "CAD", 1, 1),
    ]


def test_dividend_forecast(answer):
    payments = yearly("A", {2020: 1, 2021: 2, 2023: 8, 2024: 16, 2025: 32})
    payments += yearly("FOUR YEARS", dict.fromkeys(range(2022, 2027), 1))
    expected = [
        ("A", 2025 + horizon, 5, 2, approx(32 * 2**horizon)) for horizon in range(1, 6)
    ]
    assert answer("dividend_forecast", raw_dividends=payments) == expected


def test_yield_reversion_fit(answer):
    # One payment is always in the window, and each month halves the log distance from a 4% yield.
    prices = [25 / 3 ** (0.5**n) for n in range(25)]
    payment_dates = [date(2019, 12, 15) + timedelta(365 * n) for n in range(3)]
    assert answer(
        "yield_reversion_fit",
        raw_prices=make_monthly_closes("A", prices)
        + make_monthly_closes("B", prices[:24]),
        raw_dividends=[
            (ticker, d.isoformat(), 1.0) for ticker in "AB" for d in payment_dates
        ],
    ) == [("A", 24, 0.5, 1, 0.04)]


def test_sector_beta(answer):
    def make_prices(amplitude: float, months: int) -> list[float]:
        return list(
            accumulate(
                [1 + amplitude * (-1) ** n for n in range(months)], mul, initial=100.0
            )
        )

    price_params = {"A": (0.1, 24), "B": (0.05, 24), "C": (0.1, 23), "D": (0.05, 23)}
    assert answer(
        "sector_beta",
        companies=[
            *make_company_rows("A", "B"),
            ("C", None, "Utilities"),
            ("D", None, "Utilities"),
        ],
        raw_prices=[
            row
            for t, params in price_params.items()
            for row in make_monthly_closes(t, make_prices(*params))
        ],
    ) == [("Energy", "A", 24, 2, 1), ("Energy", "B", 24, 0.5, 1)]
