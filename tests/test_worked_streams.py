"""Edge-case tests for the streaming jobs, with hand-computed expected results."""

from tests.awkward import bar, make_price_update, responses, make_snapshot
from tests.support import make_company_rows


def test_stream_quality_monitor(answer):
    valid_update = make_price_update(1, "A", "2026-05-11", 1.0, "2026-05-11T00:00")
    updates = [
        valid_update,
        valid_update,
        make_price_update(2, "A", None, 1.0, "2026-05-11T05:59:59"),
        make_price_update(3, "A", None, 0.0, "2026-05-11T06:00"),
        make_price_update(4, "A", None, None, "2026-05-11T06:00", withdrawn=True),
    ]
    assert answer("stream_quality_monitor", price_updates=updates) == [
        ("2026-05-10T06:00:00", 3, 2, 0, 0, 1, "error"),
        ("2026-05-10T12:00:00", 5, 4, 1, 1, 1, "error"),
        ("2026-05-10T18:00:00", 5, 4, 1, 1, 1, "error"),
        ("2026-05-11T00:00:00", 5, 4, 1, 1, 1, "error"),
        ("2026-05-11T06:00:00", 2, 2, 1, 1, 0, "pass"),
    ]


def test_stream_extract_gate(answer):
    # The response bodies, including the malformed ones, are synthetic.
    raw_responses = [
        *responses(1, "A", info='{"officers": {"a": 1, "a": 2}}') * 2,
        (4, "A", "info", "2026-06-06T09:00", "timeout", None),
        (5, "A", "prices", "2026-06-06T07:00", None, "[]"),
        *responses(6, "B", prices='[{"Close": 1}],"end of document"'),
        *responses(9, "UNLISTED"),
    ]
    assert answer(
        "stream_extract_gate",
        companies=make_company_rows(*"ABC"),
        vendor_responses=raw_responses,
    ) == [
        ("A", 5, 1, 3, "2026-06-06T08:00:00"),
        ("B", 3, 1, 2, None),
    ]


def test_stream_annual_dividends(answer):
    stored = [("A", "2025-03-01", 1.0)] * 2 + [
        ("A", "2025-12-31", 4.0),
        ("A", "2024-03-01", 8.0),
    ]
    updates = [
        (2, "A", "2025-03-01T12:00", 0.5, False, "2026-05-12"),
        (3, "A", "2025-03-01", 9.0, False, "2026-05-11"),
        (4, "A", "2024-03-01", 0.0, False, "2026-05-12"),
        (5, "A", "2026-01-01", None, True, "2026-05-12"),
    ]
    assert answer(
        "stream_annual_dividends", raw_dividends=stored, dividend_updates=updates
    ) == [
        ("A", 2025, 1, 6, 4.5, 2),
        ("A", 2026, 1, 0, 0, 0),
    ]


def test_stream_rate_changes(answer):
    rates = {2021: 1.0, 2022: 1.0, 2023: None, 2024: 2.0, 2025: 0.0}
    history = [
        make_snapshot("A", f"{year}-01-01", dividend_rate=rate)
        for year, rate in rates.items()
    ]
    assert answer("stream_rate_changes", fundamentals_history=history * 2) == [
        ("A", "2024-01-01T00:00:00", "2022-01-01T00:00:00", 1, 2, "raise"),
        ("A", "2025-01-01T00:00:00", "2024-01-01T00:00:00", 2, 0, "cut"),
    ]


def test_stream_payment_yields(answer):
    prices = [
        ("A", 10.0, "2026-05-12"),
        ("A", 20.0, "2026-05-13"),
        ("A", 40.0, "2026-05-13T00:00:00.000001"),
        ("B", 50.0, "2026-05-11"),
        ("C", 80.0, "2026-05-10T23:59:59.999999"),
    ]
    assert answer(
        "stream_payment_yields",
        dividend_updates=[
            (n, t, "2026-05-11", 1.0, False, "2026-05-12") for n, t in enumerate("ABC")
        ],
        price_updates=[
            make_price_update(n, t, "2026-05-11", *rest)
            for n, (t, *rest) in enumerate(prices)
        ],
    ) == [
        (0, "A", "2026-05-11", 1, 20, 0.05),
        (1, "B", "2026-05-11", 1, 50, 0.02),
        (2, "C", "2026-05-11", 1, None, None),
    ]


def test_stream_buy_signals(answer):
    assert answer(
        "stream_buy_signals",
        companies=make_company_rows("A"),
        raw_fundamentals=[make_snapshot("A", dividend_rate=4.0)],
        raw_dividends=[("A", "2025-06-01", 4.0)],
        raw_prices=[bar("A", "2025-12-31", 100.0)],
        price_updates=[
            make_price_update(1, "A", "2026-05-08T23:59", 10.0, "2026-05-11"),
            make_price_update(2, "A", "2026-05-09", 50.0, "2026-05-12"),
            make_price_update(3, "A", "2026-05-09", 80.0, "2026-05-11"),
            make_price_update(4, "A", "2026-05-09", 10.0, "2026-05-13", withdrawn=True),
            make_price_update(5, "A", "2026-05-10", 100.0, "2026-05-11"),
        ],
    ) == [("A", "2026-05-09", 3, 80, 0.05, 0.04, 2)]
