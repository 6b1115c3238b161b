"""Edge-case tests for data quality checks, audits and reports, with hand-computed results."""

import json

import pytest

from tests.awkward import bar, responses, make_snapshot
from tests.support import closes, day, make_company_rows, collect_sorted_rows, yearly
from yieldmill.quality.reconciliation import compare_extractions


def test_check_not_null(answer):
    assert answer(
        "check_not_null",
        companies=[("A", "", " ", None)],
        raw_prices=[bar("A", None, 1.0, volume=None), bar("A", None, 0.0)],
        raw_dividends=[("A", None, 1.0)] * 2,
        raw_fundamentals=[
            make_snapshot("A", long_name=None),
            make_snapshot("UNLISTED", currency=None),
        ],
    ) == [
        ("stg_dividends", "dividend_date", "A", None),
        ("stg_dividends", "dividend_date", "A", None),
        ("stg_fundamentals", "consecutive_years", "A", "2026-05-09"),
        ("stg_prices", "price_date", "A", None),
        ("stg_prices", "volume", "A", None),
    ]


def test_check_unique(answer):
    actual = answer(
        "check_unique",
        companies=make_company_rows("A", "A", "a", None, None),
        raw_fundamentals=[make_snapshot("A"), make_snapshot("a")],
    )
    marts = ["mart_company_overview", "mart_dividend_growth", "mart_valuation"]
    assert actual == [
        (relation, "ticker", "A", 2) for relation in [*marts, "stg_fundamentals"]
    ]


def test_check_accepted_sectors(answer):
    sectors = ["Energy", "energy", "Energy ", "Energy ", None]
    companies = [("A", None, sector) for sector in sectors] + [
        ("NO SNAPSHOT", None, "Odd")
    ]
    actual = answer(
        "check_accepted_sectors",
        companies=companies,
        raw_fundamentals=[make_snapshot("A")],
    )
    assert actual == [("Energy ", 2), ("energy", 1)]


def test_check_value_ranges(answer):
    metrics = {"A": (0.0, 0.0), "B": (2.0, None), "C": (2.01, -1.0), "D": (-0.01, 1.0)}
    snapshots = [
        make_snapshot(t, payout_ratio=p, dividend_yield=y)
        for t, (p, y) in metrics.items()
    ]
    assert answer(
        "check_value_ranges",
        companies=make_company_rows(*metrics),
        raw_fundamentals=snapshots,
    ) == [
        (
            "stg_fundamentals",
            "current_dividend_yield",
            "not_negative",
            "error",
            "C",
            -0.01,
        ),
        ("stg_fundamentals", "payout_ratio", "between_values", "warn", "C", 2.01),
        ("stg_fundamentals", "payout_ratio", "between_values", "warn", "D", -0.01),
    ]


def test_ticker_freshness(answer):
    last_dates = {
        "A": "2026-05-02",
        "B": "2026-05-01",
        "C": "2026-04-09",
        "D": "2026-04-08",
    }
    bars = [bar(ticker, day, 1.0) for ticker, day in last_dates.items()] + [
        bar("E", "2026-05-10", 1.0)
    ]
    assert answer(
        "ticker_freshness", companies=make_company_rows(*"ABCDE"), raw_prices=bars
    ) == [
        ("A", last_dates["A"], 1, 7, "pass"),
        ("B", last_dates["B"], 1, 8, "warn"),
        ("C", last_dates["C"], 1, 30, "warn"),
        ("D", last_dates["D"], 1, 31, "error"),
        ("E", None, None, None, "error"),
    ]


def test_price_gaps(answer):
    bars = closes("A", dict.fromkeys([0, 7, 15, 45, 76], 1)) + closes(
        "B", {10: 1, 12: 1, 13: 0}
    )
    assert answer("price_gaps", raw_prices=bars) == [
        ("A", day(7), day(15), 8, 2, "warn"),
        ("A", day(15), day(45), 30, 0, "warn"),
        ("A", day(45), day(76), 31, 0, "error"),
    ]


def test_price_spikes(answer):
    bars = closes("A", dict(enumerate([500, 1, 10, 1, 11, 1, 12])))
    assert answer("price_spikes", raw_prices=bars) == [
        ("A", day(4), 11, 1, 1, "up"),
        ("A", day(5), 1, 11, 12, "down"),
    ]


def test_feed_coverage(answer):
    assert answer(
        "feed_coverage",
        companies=make_company_rows("A", "B", "C", "C", None),
        raw_prices=[("A",), ("A",), ("B",), ("a",)],
        raw_dividends=[("A",)],
        raw_fundamentals=[make_snapshot("A")],
    ) == [
        ("A", 1, 2, 1, 1, "complete"),
        ("B", 1, 1, 0, 0, "partial"),
        ("C", 2, 0, 0, 0, "no_data"),
        ("a", 0, 1, 0, 0, "unlisted"),
    ]


def test_repeated_series_keys(answer):
    assert answer(
        "repeated_series_keys",
        raw_prices=[
            bar("A", day(0), 2.0),
            bar("A", f"{day(0)}T12:00", 2.0),
            bar("A", day(0), -1.0),
        ],
        raw_dividends=[("A", day(0), None), ("A", None, 1.0)] * 2
        + [("A", day(1), 1.0)],
    ) == [
        ("raw_dividends", "A", day(0), 2, 1, None, None),
        ("raw_prices", "A", day(0), 3, 3, -1, 2),
    ]


def test_raw_column_profile(answer):
    payments = [("A", None, amount) for amount in (0.0, -0.0, -2.0, 6.0, 6.0, None)]
    amount_profile, *other_profiles = answer(
        "raw_column_profile", raw_dividends=payments
    )
    assert amount_profile == ("raw_dividends", "amount", 6, 1, 2, 1, 3, -2, 6, 2)
    assert [row[2:] for row in other_profiles] == [
        (0, 0, 0, 0, 0, None, None, None)
    ] * 19


def test_vendor_field_drift(answer):
    # The response bodies are synthetic.
    prices = '[{"Close": 1, "Close": "1"}, {"Close": 2.5}, {}, 7, {"close": null}]'
    raw_responses = (
        responses(1, "A", prices, info='{"officers": {"a": 1, "a": 2}, "ok": true}') * 2
    )
    assert answer("vendor_field_drift", vendor_responses=raw_responses) == [
        ("info", "officers", "object", 1, 1, 1),
        ("info", "ok", "boolean", 1, 1, 1),
        ("prices", "Close", "number", 1, 1, 0.25),
        ("prices", "Close", "string", 1, 1, 0.25),
        ("prices", "close", "null", 1, 1, 0.25),
    ]


def test_extract_reconciliation(answer):
    body = json.dumps(
        [{"Date": day(n), "Close": close} for n, close in {1: 10, 2: 20, 4: 5}.items()]
    )
    assert answer(
        "extract_reconciliation",
        companies=make_company_rows("A"),
        raw_prices=closes("A", dict.fromkeys([0, 1, 2, 3, 5], 10)),
        vendor_responses=responses(1, "A", body),
    ) == [("A", 1, 1, 1, 1, 1.5)]


def test_reconciliation_prunes_stored_history_before_shuffle(table, shuffled_rows):
    history = dict.fromkeys(range(2000), 10)
    stored_df = table("raw_prices", *closes("A", history), *closes("B", history))
    new_df = table(
        "raw_prices", *closes("A", {360: 10, 400: 20}), *closes("B", {1999: 5, 2000: 5})
    )
    actual = []
    assert (
        shuffled_rows(
            lambda: actual.extend(
                collect_sorted_rows(compare_extractions(stored_df, new_df))
            )
        )
        < 500
    )
    assert actual == [("A", 1, 1, 0, 39, 1.5), ("B", 0, 1, 1, 0, 0.5)]


def test_vendor_metric_reconciliation(answer):
    metrics = {"dividend_yield": 4.3, "fifty_two_week_high": 111.0}
    assert answer(
        "vendor_metric_reconciliation",
        raw_fundamentals=[
            make_snapshot(ticker, f"{day(365)}T10:00", **metrics) for ticker in "AB"
        ],
        raw_prices=closes("A", {0: 900, 1: 100, 365: 50, 366: 900}),
        raw_dividends=[("A", day(n), 1.0) for n in (0, 1, 365, 366)],
    ) == [("A", 4.3, 4, False, 111, 100, True), ("B", 4.3, None, None, 111, None, None)]


def test_company_list_repairs(answer):
    assert answer(
        "company_list_repairs",
        companies=[
            ("\taaa\n", None, "Energy"),
            ("bb", None, "\u00a0ENERGY\t"),
            ("A AA", None, "Oil"),
        ],
        raw_fundamentals=[
            make_snapshot("AAA"),
            make_snapshot("BB"),
            make_snapshot("Bb"),
        ],
    ) == [
        ("sector", "bb", "\u00a0ENERGY\t", "Energy"),
        ("ticker", "\taaa\n", "\taaa\n", "AAA"),
    ]


def test_key_findings(answer):
    totals = {"A": 1, "B": 32, "C": 32, "D": 243, "E": 1, "F": 1}
    assert answer(
        "key_findings",
        companies=[*make_company_rows(*"ABCDDE"), ("F", None, None)],
        raw_fundamentals=[
            make_snapshot(ticker, dividend_yield=3.0) for ticker in totals
        ],
        raw_dividends=[
            row
            for t, total in totals.items()
            for row in yearly(t, {2020: 1, 2025: total})
        ],
        raw_prices=[bar("A", "2025-12-31", 50.0)],
    ) == [
        ("growers", 1, "D", 200),
        ("growers", 2, "B", 100),
        ("growers", 3, "C", 100),
        ("growers", 4, "A", 0),
        ("growers", 5, "E", 0),
        ("sectors", 1, "Energy", 5),
        ("signals", 1, "A", 50),
    ]


def test_sector_members(answer):
    assert answer(
        "sector_members",
        companies=[*make_company_rows("a", "B", "B"), ("B", None, None)],
        raw_fundamentals=[make_snapshot("a"), make_snapshot("B")],
    ) == [("Energy", "B", 1, 2), ("Energy", "a", 2, 1), (None, "B", 1, 1)]


def test_declared_rules_run(answer):
    actual = answer(
        "declared_rules_run",
        companies=make_company_rows("A", "A", "A"),
        raw_prices=[bar("A", "2026-06-08", 10.0, volume=-0.4), bar("A", None, 1.0)],
        raw_dividends=[("A", "2026-04-30T23:59:59.5", 1.0)],
        raw_fundamentals=[make_snapshot("A", "2026-04-15", currency="usd")],
    )
    assert {name: tuple(result) for name, _, _, *result in actual} == {
        "list_key": (1, None, "error"),
        "volume_sign": (0, None, "pass"),
        "payment_amount": (0, None, "pass"),
        "bar_date": (1, None, "warn"),
        "home_currency": (1, None, "warn"),
        "yield_range": (0, None, "pass"),
        "prices_fresh": (None, 7 * 86_400, "pass"),
        "dividends_fresh": (None, pytest.approx(45 * 86_400 + 0.5, abs=1e-6), "warn"),
        "fundamentals_fresh": (None, 61 * 86_400, "error"),
    }
