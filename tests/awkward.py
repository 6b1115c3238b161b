"""A small dataset covering the edge cases the jobs must handle.

All companies, figures and malformed responses are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

BASE_TICKERS = ("AAA", "BBB", "CCC", "DDD", "ÉÉÉ")


def bar(ticker, day, close, **overrides) -> dict:
    """Build an OHLCV bar with all prices set to ``close``, then apply ``overrides``."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {"ticker": ticker, "date": day, **prices, "volume": 100.0, **overrides}


def make_snapshot(ticker, extracted_at="2026-05-09T10:00", **overrides) -> dict:
    """Build a fundamentals snapshot with typical values, then apply ``overrides``."""
    defaults = {
        "long_name": f"{ticker} Inc",
        "sector": "Fuels",
        "industry": "Drilling",
        "market_cap": 1e9,
        "trailing_pe": 20.0,
        "price_to_book": 2.0,
        "enterprise_to_ebitda": 10.0,
        "payout_ratio": 0.5,
        "dividend_yield": 9.0,
        "dividend_rate": 4.0,
        "trailing_eps": 5.0,
        "book_value": 40.0,
        "fifty_two_week_high": 120.0,
        "currency": "USD",
    }
    return {"ticker": ticker, "extracted_at": extracted_at, **defaults, **overrides}


def make_price_update(
    update_id, ticker, day, close, fetched_at, withdrawn=False, **overrides
) -> dict:
    metadata = {
        "update_id": update_id,
        "withdrawn": withdrawn,
        "fetched_at": fetched_at,
    }
    return {**bar(ticker, day, close, **overrides), **metadata}


def responses(first_id, ticker, prices="[]", dividends="[]", info="{}") -> list[tuple]:
    """Build one successful vendor response per feed."""
    feeds = {"prices": prices, "dividends": dividends, "info": info}
    return [
        (first_id + offset, ticker, feed, "2026-06-06T08:00", None, body)
        for offset, (feed, body) in enumerate(feeds.items())
    ]


def build_edge_case_tables() -> dict[str, list]:
    return {
        "companies": _companies(),
        "company_list_lines": [
            (3 * i, line) for i, line in enumerate(_COMPANY_LIST_LINES, start=1)
        ],
        "raw_prices": _prices(),
        "raw_dividends": _dividends(),
        "raw_fundamentals": _fundamentals(),
        "fundamentals_history": _fundamentals_history(),
        "price_updates": _price_updates(),
        "dividend_updates": _dividend_updates(),
        "vendor_responses": _responses(),
        "stock_splits": _SPLITS,
    }


# Splits known before extraction, then corrected, withdrawn, announced, duplicate or invalid ones.
_SPLITS = [
    (1, "AAA", "2020-06-01", 2.0, False, "2026-05-09T23:00"),
    (2, "BBB", "2021-06-01T16:00", 0.1, False, "2026-05-09"),
    (3, "CCC", "2026-06-06T23:00", 4.0, False, "2026-05-09"),
    (4, "CCC", "2026-06-07", 5.0, False, "2026-05-09"),
    (6, "AAA", "2020-06-01", 3.0, False, "2026-05-20"),
    (5, "AAA", "2020-06-01", 7.0, False, "2026-05-20"),
    (7, "BBB", "2021-06-01", 0.1, True, "2026-05-21"),
    *[(8, "AAA", "2026-05-25", 1.05, False, "2026-05-22")] * 2,
    (9, "DDD", None, 2.0, False, "2026-05-22"),
    (10, "AAA", "2020-06-01", 0.0, False, "2026-05-23"),
    (11, "DDD", "2022-01-01", 2.0, False, "2026-06-07"),
]

_COMPANY_LIST_LINES = [
    "ticker,company_name,sector,consecutive_years",
    ",No Ticker,Energy,30",
    'AAA,"Alpha, ""the first""",Energy,+031',
    "",
    "AAA,Alpha,Utilities,31",
    "CUT,Cut Off,Energy,",
    '"BBB","",Energy,"40"',
    "CCC,Gamma,Energy,40",
    "DDD,Delta,Energy,31.5",
    "DDD,Delta,Energy, 31",
    "DDD,Delta,Energy,99999999999",
    "DDD,Delta,Energy,٣١",
    'DDD,De"lta,Energy,31',
    'DDD,"Delta"x,Energy,31',
    "DDD,Delta,Energy",
    "DDD,Delta,Energy,31,",
    "NEW,Newcomer,,-2147483648",
    "VOID,,,",
    'LONG,"' + 'a""' * 5000 + '",Energy,25',
]


def _companies() -> list[tuple]:
    return [
        ("AAA", "Alpha", "Energy", 40),
        ("AAA", "Alpha", "Energy", 40),
        ("AAA", "Alpha", "Utilities", 12),
        ("BBB", None, "Energy", 25),
        ("CCC", "Gamma", "Energy", 40),
        ("DDD", "Delta", "energy ", None),
        ("ÉÉÉ", "Épsilon", None, 24),
        ("FLAT", "Flat", "Utilities", 2147483647),
        ("TINY", "Tiny", "Materials", -2147483648),
        ("ZERO", "Zero", "Materials", 30),
        ("MINUS", "Minus", "Materials", 30),
        ("UNDATED", "Undated", "Financials", 30),
        ("aaa", "Lower", "Energy", 30),
        ("VOID", None, None, None),
        ("CUT", "Cut Off", "Energy", 30),
        (None, "Nameless", "Energy", 30),
        (None, None, None, None),
    ]


def _prices() -> list[dict]:
    rng, bars = random.Random(1), []
    for ticker in BASE_TICKERS:
        day, close = datetime(2019, 1, 2), 80.0
        while day < datetime(2026, 5, 9):
            if not (ticker == "CCC" and day.year == 2023):
                bars.append(bar(ticker, day, close))
            day += timedelta(days=rng.choice([1, 7, 7, 8, 14, 30, 31]))
            close = round(close * rng.uniform(0.95, 1.055), 2)
    bars += [
        bar("FLAT", datetime(y, m, 28), 50.0)
        for y in range(2021, 2026)
        for m in range(1, 13)
    ]
    return bars + [
        *[bar("AAA", "2026-05-08", 90.0)] * 40,
        bar("AAA", "2026-05-08T23:59:59.999999", 89.0, volume=2.5),
        bar("AAA", "2026-05-08", 90.0, volume=None, open=None),
        bar("AAA", None, 9999.0, volume=3.5),
        bar("BBB", "2024-02-29", 9000.0, high=1.0),
        bar("BBB", "2022-07-04", 0.5, volume=-2.5),
        bar("BBB", "2026-05-08", 0.0, low=-0.0, volume=0.0),
        bar("BBB", "2026-05-07", -1.0, low=0.0),
        bar("BBB", None, None),
        bar("DDD", "2026-05-10T06:00:00.250", 70.0),
        # Midnight on this date doesn't exist in the test session's time zone (DST gap).
        bar("DDD", "2018-11-04", 75.0),
        bar("TINY", "2025-12-31", 1e7),
        bar("UNDATED", None, 5.0),
        bar("UNDATED", None, 6.0),
        bar("ROCKET", "1969-12-30T12:00", 0.001),
        bar("ROCKET", "1969-12-31T12:00", 1000.0),
    ]


def _dividends() -> list[tuple]:
    quarterly_dividends = [
        (
            ticker,
            datetime(year, month, 15),
            round(0.1 * (1.04 + i / 200) ** (year - 1990), 4),
        )
        for i, ticker in enumerate(BASE_TICKERS)
        for year in range(1965 if ticker == "AAA" else 1990, 2027)
        for month in (2, 5, 8, 11)
        if datetime(year, month, 15) < datetime(2026, 5, 9)
        if (ticker, year) not in {("AAA", 1993), ("BBB", 2020), ("DDD", 2025)}
    ]
    return quarterly_dividends + [
        *[("FLAT", datetime(year, 6, 1), 1.0) for year in range(2015, 2026)],
        ("CCC", "2021-05-15", 9.0),
        ("CCC", "2021-05-15", 9.0),
        ("CCC", "2021-05-15T09:00", 8.0),
        ("AAA", None, 0.7),
        ("FLAT", "1990-06-01", 1e30),
        ("FLAT", "1990-07-01", 2e9),
        ("AAA", "2025-01-01", None),
        ("AAA", "2025-01-01", 0.0),
        ("AAA", "2025-01-02", -1.0),
        ("TINY", "2024-06-01", 1e-7),
        ("TINY", "2025-06-01", 0.01),
        ("UNDATED", None, 1.0),
        ("ROCKET", "1969-12-31T23:00", 1.0),
    ]


def _fundamentals() -> list[dict]:
    return [
        make_snapshot("AAA", trailing_pe=20.004, market_cap=1e13),
        make_snapshot(
            "AAA",
            "2026-03-01",
            trailing_pe=20.001,
            dividend_yield=8.0,
            payout_ratio=2.01,
        ),
        make_snapshot(
            "BBB", long_name=None, trailing_pe=1.005, payout_ratio=2.0, currency=None
        ),
        make_snapshot(
            "CCC",
            trailing_pe=31.0,
            payout_ratio=0.0,
            fifty_two_week_high=0.0,
            industry=None,
        ),
        make_snapshot("DDD", dividend_yield=-1.0, payout_ratio=-0.01, market_cap=-5.0),
        make_snapshot("ÉÉÉ", sector=None, price_to_book=7.0),
        make_snapshot("FLAT", dividend_yield=2.0, dividend_rate=1.0, trailing_pe=None),
        make_snapshot("TINY", trailing_pe=8.0),
        make_snapshot("ZERO", trailing_pe=0.0),
        make_snapshot("MINUS", trailing_pe=-8.0, currency="EUR"),
        {"ticker": "UNDATED", "extracted_at": "2026-05-09T00:00:00.000001"},
        make_snapshot("UNLISTED"),
    ]


def _fundamentals_history() -> list[dict]:
    rates = [1.0, 1.0, None, 2.0, 1.0, 1.0, 3.0]
    snapshots = [
        make_snapshot(
            ticker, datetime(2020 + i, 1, 1), dividend_rate=rate, trailing_eps=i - 2.0
        )
        for ticker in BASE_TICKERS
        for i, rate in enumerate(rates)
    ]
    return snapshots + [
        *snapshots[:3],
        make_snapshot("AAA", "2026-03-01", long_name="Overruled"),
        make_snapshot(
            "BBB", "2024-03-31T23:59:59.999999", dividend_yield=None, book_value=None
        ),
        make_snapshot("BBB", "2024-04-01", dividend_rate=0.5),
        make_snapshot("CCC", "2024-03-31T01:00", currency=None, payout_ratio=None),
        make_snapshot("CCC", "2024-03-31T02:00", currency=None, payout_ratio=None),
    ]


def _price_updates() -> list[dict]:
    return [
        make_price_update(1, "AAA", "2026-05-11", 50.0, "2026-05-11T12:00"),
        make_price_update(
            2, "AAA", "2026-05-11T16:00", 51.0, "2026-05-11T18:00", volume=None
        ),
        make_price_update(3, "AAA", "2026-05-12", 52.0, "2026-05-12T18:00"),
        make_price_update(
            4, "AAA", "2026-05-12", None, "2026-05-19T18:00", withdrawn=True
        ),
        make_price_update(5, "AAA", "2026-05-12", 53.0, "2026-05-12T17:00"),
        make_price_update(
            6, "AAA", "2026-05-08", None, "2026-05-26T18:00:00.5", withdrawn=True
        ),
        make_price_update(7, "BBB", "2026-05-17", 60.0, "2026-05-17T06:00", volume=4.5),
        make_price_update(8, "BBB", "2026-05-17", 61.0, "2026-05-17T06:00"),
        make_price_update(9, "BBB", "2026-05-17", 0.0, "2026-05-18T06:00"),
        make_price_update(10, "BBB", None, 62.0, "2026-05-18T06:00"),
        make_price_update(11, "CCC", None, None, "2026-05-11T00:00", withdrawn=True),
        make_price_update(
            12, "CCC", "2026-05-20", None, "2026-06-05T00:00", volume=1e30
        ),
        make_price_update(13, "GONE", "2026-05-20", 5.0, "2026-05-20T00:00"),
        make_price_update(
            14, "GONE", "2026-05-20", 5.0, "2026-05-21T00:00", withdrawn=True
        ),
        make_price_update(
            15, "FLAT", "2021-01-28", None, "2026-05-20T00:00", withdrawn=True
        ),
        make_price_update(
            16, "FLAT", "2021-01-28", 49.0, "2026-05-21T00:00", volume=None
        ),
        make_price_update(17, "FLAT", "2026-05-21", 50.0, "2026-05-21T00:00"),
        make_price_update(18, "CCC", "2026-05-22", 10.0, "2026-05-22T00:00"),
        make_price_update(1, "AAA", "2026-05-11", 50.0, "2026-05-11T12:00"),
        make_price_update(9, "BBB", "2026-05-17", 0.0, "2026-05-18T06:00"),
    ]


def _dividend_updates() -> list[tuple]:
    return [
        (1, "AAA", "2026-05-11", 0.5, False, "2026-05-10T12:00"),
        (2, "AAA", "2026-05-11", 0.6, False, "2026-05-12T18:00"),
        (3, "AAA", "2026-05-11", 0.7, False, "2026-05-12T18:00:00.000001"),
        (4, "AAA", "2026-05-11", -1.0, False, "2026-05-20T00:00"),
        (5, "AAA", "2026-05-29", 90.0, False, "2026-05-29T00:00"),
        (6, "BBB", "2026-05-17", 0.4, False, "2026-05-17T00:00"),
        (7, "BBB", "2026-05-17", None, True, "2026-05-25T00:00"),
        (8, "BBB", "2020-06-01", 0.3, False, "2026-05-17T00:00"),
        (9, "CCC", "2021-05-15", 0.45, False, "2026-05-17T00:00"),
        (10, "FLAT", "2020-06-01", None, True, "2026-05-17T00:00"),
        (11, "ROCKET", "1969-12-31", None, True, "2026-05-17T00:00"),
        (12, "NEW", "2026-05-09", 1.0, False, "2026-05-17T00:00"),
        (13, "DDD", None, 1.0, False, "2026-05-17T00:00"),
        (14, "BBB", "2026-05-17", 0.41, False, "2026-05-18T00:00"),
        (15, "AAA", "2026-05-09", 9.0, False, "2026-05-18T00:00"),
        (1, "AAA", "2026-05-11", 0.5, False, "2026-05-10T12:00"),
    ]


def _responses() -> list[tuple]:
    bars = [
        {
            "Date": "2026-06-05T00:00:00+08:00",
            "Open": 1,
            "Close": 95.5,
            "Stock Splits": 0,
        },
        {
            "DATE": "2026-06-04T21:00:00-04:00",
            "CLOSE": 96.0,
            "VOLUME": 1.5e3,
            "More": {"close": 1},
        },
        {
            "date": "2026-05-08T00:00:00",
            "close": 90.0,
            "high": "91.0",
            "low": True,
            "open": None,
        },
        {"Date": "2026-05-08T00:00:00Z", "Close": -3, "Tags": [1]},
        {"Date": "2016-06-06", "Close": 40.0},
        {"Date": "2016-06-06T00:00:00+01:00", "Close": 39.0},
        {"Date": "2026-02-30T00:00:00-05:00", "Close": 1.0},
        {"Date": "soon", "Close": 1.0},
        {"Date": None, "Close": 1.0},
        {},
        7,
        None,
    ]
    payments = [
        ["1969-12-31T23:30:00+00:00", 0.1],
        ["1965-01-01T00:00:00+01:00", 1],
        *[["2026-02-15T00:00:00-05:00", 0.4]] * 2,
        ["never", 0.2],
        [None, -1],
        ["2025-02-15T00:00:00", "0.3"],
        ["2025-02-15T00:00:00"],
        [],
    ]
    profile = {
        "longName": 'Alpha "A" Société',
        "marketCap": 123456789012345,
        "trailingPE": "Infinity",
        "forwardPE": "12.5",
        "dividendYield": 3.25,
        "DividendRate": 1.0,
        "currency": None,
        "listing": {"sector": "Nested", "payoutRatio": 1},
    }
    successful = responses(
        1, "AAA", json.dumps(bars), json.dumps(payments), json.dumps(profile)
    )
    return [
        *successful,
        *successful,
        (4, "AAA", "prices", "2026-06-06T07:00", "timed out", None),
        (5, "AAA", "news", "2026-06-06T09:00", "no such feed", None),
        *responses(10, "BBB", prices=" [ ] ", info='{"listing": {"currency": "EUR"}}'),
        *responses(20, "CCC"),
        (23, "CCC", "info", "2026-06-06T08:00", "refused", "{}"),
        *responses(
            30, "CUT", prices='[{"Date": "2026-06-05", "Close": 1}, {"Da', info="[]"
        ),
        *responses(40, "DDD", dividends="[] and more"),
        *responses(50, "FLAT", info='{"dividendYield": 2.5}'),
        *responses(60, "TINY", prices="{}", dividends="", info=None),
        *responses(70, "ZERO")[:2],
        *responses(80, "UNLISTED", json.dumps(bars)),
    ]
