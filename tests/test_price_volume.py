"""Tests for the number of rows shuffled by the price store."""

from datetime import date

import pytest

from tests.awkward import make_price_update
from tests.support import closes, day
from yieldmill.incremental.prices import PriceStore

TICKERS, DAYS = 10, 300
BAR_COUNT = TICKERS * DAYS


@pytest.fixture
def history(table):
    close_by_day = dict.fromkeys(range(DAYS), 1.0)
    return table(
        "raw_prices",
        *[bar for n in range(TICKERS) for bar in closes(f"T{n}", close_by_day)],
    )


def test_read_and_compaction_avoid_joining_full_history(
    spark, table, history, tmp_path, shuffled_rows
):
    store = PriceStore(spark, str(tmp_path))
    store.start_from(history)
    corrections = [
        make_price_update(n, "T1", day(n), 2.0, "2026-05-11")
        for n in range(0, DAYS, 20)
    ]
    store.merge(table("price_updates", *corrections))

    assert shuffled_rows(store.read().collect) < BAR_COUNT / 10
    assert shuffled_rows(lambda: store.maintain(date(2026, 6, 6))) < BAR_COUNT * 1.1
    close_prices = [row.close_price for row in store.read().collect()]
    assert (len(close_prices), close_prices.count(2.0)) == (BAR_COUNT, len(corrections))


def test_initial_load_shuffles_each_bar_once(spark, history, tmp_path, shuffled_rows):
    store = PriceStore(spark, str(tmp_path))
    assert shuffled_rows(lambda: store.start_from(history)) < BAR_COUNT * 1.1
    assert store.read().count() == BAR_COUNT
