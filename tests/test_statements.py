"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_reference
from yieldmill.catalog import all_queries
from yieldmill.plans.extraction import NoPricesExtracted
from yieldmill.statements import has_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

QUERIES_REQUIRING_PRICES = ["extract_run", "full_refresh_run"]

# Queries that compute ranks, lookbacks or medians within groups of unbounded size.
GROUPED_QUERIES = [
    "mart_valuation",
    "mart_sectors",
    "sector_members",
    "rolling_cagr",
    "special_dividends",
    "signal_forward_returns",
    "signal_quality_screen",
    "sector_valuation_history",
    "sector_industry_rollup",
    "capped_dividend_weights",
    "fundamentals_versions",
    "stream_rate_changes",
    "stream_payment_yields",
]

CASES = [
    *[
        (folder, name)
        for folder in ("sample_dir", "awkward_dir")
        for name in QUERIES_WITH_SQL
    ],
    *[("empty_dir", name) for name in QUERIES if name not in QUERIES_REQUIRING_PRICES],
]


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if has_statement(name):
        assert_matches_reference(result_df, name, data_dir)
    elif name == "warehouse_dictionary":
        assert {(row.row_count, row.filled_rows) for row in result_df.collect()} == {
            (0, 0)
        }
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is too small to use most of the cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["folder"], case["name"]): pool.submit(
            compare, spark, request.getfixturevalue(case["folder"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("folder, name", CASES)
    def test_matches_expected_result(self, comparisons, folder, name):
        comparisons[folder, name].result()


@pytest.mark.parametrize("name", GROUPED_QUERIES)
def test_matches_reference_when_large_groups_are_split(
    spark, sample_dir, every_group_is_large, name
):
    assert_matches_reference(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_PRICES)
def test_extraction_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(NoPricesExtracted):
        QUERIES[name](spark, empty_dir)
