"""Tests for the edge cases and outputs of data quality checks, source freshness and audits."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import bar, make_snapshot
from tests.support import collect_sorted_rows, get_reference_rows, write_tables
from yieldmill.models.relations import RELATIONS, Models
from yieldmill.quality import checks, queries
from yieldmill.quality.bars import quarantine_bars
from yieldmill.quality.freshness import FreshnessThreshold, check_freshness
from yieldmill.quality.rules import InvalidRule, parse_rules, run_rules
from yieldmill.quality.suite import CHECKS, run_checks
from yieldmill.sources.tables import read_table


def test_failure_counts_handle_nulls_and_boundary_values(spark):
    rows = [
        ("a", 0.0),
        ("a", 2.0),
        ("a", 2.01),
        ("b", -0.01),
        ("B", None),
        *[(None, 1.0)] * 2,
    ]
    column_checks = [
        *checks.not_null("name"),
        checks.unique("name"),
        checks.accepted_values("name", ["b"]),
        checks.not_negative("ratio"),
        checks.between_values("ratio", 0, 2),
    ]
    failure_counts_df = checks.count_failures(
        spark.createDataFrame(rows, "name string, ratio double"), column_checks
    )
    assert dict(collect_sorted_rows(failure_counts_df, "check_name", "failures")) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "not_negative": 1,
        "between_values": 2,
    }


@pytest.mark.parametrize(
    "oddity, status",
    [
        ({}, "pass"),
        ({"payout_ratio": 2.5}, "warn"),
        ({"payout_ratio": 2.5, "currency": None}, "error"),
    ],
)
def test_run_fails_on_errors_but_not_warnings(spark, tmp_path, oddity, status):
    data_dir = write_tables(
        tmp_path / "in",
        companies=[("AAA", "Alpha", "Energy", 30)],
        raw_fundamentals=[make_snapshot("AAA", **oddity)],
        raw_prices=[bar("AAA", "2025-12-31", 90.0)],
        raw_dividends=[("AAA", "2025-03-01", 1.0)],
    )
    result = run_checks(Models.over(spark, data_dir), str(tmp_path))
    assert (result.status, result.failed) == (status, status == "error")
    assert spark.read.parquet(f"{tmp_path}/quality_report.parquet").count() == 46


def test_source_is_stale_only_when_age_exceeds_threshold(table, tmp_path):
    sources = {
        "raw_prices": table("raw_prices", bar("AAA", "2026-01-01", None)),
        "raw_fundamentals": table(
            "raw_fundamentals", make_snapshot("AAA", "2025-12-31T23:59:59.999999")
        ),
    }
    result = check_freshness(
        sources, [datetime(2026, 1, 8), datetime(2026, 1, 31)], str(tmp_path)
    )
    assert collect_sorted_rows(result.report, "age_seconds", "status") == [
        (604_800.0, "pass"),
        (604_800.000001, "warn"),
        (2_592_000.0, "warn"),
        (2_592_000.000001, "error"),
    ]
    files = (tmp_path / "source_freshness.json").glob("part-*")
    written_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [
        (row["warn_after_days"], row["error_after_days"]) for row in written_rows
    ] == [(7, 30)] * 4


def test_union_of_accepted_and_quarantined_bars_equals_input(
    spark, awkward_dir, tmp_path
):
    raw_prices_df = read_table(spark, awkward_dir, "raw_prices")
    accepted_df, quarantined_df, reason_counts = quarantine_bars(
        raw_prices_df, str(tmp_path)
    )
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(raw_prices_df)
    assert reason_counts == {
        "no_date": 4,
        "bad_close": 3,
        "missing_value": 2,
        "bad_range": 2,
        "negative_volume": 1,
    }


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_coverage_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_period = defaultdict(list)
    for row in get_reference_rows("stg_prices", data_dir):
        if day := row["price_date"]:
            rows_by_period["month", day.replace(day=1)].append((row["ticker"], day))
            rows_by_period["year", day.replace(month=1, day=1)].append(
                (row["ticker"], day)
            )
    estimates = {
        row[:2]: row for row in queries.approx_price_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        estimate = estimates[period]
        tickers = {ticker for ticker, _ in rows}
        assert estimate.row_count == len(rows)
        assert estimate.approx_tickers == pytest.approx(len(tickers), rel=0.05, abs=2)
        assert estimate.approx_ticker_days == pytest.approx(
            len(set(rows)), rel=0.05, abs=2
        )


def test_data_dictionary_matches_inventory_and_quality_report(spark, awkward_dir):
    dictionary_df = queries.warehouse_dictionary(spark, awkward_dir)
    sizes_df = dictionary_df.groupBy("relation", "layer", "row_count").agg(
        F.max("column_no")
    )
    assert collect_sorted_rows(sizes_df) == sorted(
        (row["relation"], row["layer"], row["row_count"], row["column_count"])
        for row in get_reference_rows("warehouse_build", awkward_dir)
    )
    entries = {(row.relation, row.column_name): row for row in dictionary_df.collect()}
    for result in get_reference_rows("quality_report", awkward_dir):
        entry = entries[result["relation"], result["column_name"]]
        assert result["check_name"] in entry.checks.split(",")
        if result["check_name"] == "not_null":
            assert entry.row_count - entry.filled_rows == result["failures"]


def test_every_built_relation_has_checks():
    assert set(CHECKS) == set(RELATIONS) - {"companies"}


def test_checks_and_freshness_thresholds_are_configurable(table, tmp_path):
    sources = {"payments": table("raw_dividends", ("A", "2026-01-01", -1.0))}
    assert run_checks(
        sources, str(tmp_path), {"payments": [checks.not_negative("amount")]}
    ).failed
    thresholds = {
        "payments": FreshnessThreshold("date", warn_after_days=45, error_after_days=120)
    }
    assert (
        check_freshness(
            sources, [datetime(2026, 3, 1)], str(tmp_path), thresholds
        ).status
        == "warn"
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"relation": "other"},
        {"column": "other"},
        {"check": "other"},
        {"severity": "other"},
    ],
)
def test_rule_with_unknown_reference_is_rejected(spark, empty_dir, tmp_path, fault):
    fields = {"relation": "raw_prices", "column": "date", "check": "not_null"} | fault
    rule_text = "[mine]\n" + "\n".join(
        f'{name} = "{value}"' for name, value in fields.items()
    )
    with pytest.raises(InvalidRule, match="mine.*other"):
        run_rules(
            parse_rules(rule_text),
            Models.over(spark, empty_dir),
            datetime.max,
            str(tmp_path),
        )
