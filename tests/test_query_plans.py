"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from yieldmill.analytics import queries as analytics
from yieldmill.models.relations import RELATIONS, Models
from yieldmill.quality import queries as quality
from yieldmill.sources import vendor
from yieldmill.sources.tables import read_tables


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that gets a physical plan, with auto-broadcast off to mimic large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_price_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*raw_prices.*", plan)


@pytest.mark.parametrize("name", RELATIONS)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_nodes(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(Models.over(spark, sample_dir)[name])
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_buy_signals_scan_prices_once_with_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    (scan,) = find_price_scans(plan_of(Models.over(spark, sample_dir).mart_buy_signals))
    assert "GreaterThan(close,0.0)" in scan
    assert "ReadSchema: struct<ticker:string,date:timestamp_ntz,close:double>" in scan


@pytest.mark.parametrize(
    "query",
    [
        analytics.trailing_yield_daily,
        analytics.rolling_52_week_range,
        analytics.period_bars,
        analytics.point_in_time_valuation,
        analytics.monthly_signal_history,
        analytics.return_and_drawdown,
        quality.price_spikes,
    ],
)
def test_bars_are_partially_aggregated_before_first_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    (scan,) = find_price_scans(plan)
    first_stage = plan[: plan.index(scan)].rsplit("Exchange", 1)[1]
    assert "partial_max" in first_stage
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query", [analytics.yield_bands, quality.vendor_metric_reconciliation]
)
def test_lookback_queries_push_down_date_filter(spark, sample_dir, plan_of, query):
    (scan,) = find_price_scans(plan_of(query(spark, sample_dir)))
    assert "GreaterThanOrEqual(date," in scan


def test_fundamentals_extraction_does_not_shuffle_price_payloads(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(vendor, "materialize", lambda df: df)
    feeds = vendor.resolve_company_feeds(
        *read_tables(spark, sample_dir, "companies", "vendor_responses")
    )
    assert "body" not in plan_of(feeds.outcomes).split("Generate")[0]
    scans = re.findall(
        "FileScan .*vendor_responses.*", plan_of(vendor.flatten_snapshots(feeds))
    )
    assert sorted("EqualTo(feed,info)" in scan for scan in scans) == [False, True]
