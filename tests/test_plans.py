"""Tests for rerunning, interrupting and resuming multi-step jobs."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.awkward import build_edge_case_tables, responses
from tests.support import assert_matches_reference, collect_sorted_rows, write_tables
from yieldmill.functions.dates import timestamp_literal
from yieldmill.models import marts
from yieldmill.models.relations import MARTS, RELATIONS, Models
from yieldmill.operators.series import latest_per_key
from yieldmill.plans import backfill
from yieldmill.plans.extraction import NoPricesExtracted
from yieldmill.plans.full_refresh import run_full_refresh
from yieldmill.plans.publication import Publication
from yieldmill.plans.warehouse import INPUTS, BuildRun, Warehouse, build_warehouse
from yieldmill.quality.checks import count_failures
from yieldmill.quality.suite import CHECKS
from yieldmill.settings import NEXT_RUN_DATE, RUN_DATE
from yieldmill.sources.tables import read_table


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that raises when any row is evaluated."""
    error_expr = F.raise_error(F.concat(F.lit("lost "), "ticker"))
    return df.withColumn("ticker", error_expr.cast("string"))


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_rebuild_exposes_same_relations_to_new_session(spark, awkward_dir, tmp_path):
    for _ in range(2):
        build_warehouse(spark, awkward_dir, str(tmp_path), RUN_DATE)
    new_session = spark.newSession()
    Warehouse(new_session, str(tmp_path)).expose()
    for name, relation in RELATIONS.items():
        if name != "companies":
            assert_matches_reference(
                new_session.table(f"{relation.layer}__{name}"), name, awkward_dir
            )
    companies_df = read_table(spark, awkward_dir, "companies")
    assert collect_sorted_rows(
        new_session.table("seed__companies")
    ) == collect_sorted_rows(companies_df)


def test_failed_build_hides_incomplete_table_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            marts, "buy_signals", lambda fundamentals, _: make_failing_df(fundamentals)
        )
        build_warehouse(spark, awkward_dir, str(tmp_path), RUN_DATE)
    with pytest.raises(LookupError):
        Warehouse(spark, str(tmp_path))["mart_buy_signals"]
    completed_files = list_part_files(tmp_path)
    # Simulate a partially written file left by a failed executor.
    partial_file = tmp_path / "marts/mart_buy_signals/build-1/part-99999.parquet"
    partial_file.write_bytes(b"PAR1")

    warehouse = build_warehouse(spark, awkward_dir, str(tmp_path), RUN_DATE)
    run_by_relation = dict(
        collect_sorted_rows(warehouse.finished_tables(), "relation", "finished_in_run")
    )
    assert [name for name, run in run_by_relation.items() if run == 2] == [
        "mart_buy_signals"
    ]
    assert completed_files < list_part_files(tmp_path) and not partial_file.exists()
    assert_matches_reference(
        warehouse["mart_buy_signals"], "mart_buy_signals", awkward_dir
    )


def test_restart_and_inventory_reuse_materialized_steps(spark, awkward_dir, tmp_path):
    BuildRun(spark, awkward_dir, str(tmp_path), RUN_DATE).store(["mart_sectors"])
    step_files = list_part_files(tmp_path / "steps")
    assert {file.parent.parent.name for file in step_files} == {
        "stg_fundamentals",
        "annual_totals",
    }
    relations = build_warehouse(spark, awkward_dir, str(tmp_path), RUN_DATE).as_built()
    assert step_files < list_part_files(tmp_path / "steps")
    assert all(
        "/steps/" in file for file in relations["int_yield_history"].inputFiles()
    )


def test_reopened_warehouse_keeps_metadata_and_views_reflect_source_changes(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", **build_edge_case_tables())
    location = str(tmp_path / "out")
    signal_count = build_warehouse(spark, data_dir, location, RUN_DATE)[
        "mart_buy_signals"
    ].count()
    write_tables(tmp_path / "in", raw_dividends=[("NEW", "2025-01-01", 1.0)])
    reopened = Warehouse(spark.newSession(), location)
    layers = {layer: reopened.layer(layer) for layer in reopened.catalog()}
    assert sorted(name for layer in layers.values() for name in layer) == sorted(
        RELATIONS
    )
    for relations in (layers["intermediate"], reopened.as_built()):
        assert collect_sorted_rows(relations["int_dividend_cagr"], "ticker") == [
            ("NEW",)
        ]
    mart_df = layers["marts"]["mart_buy_signals"]
    assert mart_df.count() == signal_count > 0
    column_comment = reopened.catalog()["marts"]["mart_buy_signals"]["columns"][
        "pct_off_52w_high"
    ]
    assert (
        "ratio" in column_comment
        and mart_df.schema["pct_off_52w_high"].metadata["comment"] == column_comment
    )


def test_interrupted_build_is_not_resumed_when_inputs_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **build_edge_case_tables())
    location = str(tmp_path / "out")
    BuildRun(spark, data_dir, location, RUN_DATE).store(["companies"])
    Warehouse(spark, location).register("desk")
    write_tables(tmp_path / "in", companies=[("NEW",)])
    rebuilt = build_warehouse(spark, data_dir, location, RUN_DATE)
    assert collect_sorted_rows(rebuilt["companies"], "ticker") == [("NEW",)]
    assert spark.table("desk_seed.companies").count() > 1
    rebuilt.register("desk")
    assert collect_sorted_rows(
        spark.newSession().table("desk_seed.companies"), "ticker"
    ) == [("NEW",)]


def test_build_settings_apply_to_tables_and_views(spark, awkward_dir, tmp_path):
    build_warehouse(
        spark, awkward_dir, str(tmp_path), RUN_DATE, lookback_years=1, min_years=40
    )
    warehouse = Warehouse(spark, str(tmp_path))
    history_df = warehouse["int_yield_history"]
    assert collect_sorted_rows(history_df, "dividend_yield") == collect_sorted_rows(
        history_df, "yield_5y_rolling_avg"
    )
    latest_yields = {
        row.ticker: row.dividend_yield
        for row in history_df.orderBy("dividend_year").collect()
    }
    overview_yields = dict(
        collect_sorted_rows(
            warehouse["mart_company_overview"], "ticker", "yield_5y_avg_pct"
        )
    )
    assert overview_yields == {
        t: pytest.approx(100 * latest_yields[t], abs=1e-3)
        for t in ("AAA", "CCC", "FLAT")
    }


def test_build_accepts_raw_files_with_nanosecond_timestamps(
    spark, awkward_dir, tmp_path
):
    for name in INPUTS:
        pdf = pd.read_parquet(f"{awkward_dir}/{name}.parquet")
        nanosecond_dtypes = dict.fromkeys(
            pdf.select_dtypes("datetime"), "datetime64[ns]"
        )
        pdf.astype(nanosecond_dtypes).to_parquet(tmp_path / f"{name}.parquet")
    warehouse = build_warehouse(spark, str(tmp_path), str(tmp_path / "out"), RUN_DATE)
    assert_matches_reference(
        warehouse["mart_company_overview"], "mart_company_overview", awkward_dir
    )


def test_full_refresh_without_prices_fails_before_building(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        company_list_lines=[(1, "AAA,,,")],
        vendor_responses=responses(1, "AAA"),
    )
    with pytest.raises(NoPricesExtracted):
        run_full_refresh(spark, data_dir, str(tmp_path), NEXT_RUN_DATE)
    assert not (tmp_path / "warehouse").exists()


def test_published_marts_pass_checks_and_survive_failed_publish(
    spark, awkward_dir, tmp_path
):
    models = Models.over(spark, awkward_dir).share_steps()
    publication = Publication(spark, str(tmp_path))
    publication.publish(models)
    published_counts = {name: publication[name].count() for name in MARTS}
    for name in MARTS:
        assert (
            count_failures(publication[name], CHECKS[name])
            .where("failures > 0")
            .isEmpty()
        )
    assert dict(
        collect_sorted_rows(
            publication.held("mart_company_overview"), "ticker", "failed_checks"
        )
    ) == {
        "AAA": ["unique(ticker)"],
        "BBB": ["not_null(company_name)"],
        "DDD": ["not_null(consecutive_years)"],
        "ÉÉÉ": ["not_null(sector)"],
    }

    empty_marts = {name: publication[name].limit(0) for name in MARTS}
    with pytest.raises(PySparkException):
        publication.publish(
            {
                **empty_marts,
                "mart_buy_signals": make_failing_df(models.mart_buy_signals),
            }
        )
    assert {name: publication[name].count() for name in MARTS} == published_counts


def test_backfill_matches_point_in_time_build(spark, awkward_dir, tmp_path):
    run_dates = [date(2021, 5, 15), date(2021, 5, 16), date(2024, 2, 29)]
    backfilled_df = backfill.backfill_signals(
        spark, awkward_dir, str(tmp_path), run_dates
    )
    for run_date in run_dates:
        cutoff = timestamp_literal(run_date)
        snapshots_df = read_table(spark, awkward_dir, "fundamentals_history")
        as_of_sources = {
            "companies": read_table(spark, awkward_dir, "companies"),
            **{
                name: read_table(spark, awkward_dir, name).where(F.col("date") < cutoff)
                for name in ("raw_prices", "raw_dividends")
            },
            "raw_fundamentals": latest_per_key(
                snapshots_df.where(F.col("extracted_at") < cutoff),
                ["ticker"],
                ["extracted_at"],
            ),
        }
        mart_df = Models(as_of_sources.__getitem__, run_date).mart_buy_signals
        expected_df = mart_df.select("ticker", *backfill.FIGURES)
        actual_df = backfilled_df.where(F.col("run_date") == run_date).drop("run_date")
        assert (
            collect_sorted_rows(actual_df)
            == collect_sorted_rows(expected_df.distinct())
            != []
        )


def test_backfill_adds_missing_dates_and_rerun_overwrites_only_requested_dates(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "DATES_PER_PASS", 1)
    first, second, third = backfill.quarter_starts(date(2023, 12, 2), date(2024, 7, 1))
    backfill.backfill_signals(spark, awkward_dir, str(tmp_path), [first])
    first_files = list_part_files(tmp_path)
    backfill.backfill_signals(spark, awkward_dir, str(tmp_path), [first, second, third])
    backfill.backfill_signals(spark, empty_dir, str(tmp_path), [second], rerun=True)
    stored_df = spark.read.parquet(str(tmp_path))
    assert {row.run_date for row in stored_df.collect()} == {first, third}
    assert first_files < list_part_files(tmp_path)
