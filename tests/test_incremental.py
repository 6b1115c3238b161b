"""Incremental merges match a full rebuild, regardless of batch order or replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import bar, make_price_update, make_snapshot
from tests.support import assert_matches_reference, collect_sorted_rows
from yieldmill.incremental import queries
from yieldmill.incremental.companies import CompanyRegistry, FundamentalsVersions
from yieldmill.incremental.dividends import AnnualDividends
from yieldmill.incremental.prices import AdjustedCloses, PriceStore
from yieldmill.incremental.signals import BuySignalStore
from yieldmill.incremental.splits import SplitAdjustedValues
from yieldmill.incremental.updates import split_into_batches
from yieldmill.models.relations import Models
from yieldmill.settings import NEXT_RUN_DATE, RUN_DATE
from yieldmill.sources.tables import read_table, read_tables


def adjusted_closes(spark, location):
    return AdjustedCloses(spark, location, adjusted_until=RUN_DATE)


@pytest.mark.parametrize(
    "name, open_table, extraction, updates",
    [
        ("prices_upsert", PriceStore, "raw_prices", "price_updates"),
        ("price_history_readjust", adjusted_closes, "raw_prices", "dividend_updates"),
        (
            "annual_dividends_incremental",
            AnnualDividends,
            "raw_dividends",
            "dividend_updates",
        ),
    ],
)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, name, open_table, extraction, updates
):
    batches = split_into_batches(read_table(spark, awkward_dir, updates), 5)
    for batch in [*reversed(batches), batches[1]]:
        reopened_store = open_table(spark, str(tmp_path))
        reopened_store.start_from(read_table(spark, awkward_dir, extraction))
        reopened_store.merge(batch)
    assert_matches_reference(open_table(spark, str(tmp_path)).read(), name, awkward_dir)


def test_split_into_batches_handles_full_int64_range(table):
    update_ids = [-(2**63), -1, 0, 0, 2**63 - 1]
    batches = split_into_batches(
        table("price_updates", *[(update_id,) for update_id in update_ids]), 3
    )
    assert [row.update_id for batch in batches for row in batch.collect()] == update_ids


def test_annual_dividends_merge_writes_only_affected_ticker(
    spark, awkward_dir, table, tmp_path
):
    store = AnnualDividends(spark, str(tmp_path))
    store.start_from(read_table(spark, awkward_dir, "raw_dividends"))
    files_before = set(store.read().inputFiles())
    store.merge(
        table("dividend_updates", (1, "FLAT", "2020-06-01", None, True, "2026-05-17"))
    )
    written_df = spark.read.parquet(*set(store.read().inputFiles()) - files_before)
    assert collect_sorted_rows(written_df.select("ticker").distinct()) == [("FLAT",)]
    assert store.read().filter("ticker = 'FLAT' AND dividend_year = 2020").isEmpty()


def test_single_day_batch_affects_only_one_month(
    spark, table, tmp_path, configure, capsys
):
    store = PriceStore(spark, str(tmp_path))
    store.start_from(
        table("raw_prices", bar("A", "2020-01-02", 8.0), bar("A", "2026-05-08", 4.0))
    )
    for file in tmp_path.rglob("*.parquet"):
        # Corrupt the files so that any attempt to read the stored bars fails.
        file.write_bytes(b"not Parquet")
    store.merge(
        table(
            "price_updates", make_price_update(1, "A", "2026-05-08", 5.0, "2026-05-11")
        )
    )
    (changes_dir,) = tmp_path.rglob("*-changes")
    assert spark.read.parquet(str(changes_dir)).count() == 1

    configure("spark.sql.maxMetadataStringLength", "1000")
    store.read().explain()
    old_partition_plan, remaining_plan = capsys.readouterr().out.split("shelf=2020")
    assert (
        "Exchange" not in old_partition_plan
        and "Join" not in old_partition_plan
        and "Join" in remaining_plan
    )


def test_maintenance_compacts_expires_and_deletes_only_its_own_files(
    spark, table, tmp_path
):
    days = [
        "2016-05-31",
        "2016-06-05",
        "2016-06-06",
        "2020-01-02",
        "2026-05-07",
        "2026-05-08",
    ]
    PriceStore(spark, str(tmp_path)).start_from(
        table("raw_prices", *[bar("A", d, 1.0) for d in days])
    )
    initial_partitions = set(tmp_path.rglob("shelf=*"))
    late_update = make_price_update(1, "A", "2026-05-08", 9.0, "2026-05-10")
    updates = [
        make_price_update(2, "A", "2016-06-05", 2.0, "2026-05-11"),
        make_price_update(3, "A", "2026-05-08", None, "2026-05-11", withdrawn=True),
    ]
    store = PriceStore(spark, str(tmp_path))
    store.merge(table("price_updates", *updates))
    obsolete_partitions = store.maintain(NEXT_RUN_DATE)
    assert [path[-4:] for path in obsolete_partitions] == ["2016", "2026"]
    compacted_partitions = set(tmp_path.rglob("shelf=*")) - initial_partitions
    assert sorted(path.name[-4:] for path in compacted_partitions) == ["2016", "2026"]
    assert all(path.exists() for path in initial_partitions) and not list(
        tmp_path.rglob("*-changes")
    )

    files_before = set(store.read().inputFiles())
    store.maintain(NEXT_RUN_DATE)
    assert set(store.read().inputFiles()) == files_before
    store.merge(table("price_updates", late_update, *updates))
    assert collect_sorted_rows(store.read(), "price_date") == [
        (day,) for day in days[2:5]
    ]


def test_out_of_order_splits_apply_on_effective_date(spark, awkward_dir, tmp_path):
    first_batch, second_batch = split_into_batches(
        read_table(spark, awkward_dir, "stock_splits"), 2
    )
    early_date = date(2026, 5, 21)
    for batch, run_date in [
        (second_batch, early_date),
        (first_batch, early_date),
        (second_batch, NEXT_RUN_DATE),
    ]:
        store = SplitAdjustedValues(spark, str(tmp_path), RUN_DATE)
        store.start_from(
            *read_tables(spark, awkward_dir, "raw_prices", "raw_dividends")
        )
        store.merge(batch, run_date)
    files_before = set(store.read().inputFiles())
    store.merge(first_batch, NEXT_RUN_DATE)
    assert set(store.read().inputFiles()) == files_before
    assert_matches_reference(store.read(), "split_readjust", awkward_dir)


def test_withdrawn_dividend_reverts_close_adjustment(spark, table, tmp_path):
    store = adjusted_closes(spark, str(tmp_path))
    store.start_from(
        table("raw_prices", bar("A", "2020-01-02", 8.0), bar("A", "2026-05-08", 4.0))
    )
    store.merge(
        table("dividend_updates", (1, "A", "2026-05-11", 1.0, False, "2026-05-11"))
    )
    assert collect_sorted_rows(store.read(), "new_close") == [(3.0,), (6.0,)]
    store.merge(
        table("dividend_updates", (2, "A", "2026-05-11", None, True, "2026-05-12"))
    )
    assert collect_sorted_rows(store.read(), "new_close") == [(4.0,), (8.0,)]


def test_company_list_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merged_df = queries.company_list_merge(spark, awkward_dir, str(tmp_path))
        assert_matches_reference(merged_df, "company_list_merge", awkward_dir)


def test_removed_company_stays_inactive_until_added_again(spark, table, tmp_path):
    registry = CompanyRegistry(spark, str(tmp_path))
    registry.start_from(table("companies", ("A", "Old"), ("B", "Beta"), ("C", "Gamma")))
    registry.merge(table("companies", ("A", "New")))
    registry.merge(table("companies", ("A", "New"), ("B", "Beta")))
    assert collect_sorted_rows(
        registry.read(), "ticker", "change_kind", "company_name", "is_active"
    ) == [
        ("A", "same", "New", True),
        ("B", "added", "Beta", True),
        ("C", "removed", "Gamma", False),
    ]


def test_fundamentals_versions_are_independent_of_load_order(
    spark, awkward_dir, tmp_path
):
    current_df = read_table(spark, awkward_dir, "raw_fundamentals")
    history_df = read_table(spark, awkward_dir, "fundamentals_history")
    is_late = F.year("extracted_at").isin(2021, 2023)
    versions = FundamentalsVersions(spark, str(tmp_path))
    versions.merge(current_df, precedence=1)
    versions.merge(history_df.filter(~is_late))
    versions.merge(current_df, precedence=1)
    versions.merge(history_df.filter(is_late))
    assert_matches_reference(versions.read(), "fundamentals_versions", awkward_dir)


def test_refreshed_signals_match_full_rebuild(spark, awkward_dir, table, tmp_path):
    models = Models.over(spark, awkward_dir)
    store = BuySignalStore(spark, str(tmp_path), models.companies)
    store.start_from(
        read_table(spark, awkward_dir, "raw_fundamentals"), models.market_summary
    )
    new_snapshots = [
        make_snapshot("AAA", dividend_yield=0.1),
        make_snapshot("FLAT", dividend_yield=3.0),
    ]
    changes_df = store.refresh(table("raw_fundamentals", *new_snapshots))
    changes = dict(collect_sorted_rows(changes_df, "ticker", "change_kind"))
    assert (changes["AAA"], changes["FLAT"], changes["BBB"]) == (
        "left",
        "entered",
        "stayed",
    )

    def read_updated_table(name):
        is_replaced = name == "raw_fundamentals"
        return (
            store.fundamentals.read()
            if is_replaced
            else read_table(spark, awkward_dir, name)
        )

    rebuilt_df = Models(read_updated_table, RUN_DATE).mart_buy_signals
    assert collect_sorted_rows(store.signals.read()) == collect_sorted_rows(rebuilt_df)
