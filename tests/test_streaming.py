"""Tests for streaming jobs with out-of-order data, restarts and crash recovery."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_price_update
from tests.support import (
    make_arrow_table,
    assert_matches_reference,
    collect_sorted_rows,
)
from yieldmill.sources.tables import stream_table
from yieldmill.storage.tables import KeyedTable
from yieldmill.streaming import queries
from yieldmill.streaming.monitors import FeedGapMonitor
from yieldmill.streaming.prices import LatestPrices, PriceIngest, WeeklyBars

JOBS = [
    name
    for name in vars(queries)
    if name.startswith("stream_") and name != "stream_table"
]
STREAMED_TABLES = (
    "price_updates",
    "dividend_updates",
    "fundamentals_history",
    "vendor_responses",
)
NUM_BATCHES = 3


def land_batch(source_dir: str, landing_dir: Path, batch_index: int) -> None:
    """Write a random batch of each streamed table to the landing folder, alongside the static tables."""
    if not landing_dir.exists():
        landing_dir.mkdir()
        for file in Path(source_dir).iterdir():
            if file.stem not in STREAMED_TABLES:
                shutil.copyfile(file, landing_dir / file.name)
    for name in STREAMED_TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(
            range(len(source_table)), len(source_table)
        )
        folder = landing_dir / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
            folder / f"{batch_index}.parquet",
        )


def delete_last_commit(location: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = location / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes price updates, runs a new job instance and returns its table."""
    folder = tmp_path / "in" / "price_updates.parquet"
    folder.mkdir(parents=True)

    def run_job(job_class, *updates):
        file = folder / f"{updates[0]['update_id']}.parquet"
        pq.write_table(make_arrow_table("price_updates", list(updates)), file)
        stream_df = stream_table(spark, str(folder.parent), "price_updates")
        return job_class(spark, str(tmp_path / "job")).catch_up(stream_df)

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_across_restarts_and_batch_replay(
    spark, awkward_dir, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    location = tmp_path / "job"
    for batch_index in range(NUM_BATCHES):
        land_batch(awkward_dir, landing_dir, batch_index)
        result_df = getattr(queries, name)(
            spark, str(landing_dir), location=str(location)
        )
        if batch_index == 1:
            delete_last_commit(location)
    assert_matches_reference(result_df, name, awkward_dir)


def test_recovers_from_crash_between_ledger_and_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("the disk went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", raise_disk_error)
        queries.stream_latest_price(spark, awkward_dir, str(tmp_path))
    recovered_df = queries.stream_latest_price(spark, awkward_dir, str(tmp_path))
    assert_matches_reference(recovered_df, "stream_latest_price", awkward_dir)


def test_long_running_job_processes_one_file_per_micro_batch(
    spark, awkward_dir, tmp_path
):
    for batch_index in range(NUM_BATCHES):
        land_batch(awkward_dir, tmp_path / "landing", batch_index)
    job = WeeklyBars(spark, str(tmp_path / "job"))
    stream_df = stream_table(
        spark, str(tmp_path / "landing"), "price_updates", max_batch_bytes=1
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in query.recentProgress)
        == NUM_BATCHES
    )
    assert_matches_reference(job.read(), "stream_weekly_bars", awkward_dir)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    conf_before = spark.conf.getAll
    stream_df = stream_table(spark, awkward_dir, "price_updates")
    query = WeeklyBars(spark, str(tmp_path)).start(stream_df)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before


def test_new_day_skips_ledger_partitions_for_earlier_months(deliver, tmp_path):
    deliver(LatestPrices, make_price_update(1, "A", "2026-04-30", 10.0, "2026-05-01"))
    (april_file,) = (tmp_path / "job/ledger").glob("part-*/*.parquet")
    # Corrupt the April file so that any attempt to read it fails.
    april_file.write_bytes(b"not Parquet")
    result_df = deliver(
        LatestPrices, make_price_update(2, "A", "2026-05-11", 11.0, "2026-05-11")
    )
    assert collect_sorted_rows(result_df) == [("A", "2026-05-11", 11.0, 2)]


def test_invalid_and_withdrawn_updates_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    job = PriceIngest(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "price_updates"))
    quarantined_df = job.set_aside()
    assert collect_sorted_rows(
        quarantined_df.filter("outcome = 'invalid'"), "update_id"
    ) == [(9,), (10,), (12,)]
    withdrawn_ids = collect_sorted_rows(
        quarantined_df.filter("outcome = 'withdrawn'"), "update_id"
    )
    assert withdrawn_ids == [(4,), (6,), (11,), (14,), (15,)]
    assert collect_sorted_rows(quarantined_df.filter("update_id = 12"), "volume") == [
        (1e30,)
    ]


def test_latest_price_falls_back_to_previous_day_after_withdrawal(deliver):
    monday = make_price_update(1, "A", "2026-05-11", 10.0, "2026-05-11")
    tuesday = make_price_update(2, "A", "2026-05-12", 11.0, "2026-05-12")
    withdrawal = {"withdrawn": True, "fetched_at": "2026-05-13"}
    assert collect_sorted_rows(deliver(LatestPrices, monday, tuesday)) == [
        ("A", "2026-05-12", 11.0, 2)
    ]
    assert collect_sorted_rows(
        deliver(LatestPrices, {**tuesday, **withdrawal, "update_id": 3})
    ) == [("A", "2026-05-11", 10.0, 1)]
    assert (
        collect_sorted_rows(
            deliver(LatestPrices, {**monday, **withdrawal, "update_id": 4})
        )
        == []
    )


def test_weekly_bar_is_deleted_when_all_daily_bars_are_withdrawn(deliver):
    assert (
        deliver(
            WeeklyBars, make_price_update(1, "A", "2026-05-17", 10.0, "2026-05-17")
        ).count()
        == 1
    )
    withdrawal = make_price_update(
        2, "A", "2026-05-17", None, "2026-05-18", withdrawn=True
    )
    assert deliver(WeeklyBars, withdrawal).count() == 0


def test_feed_gap_grows_with_event_time_and_is_removed_by_late_data(deliver):
    def send_update(update_id, ticker, day):
        update = make_price_update(update_id, ticker, None, None, f"2026-05-{day:02d}")
        return collect_sorted_rows(
            deliver(FeedGapMonitor, update), "ticker", "resumed_at", "silent_seconds"
        )

    assert send_update(1, "A", 1) == []
    assert send_update(2, "B", 9) == [("A", None, 8 * 86_400)]
    assert send_update(3, "B", 10) == [("A", None, 9 * 86_400)]
    assert send_update(4, "A", 11) == [("A", "2026-05-11T00:00:00", 10 * 86_400)]
    assert send_update(5, "A", 6) == []
