"""Tests for stored tables, the commit log and the shared checkpoint folder."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yieldmill.storage import tables
from yieldmill.storage.journal import CommitLog
from yieldmill.storage.tables import KeyedTable, AppendOnlyTable, Table
from yieldmill.storage.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_and_clean_up,
    get_shared_folder,
)

TABLE_LAYOUT = ["key"], "ascii(key) % 2"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def mock_unconfigured_session(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_intermediate_materializations_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = materialize_and_clean_up(
        spark, lambda: materialize(materialize(spark.range(3)))
    )
    assert (
        result_df.count() == 3
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_only_local_session_falls_back_to_temporary_folder():
    assert get_shared_folder(mock_unconfigured_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_unconfigured_session("yarn"))


def test_commit_log_returns_latest_entry(spark, tmp_path):
    assert CommitLog(spark, str(tmp_path)).last() is None
    for number in range(20):
        CommitLog(spark, str(tmp_path)).append({"número": number})
        assert CommitLog(spark, str(tmp_path)).last() == {"número": number}


def test_failed_write_leaves_table_unchanged(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2)).withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    rng, expected = random.Random(2), {}
    table = KeyedTable(spark, str(tmp_path), *TABLE_LAYOUT)
    for step in range(9):
        updates = {key: [step] * rng.randint(0, 2) for key in rng.sample("abcdef", 3)}
        expected.update(updates)
        updates_df = pairs(
            *[(key, value) for key, values in updates.items() for value in values]
        )
        table.replace_keys(pairs(*[(key, None) for key in updates]), updates_df)
        assert collect_sorted_rows(table.read()) == sorted(
            (k, v) for k in expected for v in expected[k]
        )
    assert max(table.partitions().values()) <= 4


def test_upsert_preserves_existing_files_and_reader_snapshots(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), *TABLE_LAYOUT)
    table.replace(pairs(("a", 1), ("b", 2), ("c", 3)))
    snapshot_df = table.read()
    table.upsert(pairs(("a", 5), ("b", 0)), delete_where=F.col("value") == 0)
    assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 3)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2), ("c", 3)]
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())


def test_upsert_rejects_schema_mismatch(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), *TABLE_LAYOUT)
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        table.upsert(pairs(("a", 1)).withColumn("value", F.lit("one")))


def test_append_only_table_merges_out_of_order_batches(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    max_value = F.max("value").alias("value")
    table = AppendOnlyTable(
        spark, str(tmp_path), *TABLE_LAYOUT, lambda df: df.groupBy("key").agg(max_value)
    )
    for value in (2, 9, 2, 4):
        table.add(pairs(("a", value), ("b", -value)))
    assert collect_sorted_rows(table.matching(pairs(("a", None)).select("key"))) == [
        ("a", 9)
    ]
