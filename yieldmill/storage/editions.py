"""Atomically replace multiple tables in a data folder."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from yieldmill.session import run_concurrently
from yieldmill.storage.files import fingerprint, delete_folder
from yieldmill.storage.journal import CommitLog
from yieldmill.storage.workspace import write_output

_VERSIONS_DIR = "editions"


def publish_tables_atomically(
    tables: Mapping[str, DataFrame],
    data_dir: str,
    partition_exprs: Mapping[str, Column],
    audit: Callable[[Mapping[str, DataFrame]], None],
) -> dict[str, DataFrame]:
    """Write, audit and atomically publish the tables as a new version, and return them as written.

    ``partition_exprs`` partitions tables by time period, and ``audit`` receives the written tables.
    If it raises or any write fails, the new version is discarded and nothing is replaced.
    """
    spark = next(iter(tables.values())).sparkSession
    version_dir = f"{_VERSIONS_DIR}/edition-{uuid.uuid4().hex}"

    def write_table(name: str) -> DataFrame:
        return write_output(
            tables[name], f"{data_dir}/{version_dir}", name, partition_exprs.get(name)
        )

    try:
        written_tables = dict(zip(tables, run_concurrently(spark, write_table, tables)))
        audit(written_tables)
    except Exception:
        delete_folder(spark, f"{data_dir}/{version_dir}")
        raise
    entries = {
        name: {
            "folder": version_dir,
            "supersedes": fingerprint(spark, f"{data_dir}/{name}.parquet"),
        }
        for name in tables
    }
    commit_log = CommitLog(spark, f"{data_dir}/{_VERSIONS_DIR}")
    commit_log.append({**(commit_log.last() or {}), **entries})
    return written_tables


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's latest published version.

    Falls back to ``<name>.parquet`` if there is no version or that path has been written since.
    """
    unversioned_path = f"{data_dir}/{name}.parquet"
    entry = (CommitLog(spark, f"{data_dir}/{_VERSIONS_DIR}").last() or {}).get(name)
    if entry and fingerprint(spark, unversioned_path) in (None, entry["supersedes"]):
        return f"{data_dir}/{entry['folder']}/{name}.parquet"
    return unversioned_path
