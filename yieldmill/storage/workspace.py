"""Materialize intermediate results in a shared folder and write plain Parquet outputs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from yieldmill.session import is_local, run_concurrently
from yieldmill.storage.files import delete_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_init_lock = threading.Lock()
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "steps_to_remove", default=None
)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="yieldmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _init_lock:
        return f"file://{_get_local_temp_folder().name}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a path that doesn't exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_output(
    df: DataFrame, output_dir: str, name: str, period: Column | None = None
) -> DataFrame:
    """Overwrite a job's output table ``<name>.parquet`` and read it back.

    If given, ``period`` partitions the output so that time filters can skip most files.
    """
    path = f"{output_dir}/{name}.parquet"
    writer = df.write
    if period is not None:
        writer = df.withColumn("period", period).write.partitionBy("period")
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


def write_outputs(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several output tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_output(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, written_dfs))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning and are planned with accurate size statistics.
    """
    return write_parquet(df, _new_intermediate_path(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    path = _new_intermediate_path(spark)
    with temporary_steps(spark):
        return write_parquet(compute(), path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results this thread materialized within the block."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in paths:
            delete_folder(spark, path)


def _new_intermediate_path(spark: SparkSession) -> str:
    path = new_temp_path(spark, "step")
    if (cleanup_paths := _intermediate_paths.get()) is not None:
        cleanup_paths.append(path)
    return path
