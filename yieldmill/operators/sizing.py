"""Repartitioning with a partition count that scales with the input size.

Spark sizes tasks by their compressed bytes and never exceeds the session's number of shuffle
partitions. Daily rows compress tenfold, and every window in a task sorts a copy of them, so a
task sized that way would need gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame

TASK_INPUT_BYTES_SETTING = "spark.yieldmill.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 8 * 2**20


def task_count(df: DataFrame) -> int:
    """Estimate the task count from the size of the source tables, with at least one per core.

    No job is run. A source of unknown size contributes the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    task_bytes = int(
        spark.conf.get(TASK_INPUT_BYTES_SETTING, str(DEFAULT_TASK_INPUT_BYTES))
    )
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    default_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    num_tasks = sum(
        size / task_bytes if size < unknown_size else default_tasks for size in sizes
    )
    return max(math.ceil(num_tasks), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, keeping partition size roughly constant as the input grows."""
    return df.repartition(task_count(df), *keys)
