"""Shared fixtures providing small corpora for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def corpus(spark):
    """Build a DataFrame from ``(doc_id, text)`` rows, or from texts with IDs assigned from 0."""

    def build(rows):
        rows_with_ids = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows_with_ids, "doc_id long, text string")

    return build


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Read a table from the sample dataset as a list of dictionaries."""
    return lambda table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


@pytest.fixture
def many_partitions(configure):
    """Force multiple partitions and shuffle joins so small inputs behave like large tables."""
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
