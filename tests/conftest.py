"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import build_edge_case_tables
from tests.support import make_arrow_table, collect_sorted_rows, write_tables
from yieldmill.catalog import all_queries
from yieldmill.operators.skew import MAX_GROUP_ROWS_SETTING
from yieldmill.session import build_session, temporary_settings
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.storage.workspace import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a dataset of about 100 companies."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path to a dataset of about 1,000 companies, enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Build an input DataFrame from rows: ``table("raw_dividends", ("AAA", "2025-03-01", 0.5))``."""
    return lambda name, *rows: spark.createDataFrame(
        make_arrow_table(name, list(rows)), SCHEMAS[name]
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on the given tables. Return sorted rows with floats rounded to 9 places."""

    def run_query(name, **tables):
        rows = collect_sorted_rows(
            all_queries()[name](spark, write_tables(tmp_path / "given", **tables))
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def every_group_is_large(configure):
    """Force small inputs through the skew handling used for groups too large for a single task."""
    configure(MAX_GROUP_ROWS_SETTING, "2")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def shuffled_rows(spark, configure):
    """Count the shuffle records an action writes with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc = spark.sparkContext

    def count_shuffle_records(action) -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            jvm_sc.statusStore().lastStageAttempt(s).shuffleWriteRecords()
            for s in stage_ids
        )

    return count_shuffle_records
