"""Base classes for running streaming jobs and resuming them from checkpoints."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yieldmill.session import temporary_settings
from yieldmill.storage.tables import (
    KeyedTable,
    AppendOnlyTable,
    partition_by_ticker,
    merge_batch,
)

# State keys are never evicted, so store state on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A job that stores its output and checkpoint in ``location`` and resumes there on restart."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or run once if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self._location}/checkpoint"
        )
        # A query copies its configuration at startup. Session settings override these defaults.
        settings = {
            key: self._spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_STORE_CONF.items()
        }
        with _start_lock, temporary_settings(self._spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""


class UpsertJob(StreamJob):
    """A job that upserts by ``KEY`` into a table partitioned by ``PARTITIONING`` (default: ticker).

    Spark may replay the last batch after a restart, which is safe because upserts are idempotent.
    """

    KEY: tuple[str, ...]
    PARTITIONING: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._layout = self.KEY, self.PARTITIONING or partition_by_ticker(spark)
        self._table = KeyedTable(spark, f"{location}/table", *self._layout)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _plan(self, stream: DataFrame) -> DataFrame:
        """Return the stream of changed rows."""

    def _merge(self, batch: DataFrame) -> None:
        self._table.upsert(batch)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._plan(stream).writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch, _: self._merge(batch))


class IncrementalRecomputeJob(UpsertJob):
    """A job that appends records to a ledger and recomputes each affected ``KEY`` from it."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._ledger = AppendOnlyTable(
            spark, f"{location}/ledger", *self._layout, self._condense
        )

    @abstractmethod
    def _condense(self, records: DataFrame) -> DataFrame:
        """Drop duplicates and records that can no longer affect the result."""

    @abstractmethod
    def _derive(self, records: DataFrame) -> DataFrame:
        """Compute the output rows for a set of keys from all of their compacted records."""

    def _merge(self, batch: DataFrame) -> None:
        merge_batch(batch, self._ledger, self._table, self._derive)
