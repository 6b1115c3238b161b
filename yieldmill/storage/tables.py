"""Incrementally updated Parquet tables whose update cost scales with batch size, not history.

Every write creates a new *part*, which becomes visible once it is recorded in the commit log, so a
crash at any point leaves the previous table readable. Partitioned tables track a list of parts per
period or ticker bucket. Only the partitions affected by a batch are read, appended to or compacted.

Rows within a part are clustered by partition, so Parquet statistics enable data skipping, and a
batch that corrects a few days in each of many months doesn't create a small file per month. Base
parts are also split into ``shelf`` subfolders, each covering a range of 100 partition IDs, such as
the months of one year.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldmill.operators.sieve import prefilter_by_keys
from yieldmill.storage.files import list_folder, delete_folder
from yieldmill.storage.journal import CommitLog
from yieldmill.storage.workspace import temporary_steps, write_parquet

# A partition is compacted once it has this many parts, which bounds read amplification.
MAX_PARTS = 16

TICKER_BUCKETS_SETTING = "spark.yieldmill.tickerBuckets"
DEFAULT_TICKER_BUCKETS = 16

_SHELF, _PARTITIONS_PER_SHELF = "shelf", 100
_BASE, _CHANGES = "base", "changes"
# A row's stamp encodes its part and partition: part number * _STAMPS_PER_PART + partition ID.
_STAMP, _STAMPS_PER_PART = "_stamp", 2**32
_DELETED = "_deleted"

Parts = Mapping[str, Sequence[str]]


def partition_by_month(day: str) -> str:
    """Return a SQL partition expression for a column's calendar month, such as 202605."""
    return f"year({day}) * 100 + month({day})"


def partition_by_ticker(spark: SparkSession) -> str:
    """Return a SQL partition expression that hashes tickers into the configured bucket count."""
    num_buckets = int(
        spark.conf.get(TICKER_BUCKETS_SETTING, str(DEFAULT_TICKER_BUCKETS))
    )
    return f"pmod(hash(ticker), {num_buckets})"


class _CommitLogTable:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._journal = CommitLog(spark, location)

    def exists(self) -> bool:
        """Return whether the table has any commits, even if it is empty."""
        return self._journal.last() is not None

    def _state(self) -> dict:
        state = self._journal.last()
        if state is None:
            raise FileNotFoundError(f"No table is stored at {self._location}")
        return state


class Table(_CommitLogTable):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        state = self._state()
        reader = self._spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(f"{self._location}/{state['part']}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written."""
        part = f"part-{uuid.uuid4().hex}"
        written_df = write_parquet(rows, f"{self._location}/{part}")
        self._journal.append({"part": part, "schema": rows.schema.jsonValue()})
        return written_df


class PartitionedTable(_CommitLogTable, ABC):
    """A partitioned table with a non-null ``key``.

    ``partitioning`` is an integer SQL expression over the key, and is fixed by the first write.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: Sequence[str], partitioning: str
    ):
        super().__init__(spark, location)
        self.key = list(key)
        self._blank = {
            "partitioning": partitioning,
            "parts": {},
            "last_part": 0,
            "notes": {},
        }
        self._written: set[str] = set()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot. Only partitions with multiple parts are merged on read."""
        state = self._state()
        requested = (
            state["parts"].keys() if partitions is None else set(map(str, partitions))
        )
        parts = {
            name: folders
            for name, folders in state["parts"].items()
            if name in requested
        }
        uncompacted = {
            name: folders for name, folders in parts.items() if len(folders) > 1
        }
        compacted = {
            name: folders for name, folders in parts.items() if name not in uncompacted
        }
        df = self._unmarked(self._scan(state, compacted))
        if uncompacted:
            base = self._scan(
                state, {name: folders[:1] for name, folders in uncompacted.items()}
            )
            changes = self._scan(
                state, {name: folders[1:] for name, folders in uncompacted.items()}
            )
            df = df.unionByName(self._unmarked(self._resolve(base, changes)))
        return df

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, scanning only their partitions."""
        keys = keys.select(*self.key)
        key_partitions = (
            keys.selectExpr(self._state()["partitioning"]).distinct().collect()
        )
        df = self.read([partition for (partition,) in key_partitions])
        return df.join(keys, self.key, "left_semi").select(*df.columns)

    def partitions(self) -> dict[int, int]:
        """Return the number of parts in each partition."""
        return {
            int(name): len(folders) for name, folders in self._state()["parts"].items()
        }

    def notes(self) -> dict:
        """Return the custom metadata recorded by ``fold``."""
        return self._state()["notes"]

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table with ``rows``.

        Set ``gathered`` to skip the shuffle when the rows are already clustered, with only a few
        table partitions per task.
        """
        self._commit(
            {**(self._journal.last() or self._blank), "parts": {}},
            rows,
            _BASE,
            gathered,
        )

    def fold(
        self,
        partitions: Collection[int],
        keep: Column | None = None,
        drop: Collection[int] = (),
        **notes: str,
    ) -> None:
        """Compact the given partitions to one part each, retaining only rows that match ``keep``.

        The same commit removes the partitions in ``drop`` without reading them, and records
        ``notes`` as metadata.
        """
        state, removed = self._state(), {*map(str, partitions), *map(str, drop)}
        retained_parts = {
            name: folders
            for name, folders in state["parts"].items()
            if name not in removed
        }
        df = self.read(partitions)
        state = {**state, "parts": retained_parts, "notes": state["notes"] | notes}
        self._commit(state, df if keep is None else df.filter(keep), _BASE)

    def release(self) -> list[str]:
        """Vacuum unreferenced folders written by this instance, and return those from earlier runs.

        DataFrames read before the last compaction may no longer be usable afterwards.
        """
        parts = [
            f"{self._location}/{name}"
            for name in list_folder(self._spark, self._location)
        ]
        existing_folders = {part for part in parts if part.endswith(_CHANGES)}
        for part in (part for part in parts if part.endswith(_BASE)):
            existing_folders |= {
                f"{part}/{n}"
                for n in list_folder(self._spark, part)
                if n.startswith(_SHELF)
            }
        unreferenced = existing_folders - self._folders(self._state()["parts"])
        for folder in self._written & unreferenced:
            delete_folder(self._spark, folder)
        return sorted(unreferenced - self._written)

    @abstractmethod
    def _resolve(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge each partition's first part (``base``) with its later parts (``changes``)."""

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows

    def _unmarked(self, rows: DataFrame) -> DataFrame:
        return rows.drop(_STAMP)

    def _extend(self, rows: DataFrame) -> Callable[[], DataFrame]:
        if not self.exists():
            return self._commit(self._blank, rows, _CHANGES)
        if to_compact := [
            name
            for name, num_parts in self.partitions().items()
            if num_parts >= MAX_PARTS
        ]:
            self.fold(to_compact)
        return self._commit(self._state(), rows, _CHANGES)

    def _commit(
        self, state: dict, rows: DataFrame, kind: str, gathered: bool = False
    ) -> Callable[[], DataFrame]:
        """Commit ``rows`` as a new part on top of ``state``. Return a function that reads it."""
        part_number = state["last_part"] + 1
        partition_expr = F.expr(state["partitioning"])
        rows = self._marked(rows).withColumn(
            _STAMP, partition_expr + part_number * _STAMPS_PER_PART
        )
        incoming_schema = rows.schema.simpleString()
        table_schema = (
            StructType.fromJson(state["schema"]).simpleString()
            if state["parts"]
            else incoming_schema
        )
        if incoming_schema != table_schema:
            raise ValueError(
                f"{self._location} holds {table_schema}, not {incoming_schema}"
            )

        part = f"part-{part_number}-{uuid.uuid4().hex}-{kind}"
        clustered_df = rows if gathered else rows.hint("rebalance", _STAMP)
        if kind == _BASE:
            output_df = clustered_df.withColumn(
                _SHELF, F.floor(partition_expr / _PARTITIONS_PER_SHELF)
            )
            writer = output_df.sortWithinPartitions(_SHELF, _STAMP).write.partitionBy(
                _SHELF
            )
        else:
            writer = clustered_df.sortWithinPartitions(_STAMP).write
        writer.parquet(f"{self._location}/{part}")

        new_parts = dict.fromkeys(self._partitions_of(part), [part])
        self._written |= self._folders(new_parts)
        parts = state["parts"] | {
            name: [*state["parts"].get(name, []), part] for name in new_parts
        }
        state = {
            **state,
            "parts": parts,
            "last_part": part_number,
            "schema": rows.schema.jsonValue(),
        }
        self._journal.append(state)
        return lambda: self._unmarked(self._scan(state, new_parts))

    def _scan(self, state: dict, parts: Parts) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not parts:
            return self._spark.range(0).select(
                F.inline(F.array(F.lit(None).cast(schema)))
            )
        stamps = [
            _first_stamp(part) + int(name) for name in parts for part in parts[name]
        ]
        df = self._spark.read.schema(schema).parquet(*sorted(self._folders(parts)))
        return df.filter(f"{_STAMP} IN ({', '.join(map(str, stamps))})")

    def _partitions_of(self, part: str) -> list[str]:
        df = self._spark.read.schema(f"{_STAMP} long").parquet(
            f"{self._location}/{part}"
        )
        stamps = df.select(_STAMP).distinct().collect()
        return [str(stamp - _first_stamp(part)) for (stamp,) in stamps]

    def _folders(self, parts: Parts) -> set[str]:
        def get_part_path(partition: int, part: str) -> str:
            subfolder = f"/{_SHELF}={partition // _PARTITIONS_PER_SHELF}"
            return f"{self._location}/{part}{subfolder if part.endswith(_BASE) else ''}"

        return {
            get_part_path(int(name), part) for name in parts for part in parts[name]
        }


class AppendOnlyTable(PartitionedTable):
    """An append-only table of ingested facts.

    ``condense`` drops each key's redundant rows, such as duplicates and superseded updates. It is
    applied within each batch and again across batches, so batches may be replayed or appended out
    of order. Rows passed to ``replace`` must already have had ``condense`` applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        partitioning: str,
        condense: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location, key, partitioning)
        self._condense = condense

    def append(self, batch: DataFrame) -> None:
        """Append a batch without reading it back."""
        self._extend(self._condense(batch))

    def add(self, batch: DataFrame) -> DataFrame:
        """Append a batch and return it as written."""
        return self._extend(self._condense(batch))()

    def _resolve(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        base = self._unmarked(base)
        changes = self._unmarked(changes)
        # A join would shuffle the entire base once there are too many changed keys to broadcast.
        partition_expr = F.expr(self._state()["partitioning"])
        candidates_df, unchanged_df = prefilter_by_keys(
            base, changes.select(*self.key), partition_expr
        )
        return unchanged_df.unionByName(
            self._condense(changes.unionByName(candidates_df))
        )


class KeyedTable(PartitionedTable):
    """A table that supports upserts and deletes by key. A key may have multiple rows."""

    def upsert(self, rows: DataFrame, delete_where: Column | None = None) -> None:
        """Replace the rows of every key in ``rows``; ``delete_where`` marks rows as tombstones."""
        self._extend(
            rows if delete_where is None else rows.withColumn(_DELETED, delete_where)
        )

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given ``keys`` with ``rows``, deleting any key that has no new rows."""
        tombstones = keys.select(*self.key, F.lit(True).alias(_DELETED))
        upserts = rows.withColumn(_DELETED, F.lit(False))
        self._extend(
            upserts.unionByName(tombstones, allowMissingColumns=True)
            if self.exists()
            else upserts
        )

    def _resolve(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        latest_stamps = changes.groupBy(*self.key).agg(F.max(_STAMP).alias(_STAMP))
        latest_changes = changes.join(latest_stamps, [*self.key, _STAMP], "left_semi")
        return base.join(latest_stamps, self.key, "left_anti").unionByName(
            latest_changes
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if _DELETED in rows.columns
            else rows.withColumn(_DELETED, F.lit(False))
        )

    def _unmarked(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(_DELETED)).drop(_DELETED, _STAMP)


def merge_batch(
    batch: DataFrame,
    facts: AppendOnlyTable,
    results: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to ``facts`` and recompute the results for the affected keys.

    Results depend only on the set of facts, so the call is idempotent and safe to retry.
    """
    has_history = facts.exists()
    appended_df = facts.add(batch)
    affected_keys = appended_df.select(*results.key).distinct()
    with temporary_steps(batch.sparkSession):
        results.replace_keys(
            affected_keys,
            transform(facts.matching(affected_keys) if has_history else appended_df),
        )


def _first_stamp(part: str) -> int:
    return int(part.split("-")[1]) * _STAMPS_PER_PART
