"""Build the warehouse from the raw tables and read its relations.

Each layer is a persistent namespace: a catalog section in the commit log, a subdirectory for its
tables and a prefix for its SQL names. Any session can open the warehouse by its location.
A build writes its tables alongside the previous build's, and commits each table only once it is
fully written. Rerun an interrupted build to resume it.
"""

import logging
import threading
from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldmill.models.glossary import column_description, with_column_comments
from yieldmill.models.relations import RELATIONS, SHARED_STEPS, STEPS_BY_MART, Models
from yieldmill.operators.cleaning import union_labelled
from yieldmill.session import run_concurrently
from yieldmill.sources.tables import read_table
from yieldmill.storage.editions import resolve_table_path
from yieldmill.storage.files import absolute_path, fingerprint
from yieldmill.storage.journal import CommitLog

log = logging.getLogger(__name__)

INPUTS = ("companies", "raw_prices", "raw_dividends", "raw_fundamentals")
TABLES = tuple(
    name for name, relation in RELATIONS.items() if relation.stored_as == "table"
)


class Warehouse:
    """The relations at a location, as of the time it was opened: ``warehouse["stg_prices"]``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._state = CommitLog(spark, location).last()
        if self._state is None:
            raise LookupError(f"No warehouse has been built at {location}")

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's last committed version, or a view over the last build's raw tables."""
        if RELATIONS[name].stored_as == "view":
            return self._views[name].to(
                with_column_comments(name, self._views[name].schema)
            )
        if name not in self._state["tables"]:
            raise LookupError(f"{name} has not been built at {self._location}")
        return _read_stored(
            self._spark, self._location, name, self._state["tables"][name]
        )

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's relations, keyed by name."""
        return {name: self[name] for name in self.catalog()[layer]}

    def catalog(self) -> dict[str, dict[str, dict]]:
        """Return each relation's type, description and column descriptions, by layer and name."""
        return self._state["catalog"]

    def as_built(self) -> dict[str, DataFrame]:
        """Return all relations. Views reuse materialized steps if the raw files are unchanged."""
        request = self._state["request"]
        views = self._new_views()
        if request["files"] == _fingerprint_inputs(self._spark, request["input_dir"]):
            steps = self._state["steps"]
            read_step = partial(_read_stored, self._spark, self._location)
            views.share_steps(list(steps), lambda name, _: read_step(name, steps[name]))
        return {
            name: self[name] if name in TABLES else views[name] for name in RELATIONS
        }

    def expose(self, prefix: str = "") -> None:
        """Register every relation as a temporary view named ``<prefix><layer>__<relation>``."""
        for name, relation in RELATIONS.items():
            self[name].createOrReplaceTempView(f"{prefix}{relation.layer}__{name}")

    def register(self, prefix: str) -> None:
        """Register the tables in the metastore, in one ``<prefix>_<layer>`` database per layer.

        Each is registered as a view over the committed files, so registering a later build
        switches readers over without the name ever being unavailable.
        """
        for name, table in self._state["tables"].items():
            database = _quote_identifier(f"{prefix}_{RELATIONS[name].layer}")
            path = absolute_path(
                self._spark, _table_path(self._location, name, table["build"])
            )
            query = f"SELECT * FROM parquet.{_quote_identifier(path)}"
            self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self._spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {query}")
            self._spark.sql(f"ALTER VIEW {database}.{name} AS {query}")

    def inventory(self) -> DataFrame:
        """List every relation with its layer, type, and actual row and column counts."""
        stats = {
            name: df.agg(
                F.lit(RELATIONS[name].layer).alias("layer"),
                F.lit(RELATIONS[name].stored_as).alias("stored_as"),
                F.count("*").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
            )
            for name, df in self.as_built().items()
        }
        return union_labelled("relation", stats)

    def finished_tables(self) -> DataFrame:
        """List every stored table with its row count and the build run that committed it."""
        stats = {
            name: self[name].agg(
                F.lit(table["run"]).alias("finished_in_run"),
                F.count("*").alias("row_count"),
            )
            for name, table in self._state["tables"].items()
        }
        return union_labelled("relation", stats)

    @cached_property
    def _views(self) -> Models:
        return self._new_views()

    def _new_views(self) -> Models:
        request = self._state["request"]

        def read_source(table: str) -> DataFrame:
            if table in TABLES:
                return self[table]
            return read_table(self._spark, request["input_dir"], table)

        return Models(
            read_source, date.fromisoformat(request["run_date"]), **request["settings"]
        )


class BuildRun:
    """A single run of a warehouse build. ``settings`` are passed to :class:`Models`.

    Resumes the last build if it is incomplete and has the same run date, settings and input
    files, reusing its committed tables and steps. Otherwise starts a new build, which recomputes
    everything.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        location: str,
        run_date: date,
        **settings: int,
    ):
        validated_inputs = run_concurrently(
            spark, lambda table: read_table(spark, input_dir, table), INPUTS
        )
        self._new_models = partial(
            Models, dict(zip(INPUTS, validated_inputs)).get, run_date, **settings
        )
        self._spark = spark
        self._location = location
        self._journal = CommitLog(spark, location)
        self._recording = threading.Lock()

        request = {
            "input_dir": absolute_path(spark, input_dir),
            "run_date": run_date.isoformat(),
            "settings": settings,
            "files": _fingerprint_inputs(spark, input_dir),
        }
        initial_state = {
            "build": 0,
            "request": None,
            "tables": {},
            "steps": {},
            "catalog": {},
        }
        self._state = initial_state | (self._journal.last() or {})
        if self._state["request"] == request and self.pending():
            self._state["run"] += 1
        else:
            self._state.update(
                build=self._state["build"] + 1, run=1, request=request, steps={}
            )
        self._journal.append(self._state)

    def pending(self) -> list[str]:
        """Return the tables that this build has not committed yet."""
        tables = self._state["tables"]
        build_no = self._state["build"]
        return [
            name for name in TABLES if tables.get(name, {}).get("build") != build_no
        ]

    def store(self, names: Iterable[str]) -> None:
        """Write the tables concurrently, committing each as soon as it is fully written."""
        names = list(names)
        models = self._models_for(names)
        for name, relation in RELATIONS.items():
            if name in names or name not in TABLES:
                self._state["catalog"].setdefault(relation.layer, {})[name] = {
                    "stored_as": relation.stored_as,
                    "description": relation.description,
                    "columns": {
                        c: column_description(name, c) for c in models[name].columns
                    },
                }

        def write_and_commit(name: str) -> None:
            self._write(name, models[name])
            self._record(
                "tables", name, with_column_comments(name, models[name].schema)
            )

        run_concurrently(self._spark, write_and_commit, names)

    def write(self, name: str) -> None:
        """Write a table's files without committing them, so they are not yet visible to readers."""
        self._write(name, self._models_for([name])[name])

    def _models_for(self, tables: list[str]) -> Models:
        """Return the models, materializing the steps that ``tables`` depend on once per build."""

        def materialize_step(name: str, df: DataFrame) -> DataFrame:
            if name not in self._state["steps"]:
                self._write(name, df)
                self._record("steps", name, df.schema)
            return _read_stored(
                self._spark, self._location, name, self._state["steps"][name]
            )

        required_steps = [
            s
            for s in SHARED_STEPS
            if any(s in STEPS_BY_MART.get(table, ()) for table in tables)
        ]
        return self._new_models().share_steps(required_steps, materialize_step)

    def _write(self, name: str, df: DataFrame) -> None:
        """Write a table or step, overwriting any output left by an interrupted run."""
        path = _table_path(self._location, name, self._state["build"])
        df.write.mode("overwrite").parquet(path)

    def _record(self, section: str, name: str, schema: StructType) -> None:
        with self._recording:
            self._state[section][name] = {
                "build": self._state["build"],
                "run": self._state["run"],
                "schema": schema.jsonValue(),
            }
            self._journal.append(self._state)
        log.info("Stored %s", name)


def build_warehouse(
    spark: SparkSession, input_dir: str, location: str, run_date: date, **settings: int
) -> Warehouse:
    """Build the full warehouse, or resume an interrupted build, and register its temporary views.

    Rows that fail data quality checks don't stop the build; the checks run as a separate job.
    """
    run = BuildRun(spark, input_dir, location, run_date, **settings)
    run.store(run.pending())
    warehouse = Warehouse(spark, location)
    warehouse.expose()
    return warehouse


def _fingerprint_inputs(spark: SparkSession, input_dir: str) -> list[str | None]:
    return [
        fingerprint(spark, resolve_table_path(spark, input_dir, table))
        for table in INPUTS
    ]


def _read_stored(
    spark: SparkSession, location: str, name: str, record: dict
) -> DataFrame:
    reader = spark.read.schema(StructType.fromJson(record["schema"]))
    return reader.parquet(_table_path(location, name, record["build"]))


def _table_path(location: str, name: str, build_no: int) -> str:
    subdir = RELATIONS[name].layer if name in TABLES else "steps"
    return f"{location}/{subdir}/{name}/build-{build_no}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
