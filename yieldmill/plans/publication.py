"""Write-audit-publish: marts become visible to readers only after validation."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldmill.models.relations import MARTS, Relations
from yieldmill.operators.cleaning import union_all
from yieldmill.quality.checks import with_failed_checks
from yieldmill.quality.suite import CHECKS
from yieldmill.session import run_concurrently
from yieldmill.storage.journal import CommitLog
from yieldmill.storage.workspace import write_parquet

STAGES = ("built", "held", "published")


class Publication:
    """The marts published at a location, accessed by name: ``publication["mart_sectors"]``.

    Each version has its own directory. A single commit atomically switches readers to all five
    marts, so a failure before the commit leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._journal = CommitLog(spark, location)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self._edition(), "published", name)

    def held(self, name: str) -> DataFrame:
        """Return a published mart's quarantined rows, each with its ``failed_checks``."""
        return self._read(self._edition(), "held", name)

    def publish(self, relations: Relations) -> None:
        """Build the marts, quarantine rows that fail any check, and publish the rest."""
        version_dir = f"edition-{uuid.uuid4().hex}"
        marts = {name: relations[name] for name in MARTS}
        schemas = run_concurrently(
            self._spark, lambda name: self._audit(version_dir, name, marts[name]), MARTS
        )
        self._journal.append(
            {"folder": version_dir, "schemas": dict(zip(MARTS, schemas))}
        )

    def row_counts(self) -> DataFrame:
        """Count each mart's built, held and published rows from the stored files."""
        version = self._edition()
        counts = union_all(
            self._read(version, stage, name).agg(
                F.lit(name).alias("relation"), F.count("*").alias(stage)
            )
            for name in MARTS
            for stage in STAGES
        )
        return counts.groupBy("relation").agg(
            *[F.sum(s).alias(f"{s}_rows") for s in STAGES]
        )

    def _audit(self, version_dir: str, name: str, mart: DataFrame) -> dict[str, dict]:
        """Write a mart's built, held and published stages and return their schemas."""
        built = write_parquet(mart, self._path(version_dir, "built", name))
        checked = with_failed_checks(built, CHECKS[name])
        is_valid = F.size("failed_checks") == 0
        splits = {
            "held": checked.filter(~is_valid),
            "published": checked.filter(is_valid).drop("failed_checks"),
        }
        for stage, df in splits.items():
            df.write.parquet(self._path(version_dir, stage, name))
        stages = {"built": built, **splits}
        return {stage: df.schema.jsonValue() for stage, df in stages.items()}

    def _edition(self) -> dict:
        version = self._journal.last()
        if version is None:
            raise LookupError(f"Nothing has been published at {self._location}")
        return version

    def _read(self, version: dict, stage: str, name: str) -> DataFrame:
        schema = StructType.fromJson(version["schemas"][name][stage])
        return self._spark.read.schema(schema).parquet(
            self._path(version["folder"], stage, name)
        )

    def _path(self, version_dir: str, stage: str, name: str) -> str:
        return f"{self._location}/{version_dir}/{stage}/{name}"
