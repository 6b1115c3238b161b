"""Change tracking for the company list and fundamentals snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.operators.ordered import last_before, running_totals
from yieldmill.operators.series import latest_per_key
from yieldmill.storage.tables import (
    KeyedTable,
    AppendOnlyTable,
    partition_by_ticker,
    merge_batch,
)
from yieldmill.storage.workspace import materialize

COMPANY_LIST_COLUMNS = ("company_name", "sector", "consecutive_years")
VERSIONED_COLUMNS = ("long_name", "industry", "currency", "dividend_rate")


class CompanyRegistry:
    """One row per company ever listed, with its change status from the latest list edition."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(
            spark, location, ["ticker"], partition_by_ticker(spark)
        )

    def start_from(self, companies: DataFrame) -> None:
        """Initialize the registry from the current company list, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                _classify_changes(
                    _prepare_entries(companies).withColumn("old", F.col("new"))
                )
            )

    def merge(self, company_list: DataFrame) -> None:
        """Upsert a new edition of the list, marking companies missing from it as inactive.

        An edition identical to the active list is treated as a replay, so the ``change_kind``
        values from its first merge are preserved.
        """
        stored = self._table.read()
        active = stored.filter("is_active").select(
            "ticker",
            F.struct(*COMPANY_LIST_COLUMNS).alias("old"),
            F.col("change_kind").alias("old_mark"),
        )
        joined = materialize(
            active.join(_prepare_entries(company_list), "ticker", "full")
        )
        has_changed = ~F.col("old").eqNullSafe(F.col("new"))
        if not joined.filter(has_changed).isEmpty():
            self._table.upsert(
                _classify_changes(
                    joined.filter(has_changed | (F.col("old_mark") != "same"))
                )
            )

    def read(self) -> DataFrame:
        return self._table.read()


class FundamentalsVersions:
    """A slowly changing dimension of each company's name, industry, currency and dividend rate.

    Snapshots are also stored, so a late-arriving snapshot can still split an existing version.
    """

    def __init__(self, spark: SparkSession, location: str):
        layout = ["ticker"], partition_by_ticker(spark)
        self._snapshots = AppendOnlyTable(
            spark, f"{location}/snapshots", *layout, _deduplicate_snapshots
        )
        self._versions = KeyedTable(spark, f"{location}/versions", *layout)

    def merge(self, snapshots: DataFrame, precedence: int = 0) -> None:
        """Merge snapshots, keeping the one with the highest precedence per ticker and timestamp."""
        batch = snapshots.select(
            "ticker",
            "extracted_at",
            F.lit(precedence).alias("precedence"),
            *VERSIONED_COLUMNS,
        )
        merge_batch(batch, self._snapshots, self._versions, _versions)

    def read(self) -> DataFrame:
        return self._versions.read()


def _prepare_entries(companies: DataFrame) -> DataFrame:
    """Deduplicate by ticker and pack the company list columns into the ``new`` struct."""
    valid = companies.select("ticker", *COMPANY_LIST_COLUMNS).dropna(subset="ticker")
    deduplicated = latest_per_key(
        valid, ["ticker"], ["consecutive_years", "sector", "company_name"]
    )
    return deduplicated.select("ticker", F.struct(*COMPANY_LIST_COLUMNS).alias("new"))


def _classify_changes(entries: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return entries.select(
        "ticker",
        change_kind.alias("change_kind"),
        *[F.coalesce(new, old)[name].alias(name) for name in COMPANY_LIST_COLUMNS],
        old["sector"].alias("previous_sector"),
        old["consecutive_years"].alias("previous_years"),
        new.isNotNull().alias("is_active"),
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    return latest_per_key(snapshots, ["ticker", "extracted_at"], ["precedence"])


def _versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, avoiding plain per-ticker windows as snapshot counts are unbounded."""
    keys, order_by = ["ticker"], ["extracted_at"]
    values = F.struct(*VERSIONED_COLUMNS)
    with_previous = last_before(
        materialize(snapshots), keys, order_by, values, "before"
    )
    starts_version = ~F.col("before").eqNullSafe(values)
    numbered = running_totals(
        with_previous, keys, order_by, version_no=starts_version.cast("int")
    )

    # Duplicate each version's first snapshot into the previous version to set its valid_to.
    is_closing = F.col("closes")
    version_no = F.col("version_no")
    closes_previous = starts_version & (version_no > 1)
    closing_flags = F.when(closes_previous, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        numbered.withColumn("closes", F.explode(closing_flags))
        .groupBy(
            "ticker",
            (version_no - is_closing.cast("int")).cast("int").alias("version_no"),
        )
        .agg(
            *[
                F.max(F.when(~is_closing, F.col(name))).alias(name)
                for name in VERSIONED_COLUMNS
            ],
            F.min("extracted_at").alias("valid_from"),
            F.max(F.when(is_closing, F.col("extracted_at"))).alias("valid_to"),
            F.bool_and(~is_closing).alias("is_current"),
            F.count_if(~is_closing).alias("snapshot_count"),
        )
    )
