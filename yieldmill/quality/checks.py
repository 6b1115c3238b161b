"""Declarative column checks, batched so that many run in a single scan of a relation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.operators.cleaning import union_all

Severity = Literal["error", "warn"]

# Column holding the number of rows for each distinct value in a per-value check.
ROW_COUNT = "row_count"


@dataclass(frozen=True)
class Check:
    """A data quality rule on a single column.

    ``offends`` is the failure predicate, evaluated per row or, if ``per_value`` is set, per
    distinct value. A null result counts as a pass.
    """

    name: str
    column: str
    offends: Callable[[Column], Column]
    per_value: bool = False
    severity: Severity = "error"

    def condition(self) -> Column:
        return self.offends(F.col(self.column))


def not_null(*columns: str) -> list[Check]:
    """Require each of the columns to be non-null."""
    return [
        Check("not_null", column, lambda value: value.isNull()) for column in columns
    ]


def unique(column: str) -> Check:
    """Require non-null values to be unique."""
    return Check(
        "unique",
        column,
        lambda v: v.isNotNull() & (F.col(ROW_COUNT) > 1),
        per_value=True,
    )


def accepted_values(column: str, accepted: Sequence[str]) -> Check:
    """Require values to be in ``accepted``."""
    return Check(
        "accepted_values", column, lambda v: ~v.isin(*accepted), per_value=True
    )


def not_negative(column: str) -> Check:
    """Require values to be non-negative."""
    return Check("not_negative", column, lambda value: value < 0)


def between_values(
    column: str, low: float, high: float, severity: Severity = "error"
) -> Check:
    """Require values to be between ``low`` and ``high``, inclusive."""
    return Check(
        "between_values", column, lambda v: ~v.between(low, high), severity=severity
    )


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with the number of failing rows or values as ``failures``.

    Row-level checks are counted in the same scan as the first per-value check, if any.
    """
    row_checks = [check for check in checks if not check.per_value]
    value_checks = [check for check in checks if check.per_value]
    batches = [row_checks + value_checks[:1], *[[check] for check in value_checks[1:]]]
    return union_all(_count_batch(df, batch) for batch in batches)


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return rows that fail row-level checks, once per failed check, with the check's metadata."""
    conditions = [check.condition() for check in checks]
    failed_checks = [
        F.when(condition, _check_metadata_struct(check))
        for check, condition in zip(checks, conditions)
    ]
    failing_rows = df.filter(reduce(lambda acc, condition: acc | condition, conditions))
    return failing_rows.select("*", F.inline(F.array_compact(F.array(*failed_checks))))


def find_failing_values(df: DataFrame, check: Check) -> DataFrame:
    """Return the distinct values that fail a check, each with its ``row_count``."""
    return (
        df.groupBy(check.column)
        .agg(F.count("*").alias(ROW_COUNT))
        .filter(check.condition())
    )


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_checks``, an array of the checks a row fails, formatted as ``name(column)``."""
    flagged, labels = df, []
    for index, check in enumerate(checks):
        label = F.lit(f"{check.name}({check.column})")
        if check.per_value:
            flag_col = f"_failed_{index}"
            failing_values = find_failing_values(df, check).select(
                check.column, label.alias(flag_col)
            )
            flagged = flagged.join(failing_values, check.column, "left")
            labels.append(F.col(flag_col))
        else:
            labels.append(F.when(check.condition(), label))
    return flagged.select(
        *df.columns, F.array_compact(F.array(*labels)).alias("failed_checks")
    )


def _count_batch(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate by the column of the batch's per-value check, if any, then total the failures."""
    partial_aggs = [F.count("*").alias(ROW_COUNT)]
    results = []
    for index, check in enumerate(checks):
        failures = F.count_if(check.condition())
        if not check.per_value:
            partial_aggs.append(failures.alias(f"_failures_{index}"))
            failures = F.zeroifnull(F.sum(f"_failures_{index}"))
        results.append(_check_metadata_struct(check, failures.alias("failures")))
    counts = df.groupBy(*[check.column for check in checks if check.per_value]).agg(
        *partial_aggs
    )
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _check_metadata_struct(check: Check, *extra_fields: Column) -> Column:
    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        *extra_fields,
    )
