"""Built-in data quality checks for warehouse relations, with summary and violation reports."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.models.relations import Relations
from yieldmill.models.staging import DIVIDEND_COLUMNS, PRICE_COLUMNS
from yieldmill.operators.cleaning import union_labelled
from yieldmill.quality.checks import (
    Check,
    accepted_values,
    between_values,
    count_failures,
    not_negative,
    not_null,
    find_failing_rows,
    find_failing_values,
    unique,
)
from yieldmill.settings import ACCEPTED_SECTORS
from yieldmill.storage.workspace import write_output

log = logging.getLogger(__name__)

KNOWN_SECTOR = accepted_values("sector", ACCEPTED_SECTORS)

CHECKS: dict[str, list[Check]] = {
    "stg_prices": not_null(*PRICE_COLUMNS),
    "stg_dividends": [*not_null(*DIVIDEND_COLUMNS), not_negative("dividend_amount")],
    "stg_fundamentals": [
        unique("ticker"),
        *not_null("ticker", "company_name", "sector", "consecutive_years", "currency"),
        KNOWN_SECTOR,
        not_negative("current_dividend_yield"),
        # Warn only: healthy companies can pay out more than twice their earnings in a bad year.
        between_values("payout_ratio", 0, 2, severity="warn"),
    ],
    "int_annual_dividends": not_null(
        "ticker", "dividend_year", "annual_dividend", "payment_count"
    ),
    "int_dividend_cagr": [unique("ticker"), *not_null("ticker")],
    "int_yield_history": [
        *not_null("ticker", "dividend_year", "annual_dividend", "dividend_yield"),
        not_negative("dividend_yield"),
    ],
    "mart_company_overview": [
        unique("ticker"),
        *not_null("ticker", "company_name", "sector", "consecutive_years"),
    ],
    "mart_dividend_growth": [unique("ticker"), *not_null("ticker", "company_name")],
    "mart_valuation": [unique("ticker"), *not_null("ticker")],
    "mart_sectors": [unique("sector"), *not_null("sector", "company_count")],
    "mart_buy_signals": [unique("ticker"), *not_null("ticker")],
}

_DATE_COLUMNS = {
    "stg_prices": "price_date",
    "stg_dividends": "dividend_date",
    "stg_fundamentals": "extracted_at",
}


class Verdict(NamedTuple):
    """A saved report and its most severe status: ``pass``, ``warn`` or ``error``."""

    report: DataFrame
    status: str

    @property
    def failed(self) -> bool:
        """Whether the status is ``error``. Warnings do not fail a run."""
        return self.status == "error"

    @classmethod
    def of(
        cls, report: DataFrame, label: str, statuses: Sequence[str] = ()
    ) -> "Verdict":
        """Summarize and log per-rule ``statuses``, defaulting to the report's ``status`` column."""
        counts = Counter(
            statuses or [row.status for row in report.select("status").collect()]
        )
        status = next(
            (status for status in ("error", "warn") if status in counts), "pass"
        )
        log.info("%s: %s %s", label, status, dict(counts))
        return cls(report, status)


def run_checks(
    relations: Relations,
    output_dir: str,
    checks: Mapping[str, Sequence[Check]] = CHECKS,
) -> Verdict:
    """Run all ``checks``, even if some fail, and write ``quality_report``."""
    results = union_labelled(
        "relation",
        {name: count_failures(relations[name], checks[name]) for name in checks},
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    report = write_output(
        results.withColumn("status", status), output_dir, "quality_report"
    )
    return Verdict.of(report, "Data checks")


def find_null_rows(relations: Relations) -> DataFrame:
    """Return not-null violations in the staging tables, one per failing row and column."""
    not_null_checks = _select_checks_by_kind("not_null")
    violations = {
        name: find_failing_rows(relations[name], not_null_checks[name]).select(
            "column_name", "ticker", to_calendar_date(date_column).alias("row_date")
        )
        for name, date_column in _DATE_COLUMNS.items()
    }
    return union_labelled("relation", violations)


def find_duplicate_keys(relations: Relations) -> DataFrame:
    """Return duplicate values in columns that have a uniqueness check."""
    violations = {
        name: find_failing_values(relations[name], check).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("key_value"),
            "row_count",
        )
        for name, (check,) in _select_checks_by_kind("unique").items()
    }
    return union_labelled("relation", violations)


def find_out_of_range_values(relations: Relations) -> DataFrame:
    """Return rows with a negative amount or yield, or with an implausible payout ratio."""
    violations = {}
    for name, checks in _select_checks_by_kind(
        "not_negative", "between_values"
    ).items():
        values = [
            F.when(F.col("column_name") == c.column, F.col(c.column)) for c in checks
        ]
        bad_value = F.coalesce(*values).alias("bad_value")
        violations[name] = find_failing_rows(relations[name], checks).select(
            "column_name", "check_name", "severity", "ticker", bad_value
        )
    return union_labelled("relation", violations)


def _select_checks_by_kind(*kinds: str) -> dict[str, list[Check]]:
    selected = {
        name: [c for c in checks if c.name in kinds] for name, checks in CHECKS.items()
    }
    return {name: checks for name, checks in selected.items() if checks}
