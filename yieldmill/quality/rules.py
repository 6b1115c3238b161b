"""User-defined data quality and freshness rules, declared in a TOML file with one table per rule.

Every rule requires a ``relation``, a ``column`` and a ``check`` type. The ``not_null``, ``unique``
and ``not_negative`` checks take no parameters; ``accepted_values`` takes ``accepted``, and
``between_values`` takes ``low`` and ``high``. All of these may set ``severity = "warn"``. The
``freshness`` check takes ``warn_after_days`` and ``error_after_days``. See ``rules.toml`` for an
example.
"""

import tomllib
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.models.relations import Relations
from yieldmill.quality import checks
from yieldmill.quality.freshness import FreshnessThreshold
from yieldmill.quality.suite import Verdict
from yieldmill.session import run_concurrently
from yieldmill.storage.workspace import write_output

_CHECK_FACTORIES = {
    "not_null": lambda column: checks.not_null(column)[0],
    "unique": checks.unique,
    "not_negative": checks.not_negative,
    "accepted_values": checks.accepted_values,
    "between_values": checks.between_values,
    "freshness": FreshnessThreshold,
}
_REPORT_SCHEMA = """array<struct<
    rule_name: string, relation: string, column_name: string, failures: bigint,
    age_seconds: double, status: string, severity: string, warn_after_days: double,
    error_after_days: double>>"""


class InvalidRule(ValueError):
    """Raised when a rule references an unknown relation, column, check type or setting."""


class Rule(NamedTuple):
    """A named constraint on one column of a relation."""

    name: str
    relation: str
    demand: checks.Check | FreshnessThreshold


def parse_rules(text: str) -> list[Rule]:
    """Parse and validate rules from TOML text."""
    rules = []
    for name, config in tomllib.loads(text).items():
        try:
            relation, factory = (
                config.pop("relation"),
                _CHECK_FACTORIES[config.pop("check")],
            )
            severity = config.pop("severity", None)
            constraint = factory(**config)
            constraint = (
                replace(constraint, severity=severity) if severity else constraint
            )
        except (AttributeError, KeyError, TypeError) as exc:
            raise InvalidRule(f"Rule {name}: missing or unknown {exc}") from exc
        if severity not in (None, "error", "warn"):
            raise InvalidRule(f"Rule {name}: unknown severity {severity}")
        rules.append(Rule(name, relation, constraint))
    if not rules:
        raise InvalidRule("The file declares no rule")
    return rules


def run_rules(
    rules: list[Rule], relations: Relations, check_time: datetime, output_dir: str
) -> Verdict:
    """Evaluate all rules as of ``check_time`` (UTC), even if some fail, and write ``rule_report``.

    No rules are run if any of them references a relation or column that doesn't exist.
    """
    tables = {rule.name: _resolve_rule_table(rule, relations) for rule in rules}
    spark = tables[rules[0].name].sparkSession
    results = run_concurrently(
        spark, lambda rule: _evaluate_rule(rule, tables[rule.name], check_time), rules
    )
    report = spark.range(1, numPartitions=1).select(
        F.inline(constant(results, _REPORT_SCHEMA))
    )
    return Verdict.of(write_output(report, output_dir, "rule_report"), "Declared rules")


def _resolve_rule_table(rule: Rule, relations: Relations) -> DataFrame:
    try:
        table = relations[rule.relation]
    except KeyError as exc:
        raise InvalidRule(
            f"Rule {rule.name}: unknown relation {rule.relation}"
        ) from exc
    if rule.demand.column not in table.columns:
        raise InvalidRule(
            f"Rule {rule.name}: {rule.relation} has no column {rule.demand.column}"
        )
    return table


def _evaluate_rule(rule: Rule, table: DataFrame, check_time: datetime) -> dict:
    constraint = rule.demand
    result = {
        "rule_name": rule.name,
        "relation": rule.relation,
        "column_name": constraint.column,
    }
    if isinstance(constraint, FreshnessThreshold):
        return result | constraint.judge(
            constraint.newest(table, check_time), check_time
        )
    failures = checks.count_failures(table, [constraint]).first().failures
    status = constraint.severity if failures else "pass"
    return result | {
        "failures": failures,
        "status": status,
        "severity": constraint.severity,
    }
