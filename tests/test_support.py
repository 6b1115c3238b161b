"""Tests for the table comparison helper that most other tests rely on."""

import pyarrow as pa
import pytest

from tests.support import FLOAT_TOLERANCE, describe_differences, run_duckdb_sql

EXPECTED = pa.table({"ticker": ["A", "B", "B"], "value": [1.0, None, 2.0]})


def test_ignores_row_order_and_floating_point_error():
    shuffled = pa.table({"ticker": ["B", "A", "B"], "value": [2.0, 1 + 1e-14, None]})
    assert not describe_differences(shuffled, EXPECTED)


@pytest.mark.parametrize(
    "columns",
    [
        {"ticker": ["A", "B", "B"], "value": [1.000001, None, 2.0]},
        {"ticker": ["A", "B", "B"], "value": [1.0, 0.0, 2.0]},
        {"ticker": ["A", "B", "b"], "value": [1.0, None, 2.0]},
        {"ticker": ["A", "B", "B", "B"], "value": [1.0, None, 2.0, 2.0]},
        {"ticker": ["A", "B", "B"], "value": [1, None, 2]},
        {"value": [1.0, None, 2.0], "ticker": ["A", "B", "B"]},
    ],
)
def test_detects_differences_in_values_duplicates_types_and_column_order(columns):
    assert describe_differences(pa.table(columns), EXPECTED)


def test_tolerates_last_digit_difference_only_for_rounding_ties(empty_dir):
    values = "(VALUES ('half', 0.125e0), ('near', 0.1251e0)) AS given (name, x)"
    sql = f"SELECT name, round(x, 2) AS y FROM {values}"
    expected, *perturbed = (
        run_duckdb_sql(sql, empty_dir, eps)
        for eps in (0, -FLOAT_TOLERANCE, FLOAT_TOLERANCE)
    )
    assert not describe_differences(
        pa.table({"name": ["half", "near"], "y": [0.12, 0.13]}), expected, perturbed
    )
    assert describe_differences(
        pa.table({"name": ["half", "near"], "y": [0.13, 0.12]}), expected, perturbed
    )
