"""Column expressions, checked against hand-computed expected values."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from yieldmill.functions.dates import (
    timestamp_literal,
    seconds_between,
    to_utc_midnight,
)
from yieldmill.functions.json_values import (
    is_complete_json,
    json_arrays,
    json_number,
    json_text,
    json_type,
    json_value,
)
from yieldmill.functions.numeric import clamp, ieee_divide, round_to, whole_number


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on each input and returns results by input."""

    def evaluate_cases(expression, cases) -> dict:
        row = (
            spark.range(1).select(*[expression(F.lit(case)) for case in cases]).first()
        )
        return dict(zip(cases, row))

    return evaluate_cases


def parse_json_element(text):
    return json_arrays(json_value(F.format_string("[[%s]]", text)))[0][0]


def test_round_to_uses_double_value_not_decimal_string(evaluate):
    cases = {
        1.005: 1.0,
        0.285: 0.28,
        1.255: 1.25,
        2.675: 2.68,
        -0.125: -0.13,
        math.inf: math.inf,
    }
    assert evaluate(lambda value: round_to(value, 2), cases) == cases


def test_whole_number_rounds_half_to_even(evaluate):
    cases = {2.5: 2, 3.5: 4, 2.7: 3, -2.5: -2, -(2.0**63): -(2**63), None: None}
    assert evaluate(whole_number, cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_whole_number_raises_on_overflow_regardless_of_ansi_mode(
    evaluate, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate(whole_number, [2.0**63])


def test_division_by_zero_follows_ieee(evaluate):
    quotients = evaluate(
        lambda value: ieee_divide(value, F.lit(0.0)), [8.0, -8.0, 0.0, None]
    )
    assert math.isnan(quotients.pop(0.0))
    assert quotients == {8.0: math.inf, -8.0: -math.inf, None: None}


def test_clamp_preserves_nulls_and_ignores_null_bound(evaluate):
    cases = {-1.0: 0.0, 99.0: 99.0, None: None}
    assert evaluate(lambda value: clamp(value, 0.0, F.lit(None)), cases) == cases


def test_truncates_iso_timestamps_to_utc_midnight(evaluate):
    cases = {
        "2026-06-05T00:00:00+08:00": datetime(2026, 6, 4),
        "2026-06-05T20:00:00-04:00": datetime(2026, 6, 6),
        "2026-06-05T05:29:59.999+0530": datetime(2026, 6, 4),
        "2026-06-05T00:30+01": datetime(2026, 6, 4),
        "2026-06-05T23:59:59Z": datetime(2026, 6, 5),
        "2026-06-05 23:59:59": datetime(2026, 6, 5),
        "2026-06-05": datetime(2026, 6, 5),
        "1969-12-31T23:00:00+00:00": datetime(1969, 12, 31),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "2026", "T12:00", "today", ""]),
    }
    assert evaluate(to_utc_midnight, cases) == cases


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    before = datetime(2018, 11, 3, 12)
    after = datetime(2018, 11, 4, 12, 0, 0, 250_000)
    seconds = seconds_between(timestamp_literal(before), timestamp_literal(after))
    assert spark.range(1).select(seconds).first()[0] == 86_400.25


def test_is_complete_json_requires_single_value_of_expected_type(evaluate):
    # The invalid payloads are synthetic.
    invalid = [
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "{}",
        "null",
        "",
        None,
    ]
    invalid += [
        '[1],"end of document"',
        '[1],"end of document"]',
        "[1],null",
        '["\\x"]',
    ]
    valid = ["[]", ' \n[{"a": "]"}] ', '[{"a": {"b": 1, "b": 2}, "a": 3}]']
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert (
        evaluate(lambda text: is_complete_json(text.cast("string"), "["), cases)
        == cases
    )


def test_json_number_returns_null_for_non_numbers(evaluate):
    non_numbers = ['"12.5"', "true", "null", "[1]"]
    cases = {"12.5": 12.5, "-3": -3.0, "1e3": 1000.0, **dict.fromkeys(non_numbers)}
    assert evaluate(lambda text: json_number(parse_json_element(text)), cases) == cases


def test_json_text_preserves_content(evaluate):
    long_text = "\\n" * 200_000
    cases = {
        r'"say \"s\" \\"': 'say "s" \\',
        r'"\u00e9"': "é",
        '""': "",
        '{"s":["s"]}': '{"s":["s"]}',
        "12": "12",
        "null": None,
        f'"{long_text}"': "\n" * 200_000,
    }
    assert (
        evaluate(lambda text: json_text(parse_json_element(text)).alias("text"), cases)
        == cases
    )


def test_json_type_returns_standard_type_names(evaluate):
    cases = {
        "null": "null",
        "false": "boolean",
        "1": "number",
        "1.5": "number",
        "1e40": "number",
        '"1"': "string",
        "[{}]": "array",
        "{}": "object",
    }
    assert evaluate(lambda text: json_type(parse_json_element(text)), cases) == cases
