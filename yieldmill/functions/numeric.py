"""Rounding and division helpers that match the definitions of the published metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName, as_column

_BIGINT_LIMIT = 2.0**63


def round_to(value: ColumnOrName, digits: int) -> Column:
    """Round a double by scaling it, rounding half away from zero and scaling back.

    Spark's built-in ``round`` uses the decimal representation instead, so it rounds 1.005 to 1.01
    even though the underlying double is just below the midpoint.
    """
    scale = 10.0**digits
    return F.round(as_column(value) * scale) / scale


def percent(ratio: ColumnOrName, digits: int) -> Column:
    """Convert a ratio to a rounded percentage."""
    return round_to(as_column(ratio) * 100, digits)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if the base is zero."""
    return F.try_divide(value, base) - 1


def ieee_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning signed infinity for a zero divisor and NaN for 0 / 0."""
    zero_divisor_result = as_column(dividend) * float("inf")
    return F.when(as_column(divisor) == 0, zero_divisor_result).otherwise(
        F.try_divide(dividend, divisor)
    )


def whole_number(value: ColumnOrName) -> Column:
    """Round a double half to even and cast it to bigint. Overflow fails the job."""
    value = as_column(value)
    overflow_error = F.raise_error(
        F.format_string("%s does not fit in a bigint", value)
    )
    out_of_range = (value >= _BIGINT_LIMIT) | (value < -_BIGINT_LIMIT)
    return F.when(out_of_range, overflow_error).otherwise(F.rint(value).cast("bigint"))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Null values stay null, and null bounds are ignored."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def squared_distance(
    point: Sequence[ColumnOrName], other: Sequence[Column | float]
) -> Column:
    """Return the squared Euclidean distance between two sequences of coordinates."""
    diffs = [as_column(a) - b for a, b in zip(point, other, strict=True)]
    return sum(diff * diff for diff in diffs)
