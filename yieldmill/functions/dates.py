"""Calendar arithmetic on dates and ``timestamp_ntz`` values, which are interpreted as UTC."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a ``timestamp_ntz`` column."""
    return as_column(timestamp).cast("date")


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a date is converted to the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential calendar month number, for range frames and gap detection."""
    return F.year(date_col) * 12 + F.month(date_col)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time between two ``timestamp_ntz`` values in seconds, including fractions."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast("double")


def to_utc_midnight(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string and truncate it to midnight UTC; return null if it is malformed.

    Strings without an offset are interpreted as UTC.
    """
    text = as_column(text)
    # Spark only parses an offset if the timestamp includes seconds.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    epoch_day = F.floor(
        F.unix_seconds(with_seconds.try_cast("timestamp")) / SECONDS_PER_DAY
    )
    has_offset = text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z")
    is_naive = text.rlike(rf"\A{_ISO_DATE}(?:{_ISO_TIME})?\z")
    return (
        F.when(has_offset, F.date_from_unix_date(epoch_day.cast("int")))
        .when(is_naive, to_calendar_date(text.try_cast("timestamp_ntz")))
        .cast("timestamp_ntz")
    )
