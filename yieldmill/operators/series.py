"""Operators on keyed time series.

``latest_per_key``, ``period_totals`` and ``period_end_value`` reduce their input before the
shuffle, so they can handle heavily skewed raw data. The others use a window per key and expect
pre-aggregated input: at most a few rows per key and calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName, as_column
from yieldmill.functions.numeric import percent, relative_change, round_to


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order`` descending, with nulls last.

    The remaining columns break ties, so the result never depends on the order of the input.
    """
    sort_columns = [
        *order,
        *[name for name in rows.columns if name not in (*keys, *order)],
    ]
    if n == 1:
        latest = rows.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("_row"))
        return latest.select(
            *[name if name in keys else f"_row.{name}" for name in rows.columns]
        )
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, sort_columns))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") <= n).drop("_place")


def period_totals(
    rows: DataFrame,
    keys: Sequence[str],
    period: Column,
    amount: str,
    total: str,
    count: str,
) -> DataFrame:
    """Sum and count events per key and period. ``period`` is a named expression on their date."""
    return rows.groupBy(*keys, period).agg(
        F.sum(amount).alias(total), F.count("*").alias(count)
    )


def period_end_value(
    rows: DataFrame, keys: Sequence[str], period: Column, date_col: str, value: str
) -> DataFrame:
    """Return the latest date per key and period, with the maximum value on that date."""
    projected = rows.select(*keys, period, date_col, value)
    return latest_per_key(projected, projected.columns[:-2], [date_col, value])


def prior_growth(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    prior: str,
    growth: str,
) -> DataFrame:
    """Add the previous row's value and the percentage growth over it, to two decimals.

    Missing periods are skipped, and rows with a null period sort last.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order))
    return rows.withColumn(prior, F.lag(value).over(window)).withColumn(
        growth, F.when(F.col(prior) > 0, percent(relative_change(value, prior), 2))
    )


def value_in_period(value: str, period: str, target_period: Column | int) -> Column:
    """Return an aggregate that selects the value in ``target_period``, or null if it is missing."""
    return F.max(F.when(F.col(period) == target_period, F.col(value)))


def compound_growth(
    start: ColumnOrName, end: ColumnOrName, periods: Column | int
) -> Column:
    """Compute the compound growth rate per period between two positive values."""
    start, end = as_column(start), as_column(end)
    return F.when(
        (start > 0) & (end > 0), F.pow(F.try_divide(end, start), 1.0 / periods) - 1
    )


def rolling_rows_avg(
    rows: DataFrame, keys: Sequence[str], order: str, value: str, size: int, name: str
) -> DataFrame:
    """Add a rolling mean over the last ``size`` non-null values, including the current row.

    Rows with a null value get a null mean and do not count towards other rows' window size.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(value).isNotNull(), order)
    return rows.withColumn(name, F.avg(value).over(window.rowsBetween(1 - size, 0)))


def recent_growth_stats(
    rows: DataFrame, keys: Sequence[str], order: str, growth: str, last_n: int
) -> DataFrame:
    """Compute the mean, min, max and positive count of each key's latest non-null growth rates."""
    growth_rates = rows.select(*keys, order, growth).filter(F.col(growth).isNotNull())
    return (
        latest_per_key(growth_rates, keys, [order], n=last_n)
        .groupBy(*keys)
        .agg(
            round_to(F.avg(growth), 2).alias("mean_growth"),
            F.min(growth).alias("min_growth"),
            F.max(growth).alias("max_growth"),
            F.count_if(F.col(growth) > 0).alias("positive_periods"),
        )
    )


def with_run_id(
    rows: DataFrame, keys: Sequence[str], position: ColumnOrName
) -> DataFrame:
    """Add a ``run_id`` for each run of consecutive positions within a key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(position))
    return rows.withColumn("run_id", as_column(position) - row_number)


def as_of_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Left-join each row to its key's latest ``right`` record on or before its date.

    Both sides are unioned and sorted, so the cost scales with the sum of their sizes rather than
    the product. Records in ``right`` with the same key and date must have identical values.
    """
    value_columns = [name for name in right.columns if name not in (*keys, date_col)]
    packed = right.select(*keys, date_col, F.struct(*value_columns).alias("_step"))
    is_left = F.col("_step").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(packed, allowMissingColumns=True)
        .withColumn("_known", F.last("_step", ignorenulls=True).over(window))
        .filter(is_left)
        .select(*rows.columns, "_known.*")
    )
