"""Running totals, ranks and previous-value lookups over groups of any size.

A window sends each group to one task. These operators measure the largest group first and use
a plain window only if it is small. Otherwise they range-partition the rows into evenly sized
slices, apply the window per slice and adjust it with a summary of the group's preceding slices.

The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName
from yieldmill.operators.skew import join_null_safe, max_group_rows
from yieldmill.storage.workspace import materialize

_SLICE = "_slice"
_CARRY = "_carry"
_POSITION = "_position"


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **weights: Column
) -> DataFrame:
    """Add a per-group cumulative sum of each non-null weight, including the current row.

    A weight of 1 gives row numbers. ``order`` should be unique within each group.
    """

    def add_sums(source: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _window(partition_cols, order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return source.withColumns(
            {name: F.sum(w).over(window) for name, w in weights.items()}
        )

    if _groups_are_small(df, keys):
        return add_sums(df, keys)
    sliced = materialize(add_sums(_range_partition(df, keys, order), [*keys, _SLICE]))
    summary = sliced.groupBy(*keys, _SLICE).agg(
        *[F.sum(w).alias(n) for n, w in weights.items()]
    )
    carry = F.struct(
        *[
            F.sum(name).over(_preceding_slices_window(keys)).alias(name)
            for name in weights
        ]
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col(_CARRY)[name], F.lit(0))
        for name in weights
    }
    return _with_carry(sliced, summary, keys, carry).withColumns(totals).drop(_CARRY)


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows."""

    def previous_value(partition_cols: Sequence[str]) -> Column:
        window = _window(partition_cols, order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(value, ignorenulls=True).over(window)

    if _groups_are_small(df, keys):
        return df.withColumn(name, previous_value(keys))
    slice_keys = [*keys, _SLICE]
    position = F.when(
        value.isNotNull(), F.row_number().over(_window(slice_keys, order))
    )
    sliced = materialize(
        _range_partition(df, keys, order).withColumns(
            {name: previous_value(slice_keys), _POSITION: position}
        )
    )
    summary = sliced.groupBy(*slice_keys).agg(F.max_by(value, _POSITION).alias(name))
    carry = F.last(name, ignorenulls=True).over(_preceding_slices_window(keys))
    return (
        _with_carry(sliced, summary, keys, carry)
        .withColumn(name, F.coalesce(name, _CARRY))
        .drop(_CARRY, _POSITION)
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], value: Column, spread_by: str, name: str
) -> DataFrame:
    """Add the rank: 1 plus the number of the group's rows with a smaller non-null ``value``.

    ``spread_by`` distinguishes rows with equal values, so that a large tie can span slices.
    """

    def add_rank(source: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return source.withColumn(
            name, F.rank().over(_window(partition_cols, [value])).cast("bigint")
        )

    if _groups_are_small(df, keys):
        return add_rank(df, keys)
    sliced = materialize(
        add_rank(_range_partition(df, keys, [value, spread_by]), [*keys, _SLICE])
    )
    # Only a slice's maximum value (_tail) can tie with rows in the next slice.
    summary = (
        sliced.groupBy(*keys, _SLICE)
        .agg(
            F.count("*").alias("_rows"),
            F.max(value).alias("_tail"),
            F.max(name).alias(name),
        )
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(_preceding_slices_window(keys)), F.lit(0)),
        )
        .withColumn(
            "_tail_rank",
            F.min(F.col("_offset") + F.col(name)).over(
                Window.partitionBy(*keys, "_tail")
            ),
        )
    )
    slice_window = _window(keys, [_SLICE])
    carry = F.struct(
        F.col("_offset").alias("offset"),
        F.lag("_tail").over(slice_window).alias("tie"),
        F.lag("_tail_rank").over(slice_window).alias("tie_rank"),
    )
    carry_col = F.col(_CARRY)
    rank = F.when(value == carry_col["tie"], carry_col["tie_rank"]).otherwise(
        F.col(name) + F.coalesce(carry_col["offset"], F.lit(0))
    )
    return _with_carry(sliced, summary, keys, carry).withColumn(name, rank).drop(_CARRY)


def _window(partition_cols: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return _window(keys, [_SLICE]).rowsBetween(Window.unboundedPreceding, -1)


def _groups_are_small(df: DataFrame, keys: Sequence[str]) -> bool:
    largest_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (largest_group_size or 0) <= max_group_rows(df)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows and tag each with its partition ID.

    Spark resamples the range boundaries for every action, so the result must be materialized.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )


def _with_carry(
    sliced: DataFrame, summary: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Join ``carry`` to a group's rows in every slice after its first.

    At most one group crosses each partition boundary, so the broadcast side has fewer rows than
    there are shuffle partitions.
    """
    is_continuation = F.row_number().over(_window(keys, [_SLICE])) > 1
    carry_lookup = (
        summary.select(
            *keys, _SLICE, carry.alias(_CARRY), is_continuation.alias("_continues")
        )
        .filter("_continues")
        .drop("_continues")
    )
    return join_null_safe(
        sliced, F.broadcast(carry_lookup), [*keys, _SLICE], "left"
    ).drop(_SLICE)
