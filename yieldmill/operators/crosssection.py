"""Operators that compare rows with their group or with their own baseline."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import ColumnOrName
from yieldmill.functions.numeric import clamp, percent, relative_change, round_to
from yieldmill.operators.skew import join_group_values, max_group_rows
from yieldmill.storage.workspace import materialize

# The sketch's relative rank error is at most 1 / accuracy; the bounds allow three times that.
_SKETCH_ACCURACY = 50_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY]


def group_profile(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, medians: Mapping[str, str]
) -> DataFrame:
    """Aggregate per group, computing exact medians without loading a large group into one task.

    ``medians`` maps an output name to a column. Spark's exact median keeps a counter for every
    distinct value in a group. To limit that state, a quantile sketch first bounds the median of
    each large group and values are clamped to those bounds. This preserves the median and leaves
    only about one value in ten thousand to be counted separately.
    """
    columns = list(dict.fromkeys(medians.values()))
    sketches = [
        F.percentile_approx(column, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(
            f"_middle_{column}"
        )
        for column in columns
    ]
    median_bounds = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *sketches)
        .filter(F.col("_rows") > max_group_rows(df))
    )

    def clamped_median(column: str) -> Column:
        bounds = F.col(f"_middle_{column}")
        return F.median(clamp(column, bounds[0], bounds[1]))

    return (
        join_group_values(df, median_bounds, keys, spread_by=columns)
        .groupBy(*keys)
        .agg(
            *aggregates,
            *[clamped_median(column).alias(name) for name, column in medians.items()],
        )
    )


def approx_medians(
    df: DataFrame, group_col: str, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate median per group and ``metric`` in a single pass."""
    return (
        df.unpivot(group_col, list(columns), "metric", "value")
        .dropna(subset="value")
        .groupBy(group_col, "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", 0.5, int(1 / rank_error)).alias(
                "approx_median"
            ),
        )
    )


def with_group_medians(
    df: DataFrame,
    group_col: str,
    medians: Mapping[str, str],
    digits: int,
    spread_by: str,
) -> DataFrame:
    """Add the rounded group medians to every row. Rows with a null group key get nulls."""
    per_group = group_profile(
        df.filter(F.col(group_col).isNotNull()), [group_col], medians=medians
    )
    rounded = per_group.withColumns({name: round_to(name, digits) for name in medians})
    return join_group_values(df, rounded, [group_col], [spread_by])


def mean_reversion_signal(
    snapshot: DataFrame,
    baselines: DataFrame,
    keys: Sequence[str],
    current: str,
    baseline: str,
) -> DataFrame:
    """Return rows whose current value is strictly above their baseline, adding ``premium_pct``."""
    return (
        snapshot.join(baselines, list(keys))
        .filter(F.col(current) > F.col(baseline))
        .withColumn("premium_pct", percent(relative_change(current, baseline), 2))
    )


def discount_from_high(price: ColumnOrName, high: ColumnOrName) -> Column:
    """Return a price's relative change from its high to four decimals, or null if the high is 0."""
    return round_to(relative_change(price, high), 4)


def clip_outliers(
    df: DataFrame, group_col: str, value: str, num_stddevs: float
) -> DataFrame:
    """Sigma-clip each group, repeatedly removing values beyond ``num_stddevs`` from the mean.

    Returns ``kept_count``, ``removed_count``, the number of ``rounds`` that removed values, and
    the ``mean``, ``low`` and ``high`` of the rest. The retained values always form one range, so
    each pass only narrows two bounds per group and never rewrites the values themselves.
    """
    values = materialize(
        df.select(group_col, F.col(value).alias("value")).dropna(subset="value")
    )
    state = materialize(
        _clipping_step(values, group_col, num_stddevs, F.count("*"), passes_done=0)
    )
    for passes_done in itertools.count(1):
        unconverged = state.filter(~F.col("settled")).select(
            group_col, "total", "floor", "ceiling"
        )
        if unconverged.isEmpty():
            break
        inliers = join_group_values(
            values, unconverged, [group_col], ["value"], "inner"
        ).filter(F.col("value").between(F.col("floor"), F.col("ceiling")))
        updated_state = _clipping_step(
            inliers, group_col, num_stddevs, F.max("total"), passes_done
        )
        state = materialize(state.filter("settled").union(updated_state))
    removed_count = (F.col("total") - F.col("kept_count")).alias("removed_count")
    return state.select(
        group_col, "kept_count", removed_count, "rounds", "mean", "low", "high"
    )


def _clipping_step(
    inliers: DataFrame,
    group_col: str,
    num_stddevs: float,
    total_count: Column,
    passes_done: int,
) -> DataFrame:
    """Compute per-group statistics of the retained values and the bounds for the next pass."""
    mean = F.avg("value")
    low = F.min("value")
    high = F.max("value")
    threshold = num_stddevs * F.nanvl(F.stddev_pop("value"), F.lit(math.inf))
    # Add a tolerance so that floating-point error cannot exclude a value exactly on a bound.
    threshold = threshold + 1e-12 * (threshold + F.abs(mean))
    lower_bound = F.greatest(low, mean - threshold)
    upper_bound = F.least(high, mean + threshold)
    return inliers.groupBy(group_col).agg(
        total_count.alias("total"),
        F.count("*").alias("kept_count"),
        F.lit(passes_done).alias("rounds"),
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        lower_bound.alias("floor"),
        upper_bound.alias("ceiling"),
        ((low == high) | ((lower_bound == low) & (upper_bound == high))).alias(
            "settled"
        ),
    )
