"""Order statistics over sliding time windows, without materializing each window's rows.

Joining every window to its rows duplicates each row once per day in the window. Instead, each
key's rows are split by value into bands of bounded size. Per-band counts locate the requested
rank, and only that band is scanned, so even a key with a third of all rows takes linear time.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.operators.cleaning import union_all
from yieldmill.operators.ordered import running_totals
from yieldmill.storage.workspace import materialize


def values_at_ranks(
    points: DataFrame, windows: DataFrame, key: str, radius: int
) -> DataFrame:
    """Return the ``value`` for each (key, ``day``, ``rank``) in ``windows``.

    This is the rank-th smallest (1-based) of the key's ``points`` (key, ``day``, ``value``) within
    ``radius`` days. Days are numeric. Materialize ``points`` first, as it is read repeatedly.
    """
    # Balance the number of bands to count against the number of rows to scan per band.
    band_size = 8 * math.isqrt(points.count()) + 1
    numbered = running_totals(points, [key], ["value", "day"], place=F.lit(1))
    bands = materialize(
        numbered.groupBy(
            key, F.floor((F.col("place") - 1) / band_size).alias("band")
        ).agg(F.sort_array(F.collect_list(F.struct("value", "day"))).alias("points"))
    )
    preceding_bands = (
        Window.partitionBy(key, "day")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_positions = (
        _counts_by_band(bands, windows, key, radius)
        .withColumn("below", F.zeroifnull(F.sum("inside").over(preceding_bands)))
        .withColumn("rank", F.explode("ranks"))
        .withColumn("place", F.col("rank") - F.col("below"))
        .filter(F.col("place").between(1, F.col("inside")))
    )
    window_points = F.filter(
        "points", lambda point: F.abs(point["day"] - F.col("day")) <= radius
    )
    value = F.get(window_points, F.col("place").cast("int") - 1)["value"]
    return rank_positions.join(bands, [key, "band"]).select(
        key, "day", "rank", value.alias("value")
    )


def _counts_by_band(
    bands: DataFrame, windows: DataFrame, key: str, radius: int
) -> DataFrame:
    """Count each band's points in each window as ``inside``, keeping the window's ``ranks``."""
    window_bands = (
        windows.groupBy(key, "day")
        .agg(F.collect_set("rank").alias("ranks"))
        .join(bands.groupBy(key).agg(F.max("band").alias("band")), key)
        .repartition(key, "day")
        .withColumn("band", F.explode(F.sequence(F.lit(0), "band")))
    )
    point_days = bands.select(key, "band", F.explode("points.day").alias("day"))
    day_window = Window.partitionBy(key, "band").orderBy("day")

    def cumulative_count(offset: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.count_if(F.isnull("ranks")).over(frame)

    return (
        union_all([window_bands, point_days])
        .withColumn("inside", cumulative_count(radius) - cumulative_count(-radius - 1))
        .filter(F.isnotnull("ranks") & (F.col("inside") > 0))
    )
