"""Exact k-nearest-neighbour search for low-dimensional points in the unit cube.

Any k points give an upper bound on the distance to the k-th nearest neighbour, and adjacent
points on a Z-order curve give a tight one. Each point searches only the cells within that
radius, in a grid whose cell size is close to the radius. Dense regions get finer grids, so the
number of candidates per point stays roughly constant as the dataset grows. Isolated points need
a coarse grid, where skewed cells are salted and the point probes every salt bucket of the cell.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.numeric import squared_distance
from yieldmill.operators.skew import look_up
from yieldmill.storage.workspace import materialize

_Z_ORDER_WINDOW = 24
_FINEST_LEVEL = 40


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``place``, ``neighbour`` and ``distance``.

    Ties go to the smaller key. Points with identical coordinates share one search, and only the
    first k + 1 of them are candidates, so further duplicates add no search cost.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy(*axes).orderBy(key))
    capped_points = points.withColumn("on_spot", duplicate_rank).filter(
        F.col("on_spot") <= k + 1
    )
    candidates = materialize(_with_search_radius(capped_points, axes, k))
    queries = candidates.filter(F.col("on_spot") == 1).select(*axes, "radius", "level")
    levels = [row.level for row in queries.select("level").distinct().collect()]

    cells = [f"cell_{axis}" for axis in axes]
    cell_key = F.struct(
        "level", *[_cell(F.col(axis)).alias(f"cell_{axis}") for axis in axes]
    )
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        cell_key.alias("cell"),
        F.col(key).alias("neighbour"),
        F.struct(*axes).alias("there"),
    )
    probes = _explode_overlapping_cells(queries, axes).withColumn(
        "cell", F.struct("level", *cells)
    )
    # Both sides are many times larger than Spark estimates, so neither may be broadcast.
    pairs = look_up(
        grid_index, probes.drop("level", *cells), "cell", ["neighbour"], hint="merge"
    )
    distance_window = Window.partitionBy(*axes).orderBy("distance", "neighbour")
    nearest = (
        pairs.withColumn("distance", _distance(axes, F.col("there")))
        .filter(F.col("distance") <= F.col("radius"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k + 1)
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col(key)), 1, k
    )
    return (
        points.join(nearest, list(axes))
        .select(key, F.posexplode(neighbours))
        .select(key, (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance")
    )


def _with_search_radius(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a search ``radius`` containing k other points and the grid ``level`` of that size."""
    half_width = max(_Z_ORDER_WINDOW, k)
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve")
        .rowsBetween(-half_width, half_width)
    )
    distances = F.sort_array(
        F.transform("nearby", lambda other: _distance(axes, other))
    )
    radius = (
        F.coalesce(F.get(distances, k), F.lit(math.sqrt(len(axes))))
        + 2.0**-_FINEST_LEVEL
    )
    return (
        points.withColumn("curve", _z_order(axes))
        .repartitionByRange("curve", *axes)
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("nearby", F.collect_list(F.struct(*axes)).over(window))
        .select(*points.columns, radius.alias("radius"))
        .withColumn(
            "level", F.greatest(F.floor(-F.log2("radius")), F.lit(0)).cast("int")
        )
    )


def _explode_overlapping_cells(queries: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return one row per query point and cell within its radius, at most three cells per axis."""
    radius = F.col("radius")
    cell_size = F.pow(2.0, -F.col("level"))
    deltas = []
    for axis in axes:
        coord, cell = F.col(axis), F.col(f"cell_{axis}")
        indices = F.sequence(
            _cell(F.greatest(coord - radius, F.lit(0.0))), _cell(coord + radius)
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(indices))
        deltas.append(
            F.greatest(
                cell * cell_size - coord, coord - (cell + 1) * cell_size, F.lit(0.0)
            )
        )
    return queries.filter(sum(delta * delta for delta in deltas) <= radius * radius)


def _cell(coord: Column) -> Column:
    return F.floor(coord * F.pow(2.0, "level"))


def _distance(axes: Sequence[str], other: Column) -> Column:
    return F.sqrt(squared_distance(axes, [other[axis] for axis in axes]))


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order (Morton) code by interleaving the coordinates' leading bits."""
    bits = 60 // len(axes)

    def append_bits(code: Column, bit: Column) -> Column:
        for axis in axes:
            code = code * 2 + F.getbit(F.floor(F.col(axis) * 2**bits), bit)
        return code

    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("bigint"), append_bits
    )
