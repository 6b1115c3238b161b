"""K-means for low-dimensional points in the unit cube, using few passes over the data.

Most of the cost of k-means comes from running several initializations to convergence. These
runs use a fixed-size summary of the points, aggregated by grid cell. Lloyd's iterations on the
full dataset then start close to the solution.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.functions.numeric import squared_distance

_GRID_CELLS = 4096
_NUM_INITIALIZATIONS = 24
_GRID_ITERATIONS = 60

# Stop iterating once at most this fraction of the points would be reassigned.
_CONVERGENCE_FRACTION = 0.005

# Squared distances below this are treated as rounding error in a mean, not as distinct points.
_SQUARED_DISTANCE_EPSILON = 1e-26


def kmeans(points: DataFrame, axes: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Split the points into ``k`` non-empty clusters, or one per distinct point if fewer.

    Adds ``cluster_no``, ``cluster_size`` and the ``distance`` to the cluster's mean. Every pass
    reads ``points``, so materialize them first.
    """
    centres = _init_centres_from_grid(points, axes, k, np.random.default_rng(seed))
    means, sizes = centres, []
    while len(centres):
        means, sizes = _cluster_means(points, axes, centres)
        if len(means) < len(centres):
            centres = means
        elif len(means) < k and (outlier := _find_farthest_point(points, axes, means)):
            centres = np.vstack([means, outlier])
        elif _count_reassigned_points(
            points, axes, centres, means
        ) > _CONVERGENCE_FRACTION * sum(sizes):
            centres = means
        else:
            break
    mean = _as_literal(means)[F.col("cluster_no")]
    return points.withColumn(
        "cluster_no", _nearest_centre(axes, centres)["number"]
    ).withColumns(
        {
            "cluster_size": constant(sizes, "array<bigint>")[F.col("cluster_no")],
            "distance": F.sqrt(_squared_distance_to_centre(axes, mean)),
        }
    )


def _init_centres_from_grid(
    points: DataFrame, axes: Sequence[str], k: int, rng: np.random.Generator
) -> np.ndarray:
    cells_per_axis = int(_GRID_CELLS ** (1 / len(axes)))
    cell = F.array(*[F.floor(F.col(axis) * cells_per_axis) for axis in axes])
    centroids, sizes = _group_means(points, axes, cell)
    if len(centroids) <= k:
        return centroids
    runs = [
        _weighted_kmeans(centroids, np.array(sizes), k, rng)
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialization and return the cost and centres."""

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres) ** 2).sum(axis=2)

    centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
    while len(centres) < k:
        costs = weights * sq_distances(centres).min(axis=1)
        centres = np.vstack(
            [centres, cells[rng.choice(len(cells), p=costs / costs.sum())]]
        )
    for _ in range(_GRID_ITERATIONS):
        membership = (
            sq_distances(centres).argmin(axis=1) == np.arange(len(centres))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        prev_centres, centres = centres, membership @ cells / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centres, centres):
            break
    return float(weights @ sq_distances(centres).min(axis=1)), centres


def _cluster_means(
    points: DataFrame, axes: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    return _group_means(points, axes, _nearest_centre(axes, centres)["number"])


def _group_means(
    points: DataFrame, axes: Sequence[str], group: Column
) -> tuple[np.ndarray, list[int]]:
    """Collect each group's mean and size, sorted by group. The group count must be bounded."""
    group_stats = points.groupBy(group).agg(F.array(*map(F.avg, axes)), F.count("*"))
    rows = sorted(group_stats.collect())
    return np.array([row[1] for row in rows]).reshape(-1, len(axes)), [
        row[2] for row in rows
    ]


def _count_reassigned_points(
    points: DataFrame, axes: Sequence[str], old: np.ndarray, new: np.ndarray
) -> int:
    return points.filter(
        _nearest_centre(axes, old)["number"] != _nearest_centre(axes, new)["number"]
    ).count()


def _find_farthest_point(
    points: DataFrame, axes: Sequence[str], centres: np.ndarray
) -> list[float] | None:
    sq_distance = _nearest_centre(axes, centres)["gap"]
    return (
        points.filter(sq_distance > _SQUARED_DISTANCE_EPSILON)
        .agg(F.max_by(F.array(*axes), sq_distance))
        .first()[0]
    )


def _nearest_centre(axes: Sequence[str], centres: np.ndarray) -> Column:
    def score_centre(centre: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance_to_centre(axes, centre).alias("gap"),
            index.alias("number"),
        )

    return F.array_min(F.transform(_as_literal(centres), score_centre))


def _squared_distance_to_centre(axes: Sequence[str], centre: Column) -> Column:
    return squared_distance(axes, [centre[i] for i in range(len(axes))])


def _as_literal(centres: np.ndarray) -> Column:
    return constant(centres.tolist(), "array<array<double>>")
