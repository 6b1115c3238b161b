"""Test the generic operators against brute-force results on data with skewed keys and values."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from yieldmill.operators import neighbours, sieve
from yieldmill.operators.clustering import kmeans
from yieldmill.operators.crosssection import clip_outliers, group_profile
from yieldmill.operators.neighbours import nearest_neighbours
from yieldmill.operators.ordered import last_before, rank_within, running_totals
from yieldmill.operators.series import as_of_join, latest_per_key, rolling_rows_avg
from yieldmill.operators.skew import join_group_values, look_up
from yieldmill.operators.sliding import values_at_ranks

AXES = ["a", "b", "c", "d"]


@pytest.fixture
def skewed(spark):
    rng = random.Random(7)
    groups = ["hot"] * 6 + [None, None, "cold"]
    rows = [
        (row_id, rng.choice(groups), rng.choice([5.0, float(rng.randint(0, 40))]))
        for row_id in range(600)
    ]
    return spark.createDataFrame(
        [*rows, (600, "lone", 1.0)], "id int, team string, value double"
    )


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request):
    if request.param == "sliced groups":
        request.getfixturevalue("every_group_is_large")


def make_points_df(spark, points: np.ndarray):
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    return spark.createDataFrame(
        rows, "id int, " + ", ".join(f"{axis} double" for axis in AXES)
    )


def test_running_totals_match_window_function(skewed, either_way):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("team").orderBy(*order_by)
    expected_df = skewed.select(
        "*", F.count("*").over(window), F.sum("value").over(window)
    )
    totals_df = running_totals(
        skewed, ["team"], order_by, place=F.lit(1), total=F.col("value")
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


def test_ranks_match_window_function_when_ties_span_slices(skewed, either_way):
    expected_df = skewed.select(
        "*", F.rank().over(Window.partitionBy("team").orderBy("value"))
    )
    assert collect_sorted_rows(
        rank_within(skewed, ["team"], F.col("value"), "id", "rank")
    ) == collect_sorted_rows(expected_df)


def test_last_before_forward_fills_across_all_null_slices(skewed, either_way):
    sparse_col = F.when(F.col("id") % 170 == 9, F.col("id"))
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select("*", F.max(sparse_col).over(preceding_window))
    assert collect_sorted_rows(
        last_before(skewed, ["team"], ["id"], sparse_col, "seen")
    ) == collect_sorted_rows(expected_df)


def test_join_group_values_spreads_skewed_group_across_tasks(
    skewed, every_group_is_large
):
    joined_df = join_group_values(
        skewed, skewed.groupBy("team").count(), ["team"], ["id"]
    )
    expected_df = skewed.select("*", F.count("*").over(Window.partitionBy("team")))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)
    rows = joined_df.select(
        "team", "count", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows if row.team == "hot"}) > 4


def test_medians_are_exact_for_every_group(skewed, either_way):
    sparse_df = skewed.withColumn(
        "sparse", F.when(F.col("id") % 7 == 1, F.col("id") / 3)
    )
    rows_by_team = defaultdict(list)
    for row in sparse_df.collect():
        rows_by_team[row.team].append(row)
    profile = group_profile(
        sparse_df, ["team"], medians={"dense": "value", "thin": "sparse"}
    ).collect()
    assert len(profile) == len(rows_by_team)
    for team, dense_median, sparse_median in profile:
        non_null_values = [
            row.sparse for row in rows_by_team[team] if row.sparse is not None
        ]
        assert dense_median == statistics.median(
            row.value for row in rows_by_team[team]
        )
        assert sparse_median == (
            statistics.median(non_null_values) if non_null_values else None
        )


@pytest.mark.parametrize("size", [1_000_000, 1_000_001])
def test_median_is_exact_when_quantile_sketch_is_approximate(spark, size):
    df = spark.range(0, size, 1, 13).select(
        F.lit(0).alias("team"), F.exp(F.hash("id") / 2**28).alias("value")
    )
    profile_df = group_profile(df, ["team"], medians={"median": "value"})
    assert profile_df.first().median == np.median(df.toArrow()["value"])


def test_clip_outliers_iterates_until_convergence(spark):
    groups = {
        "nested outliers": [10.0, 11.0] * 20 + [20.0, 1e3, 1e6],
        "exactly on the bound": [0.1] * 9 + [0.7],
        "constant": [0.1] * 30,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    clipped_df = clip_outliers(
        spark.createDataFrame(rows, "team string, x double"), "team", "x", 3
    )
    assert collect_sorted_rows(clipped_df.drop("mean")) == [
        ("constant", 30, 0, 0, 0.1, 0.1),
        ("exactly on the bound", 10, 0, 0, 0.1, 0.7),
        ("nested outliers", 40, 3, 3, 10.0, 11.0),
    ]


def test_latest_per_key_treats_nulls_as_oldest_and_breaks_ties_by_value(spark):
    rows = [("a", None, 9), ("a", 2, 1), ("a", 2, 3), ("a", 1, 7), ("b", None, 5)]
    df = spark.createDataFrame(rows, "key string, day int, value int")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["day"])) == [
        ("a", 2, 3),
        ("b", None, 5),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["day"], n=2), "value") == [
        (1,),
        (3,),
        (5,),
    ]


def test_rolling_average_excludes_null_rows_from_window(spark):
    rows = [("a", 1, 2.0), ("a", 2, None), ("a", 3, 4.0), ("a", 4, 8.0)]
    df = spark.createDataFrame(rows, "key string, day int, value double")
    means_df = rolling_rows_avg(df, ["key"], "day", "value", size=2, name="mean")
    assert collect_sorted_rows(means_df, "day", "mean") == [
        (1, 2.0),
        (2, None),
        (3, 3.0),
        (4, 6.0),
    ]


def test_as_of_join_uses_latest_effective_value_even_if_null(spark):
    left_df = spark.createDataFrame(
        [("a", day) for day in (1, 2, 3, 5)], "key string, day int"
    )
    right_df = spark.createDataFrame(
        [("a", 2, 7), ("a", 4, None), ("b", 1, 9)], ["key", "day", "x"]
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "day")
    assert collect_sorted_rows(joined_df, "day", "x") == [
        (1, None),
        (2, 7),
        (3, 7),
        (5, None),
    ]


def test_sliding_order_statistics_match_brute_force(spark, either_way):
    rng = random.Random(4)
    points = {
        ("hot", rng.randrange(-50, 150), float(rng.randrange(99))) for _ in range(3000)
    }
    points |= {("cold", 1, 2.0), ("cold", 12, 1.0)}
    expected = []
    for key, day in [
        ("cold", 1),
        ("cold", 2),
        *[("hot", day) for day in range(-60, 160, 3)],
    ]:
        window_values = sorted(
            v for k, d, v in points if k == key and abs(d - day) <= 10
        )
        expected += [
            (key, day, n, window_values[n - 1])
            for n in {1, len(window_values) // 2 + 1, len(window_values)}
        ]
    windows_df = spark.createDataFrame(
        expected, "key string, day int, rank int, value double"
    )
    points_df = spark.createDataFrame(list(points), "key string, day int, value double")
    assert collect_sorted_rows(
        values_at_ranks(points_df, windows_df.drop("value"), "key", 10)
    ) == sorted(expected)


def make_skewed_points() -> np.ndarray:
    """Return a mix of uniform points, a dense cluster, collinear points and exact duplicates."""
    rng = np.random.default_rng(3)
    collinear_points = np.repeat(rng.random((100, 1)), 4, axis=1)
    dense_cluster = 0.5 + rng.normal(0, 1e-4, (200, 4))
    return np.vstack(
        [rng.random((300, 4)), dense_cluster, collinear_points, np.full((300, 4), 0.25)]
    )


@pytest.mark.parametrize("count", [900, 4, 1])
def test_nearest_neighbours_match_brute_force(spark, either_way, count):
    points = make_skewed_points()[:count]
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    nearest_ids = np.argsort(distances, axis=1, kind="stable")[:, : min(5, count - 1)]
    expected = [
        (point_id, rank, neighbour_id, pytest.approx(distances[point_id, neighbour_id]))
        for point_id, neighbour_ids in enumerate(nearest_ids)
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    ]
    assert (
        collect_sorted_rows(
            nearest_neighbours(make_points_df(spark, points), "id", AXES, 5)
        )
        == expected
    )


def test_nearest_neighbours_avoids_partition_skew_with_outlier(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points = np.random.default_rng(3).uniform(0, 0.3, (50_000, 4))
    points[0] = 0.99
    partition_sizes = []

    def look_up_spy(*args, **kwargs):
        joined_df = look_up(*args, **kwargs)
        tasks_df = joined_df.select("cell.level", F.spark_partition_id().alias("task"))
        partition_sizes.extend(
            collect_sorted_rows(
                tasks_df.where("level = 0").groupBy("task").count(), "count"
            )
        )
        return joined_df

    monkeypatch.setattr(neighbours, "look_up", look_up_spy)
    neighbours_df = nearest_neighbours(
        make_points_df(spark, points), "id", AXES, 5
    ).where("id < 50")
    nearest_ids = [
        np.argsort(np.linalg.norm(points - point, axis=1))[1:6] for point in points[:50]
    ]
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == np.ravel(
        nearest_ids
    ).tolist()
    assert max(partition_sizes)[0] < 0.1 * len(points)


def test_look_up_spreads_hot_key_across_tasks_without_dropping_rows(
    spark, every_group_is_large
):
    join_key = F.when(F.col("id") < 30_000, -1).otherwise(F.col("id"))
    lookup_df = spark.range(-1, 50_000).select(
        F.col("id").alias("k"), (2 * F.col("id")).alias("twice")
    )
    joined_df = look_up(
        spark.range(60_000).withColumn("k", join_key),
        lookup_df,
        "k",
        ["id"],
        how="left",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(60_000))
    assert (actual.twice == 2 * actual.k).sum() == 50_000
    assert actual.task.value_counts().max() < 0.25 * len(actual)


def test_kmeans_recovers_well_separated_clusters(spark):
    rng = np.random.default_rng(5)
    centroids = np.vstack([0.1 + 0.8 * np.eye(4), [0.1] * 4, [0.9] * 4])
    true_labels = np.repeat(np.arange(6), [200, 100, 50, 25, 12, 6])
    points = centroids[true_labels] + rng.uniform(-0.05, 0.05, (len(true_labels), 4))
    assignments = collect_sorted_rows(
        kmeans(make_points_df(spark, points), AXES, 6), "id", "cluster_no"
    )
    assert (
        len(
            {
                (true_labels[point_id], cluster_no)
                for point_id, cluster_no in assignments
            }
        )
        == 6
    )
    assert {cluster_no for _, cluster_no in assignments} == set(range(6))


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (4, 4), (6, 6), (9, 6)])
def test_kmeans_avoids_empty_clusters_within_single_grid_cell(
    spark, distinct, clusters
):
    points = np.repeat(0.3 + np.arange(distinct)[:, None] * np.full(4, 1e-4), 3, axis=0)
    assignments_df = kmeans(make_points_df(spark, points), AXES, 6)
    distinct_assignments = set(collect_sorted_rows(assignments_df, "a", "cluster_no"))
    assert len(distinct_assignments) == distinct
    assert {cluster_no for _, cluster_no in distinct_assignments} == set(
        range(clusters)
    )


@pytest.mark.parametrize(("words", "most"), [(1, 2000), (sieve.WORDS_PER_SECTION, 210)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS_PER_SECTION", words)
    df = spark.range(2000).withColumn("key", F.nullif(F.col("id") - 1000, F.lit(0)))
    keys_df = df.where("id % 10 = 0").select(F.col("key").cast("int"))
    candidates, unmatched = (
        collect_sorted_rows(part, "id")
        for part in sieve.prefilter_by_keys(df, keys_df, F.col("key") % 3)
    )
    assert sorted(candidates + unmatched) == [(row_id,) for row_id in range(2000)]
    assert all(row_id % 10 for (row_id,) in unmatched) and len(candidates) <= most
