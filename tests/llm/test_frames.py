"""Tests for column name collisions in joins and for row numbering of materialized DataFrames."""

from pyspark.sql import functions as F

from yieldmill.llm.frames import join_results, store, with_row_position


def test_join_results_overwrites_output_columns_and_preserves_others(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", "c"), (2, "d", "e", "f")], ["id", "_key", "_FOUND", "x"]
    )
    results_df = spark.createDataFrame([(1, 10)], ["key", "id"])
    joined_df = join_results(
        df, F.col("id"), results_df, lambda result: {"x": result.id}
    )
    assert joined_df.columns == df.columns
    assert sorted(joined_df.collect()) == [(1, "a", "b", 10), (2, "d", "e", None)]


def test_row_position_follows_write_order_when_larger_files_are_read_first(spark):
    df = spark.range(0, 10, 1, 1).union(spark.range(10, 5000, 1, 1))
    df = df.withColumns(
        dict.fromkeys(["_metadata", "_place", "file", "position"], F.lit("x"))
    )
    for input_df in (store(df), df):
        indexed_df = with_row_position(input_df, "position")
        assert indexed_df.columns == df.columns
        assert sorted(indexed_df.select("id", "position").collect()) == [
            (n, n) for n in range(5000)
        ]
