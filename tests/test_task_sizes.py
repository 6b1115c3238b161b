"""Tests that windows over daily rows scale in task count, not task size, as input grows."""

import pytest
from pyspark.sql import functions as F

from tests.support import closes, day, write_tables
from yieldmill.analytics import queries
from yieldmill.operators.sizing import TASK_INPUT_BYTES_SETTING, task_count


@pytest.fixture
def most_tickers_in_a_task(spark, tmp_path, configure):
    configure(TASK_INPUT_BYTES_SETTING, "16000")

    def get_max_tickers_per_task(query, num_tickers: int) -> int:
        histories = {
            f"T{n}": {d: 1 + n + d / 7.1 for d in range(40)} for n in range(num_tickers)
        }
        data_dir = write_tables(
            tmp_path / str(num_tickers),
            raw_prices=[
                bar for history in histories.items() for bar in closes(*history)
            ],
            raw_dividends=[(ticker, day(9), 0.1) for ticker in histories],
        )
        result_pdf = (
            query(spark, data_dir).withColumn("task", F.spark_partition_id()).toPandas()
        )
        assert result_pdf["ticker"].nunique() == num_tickers
        return result_pdf.groupby("task")["ticker"].nunique().max()

    return get_max_tickers_per_task


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "13")
    assert task_count(spark.createDataFrame([("A",)], "ticker string")) == 13


@pytest.mark.parametrize(
    "query", [queries.reinvested_income, queries.unadjusted_yield_history]
)
def test_unadjusted_price_task_size_stays_bounded(most_tickers_in_a_task, query):
    assert most_tickers_in_a_task(query, 600) < 3 * most_tickers_in_a_task(query, 60)


def test_rolling_range_task_size_stays_bounded(most_tickers_in_a_task):
    query = queries.rolling_52_week_range
    assert most_tickers_in_a_task(query, 600) < 3 * most_tickers_in_a_task(query, 60)
