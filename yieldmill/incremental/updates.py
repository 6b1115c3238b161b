"""Validation, deduplication and batching of vendor updates to bars and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.operators.series import latest_per_key

# Updates can arrive late, so order by the vendor's send time first, then by delivery sequence.
RECENCY_COLUMNS = ("fetched_at", "update_id")


def sets_positive_value(value: str) -> Column:
    """Return whether an update sets a positive ``value`` for a date. The result is never null."""
    is_valid = F.col("date").isNotNull() & F.col(value).isNotNull() & (F.col(value) > 0)
    return ~F.col("withdrawn") & is_valid


def filter_valid_updates(updates: DataFrame, value: str) -> DataFrame:
    """Keep updates that set a positive ``value`` or withdraw it, truncating ``date`` to the day."""
    is_withdrawal = F.col("withdrawn") & F.col("date").isNotNull()
    return updates.filter(sets_positive_value(value) | is_withdrawal).withColumn(
        "date", to_calendar_date("date")
    )


def last_word(updates: DataFrame, value: str) -> DataFrame:
    """Return the latest valid update for each ticker and day.

    Withdrawals are kept as tombstones, so an older update cannot restore a deleted record.
    """
    return latest_per_key(
        filter_valid_updates(updates, value), ["ticker", "date"], RECENCY_COLUMNS
    )


def split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into at most ``num_batches`` ranges of ``update_id``, in delivery order."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    ids_per_batch = (max_id - min_id) // num_batches + 1
    return [
        updates.filter(
            F.col("update_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        for start in range(min_id, max_id + 1, ids_per_batch)
    ]
