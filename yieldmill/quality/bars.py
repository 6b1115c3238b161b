"""Validation and spike detection for daily price bars."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.storage.workspace import write_outputs

log = logging.getLogger(__name__)

SPIKE_FACTOR = 10


class QuarantineResult(NamedTuple):
    """The stored accepted and quarantined rows, and the violation count for each rule."""

    accepted: DataFrame
    quarantined: DataFrame
    rule_counts: dict[str, int]


def bar_rules() -> dict[str, Column]:
    """Return the row-level failure conditions for raw bars, in reporting order."""
    open_, high, low, close, volume = map(
        F.col, ("open", "high", "low", "close", "volume")
    )
    return {
        "no_date": F.col("date").isNull(),
        "bad_close": close.isNull() | (close <= 0),
        "missing_value": open_.isNull()
        | high.isNull()
        | low.isNull()
        | volume.isNull(),
        "bad_range": (F.greatest(open_, close, low) > high)
        | (F.least(open_, close) < low),
        "negative_volume": volume < 0,
    }


def quarantine_bars(raw_prices: DataFrame, output_dir: str) -> QuarantineResult:
    """Split the bars into ``accepted_prices`` and ``quarantined_prices`` (with ``reasons``)."""
    rules = bar_rules()
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )
    checked = raw_prices.withColumn("reasons", reasons)
    splits = {
        "accepted_prices": checked.filter(F.col("reasons") == "").drop("reasons"),
        "quarantined_prices": checked.filter(F.col("reasons") != ""),
    }
    accepted, quarantined = write_outputs(splits, output_dir).values()
    counts = quarantined.agg(
        *[F.count_if(condition).alias(name) for name, condition in rules.items()]
    )
    rule_counts = counts.first().asDict()
    log.info("Quarantined bars by rule: %s", rule_counts)
    return QuarantineResult(accepted, quarantined, rule_counts)


def flag_spikes(daily_closes: DataFrame) -> DataFrame:
    """Add the previous and next close, and a ``direction`` if the close spikes relative to both."""
    day_window = Window.partitionBy("ticker").orderBy("price_date")
    close, prev_close, next_close = map(
        F.col, ("close_price", "previous_close", "next_close")
    )
    is_up_spike = (close > SPIKE_FACTOR * prev_close) & (
        close > SPIKE_FACTOR * next_close
    )
    is_down_spike = (prev_close > SPIKE_FACTOR * close) & (
        next_close > SPIKE_FACTOR * close
    )
    return daily_closes.withColumns(
        {
            "previous_close": F.lag(close).over(day_window),
            "next_close": F.lead(close).over(day_window),
        }
    ).withColumn("direction", F.when(is_up_spike, "up").when(is_down_spike, "down"))
