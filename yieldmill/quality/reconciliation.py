"""Reconciliation of the latest vendor data against the stored histories and the company list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date, month_index
from yieldmill.models.histories import daily_closes, daily_payments, newest_snapshots
from yieldmill.operators.cleaning import union_all, union_labelled
from yieldmill.operators.sieve import prefilter_by_keys
from yieldmill.operators.sizing import spread
from yieldmill.settings import ACCEPTED_SECTORS
from yieldmill.storage.workspace import materialize

METRIC_WINDOW_DAYS = 365
METRIC_TOLERANCE = 0.1

_PREFILTER_SECTIONS = 32


def compare_extractions(stored_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Count unchanged, restated, added and missing days for each ticker in the new extraction.

    A median ratio that deviates from 1 means the entire price history was readjusted.
    """
    stored_close = F.col("stored")
    new_close = F.col("new")
    new_daily = materialize(
        daily_closes(new_prices).withColumnRenamed("close_price", "new")
    )
    date_ranges = new_daily.groupBy("ticker").agg(
        F.min("price_date").alias("first_day"), F.max("price_date").alias("last_day")
    )
    stored_daily = (
        daily_closes(_prefilter_prices_by_span(stored_prices, date_ranges))
        .join(date_ranges, "ticker")
        .filter(F.col("price_date").between(F.col("first_day"), F.col("last_day")))
        .select("ticker", "price_date", F.col("close_price").alias("stored"))
    )
    # Partition by ticker because the median keeps a large aggregation buffer per ticker per task.
    return (
        spread(union_all([new_daily, stored_daily]), "ticker")
        .groupBy("ticker", "price_date")
        .agg(F.max(new_close).alias("new"), F.max(stored_close).alias("stored"))
        .groupBy("ticker")
        .agg(
            F.count_if(new_close == stored_close).alias("same_days"),
            F.count_if(new_close != stored_close).alias("restated_days"),
            F.count_if(stored_close.isNull()).alias("added_days"),
            F.count_if(new_close.isNull()).alias("lost_days"),
            F.median(new_close / stored_close).alias("median_ratio"),
        )
    )


def compare_vendor_metrics(
    raw_fundamentals: DataFrame, raw_prices: DataFrame, raw_dividends: DataFrame
) -> DataFrame:
    """Compare the vendor's yield and 52-week high with values computed from the histories."""
    snapshots = newest_snapshots(
        raw_fundamentals, "extracted_at", "dividend_yield", "fifty_two_week_high"
    )
    window_ends = snapshots.select(
        "ticker", to_calendar_date("extracted_at").alias("window_end")
    )
    date_filter = _since_earliest_window(window_ends)

    def filter_to_window(df: DataFrame, date_column: str) -> DataFrame:
        age_days = F.datediff("window_end", date_column)
        return df.join(window_ends, "ticker").filter(
            age_days.between(0, METRIC_WINDOW_DAYS - 1)
        )

    price_stats = (
        filter_to_window(daily_closes(raw_prices.filter(date_filter)), "price_date")
        .groupBy("ticker")
        .agg(
            F.max_by("close_price", "price_date").alias("last_close"),
            F.max("close_price").alias("computed_high"),
        )
    )
    dividend_totals = (
        filter_to_window(
            daily_payments(raw_dividends.filter(date_filter)), "dividend_date"
        )
        .groupBy("ticker")
        .agg(F.sum("amount").alias("paid"))
    )
    computed_yield = 100 * F.coalesce("paid", F.lit(0.0)) / F.col("last_close")
    return (
        snapshots.join(price_stats, "ticker", "left")
        .join(dividend_totals, "ticker", "left")
        .select(
            "ticker",
            F.col("dividend_yield").alias("vendor_yield_pct"),
            computed_yield.alias("computed_yield_pct"),
            _exceeds_tolerance(F.col("dividend_yield"), computed_yield).alias(
                "yield_differs"
            ),
            F.col("fifty_two_week_high").alias("vendor_high"),
            "computed_high",
            _exceeds_tolerance(
                F.col("fifty_two_week_high"), F.col("computed_high")
            ).alias("high_differs"),
        )
    )


def suggest_list_corrections(
    companies: DataFrame, raw_fundamentals: DataFrame
) -> DataFrame:
    """Suggest fixes for tickers and sectors that differ from a known name only by case or padding.

    Names are matched exactly everywhere else, so a mismatched ticker is silently dropped from
    the marts and a mismatched sector is grouped into a separate row.
    """
    sectors = F.explode(F.lit(list(ACCEPTED_SECTORS))).alias("sector")
    lookups = {
        "ticker": raw_fundamentals.select("ticker"),
        "sector": companies.sparkSession.range(1, numPartitions=1).select(sectors),
    }
    corrections = {}
    for column, lookup in lookups.items():
        join_key = F.upper(F.regexp_replace(column, r"(?U)\A\s+|\s+\z", "")).alias(
            "loosely"
        )
        unique_match = F.when(F.min(column) == F.max(column), F.min(column))
        suggestions = lookup.groupBy(join_key).agg(unique_match.alias("suggestion"))
        entries = companies.select(
            "ticker", F.col(column).alias("listed_as"), join_key
        ).distinct()
        corrections[column] = (
            entries.join(suggestions, "loosely")
            .filter(F.col("listed_as") != F.col("suggestion"))
            .drop("loosely")
        )
    return union_labelled("column_name", corrections)


def _prefilter_prices_by_span(
    raw_prices: DataFrame, date_ranges: DataFrame
) -> DataFrame:
    """Prefilter bars to each ticker's month range without a shuffle; may keep false positives."""
    months = F.sequence(month_index("first_day"), month_index("last_day"))
    keys = date_ranges.select("ticker", F.explode(months).alias("_month"))
    bars = raw_prices.withColumn("_month", month_index(to_calendar_date("date")))
    candidates, _ = prefilter_by_keys(
        bars, keys, F.pmod(F.hash("ticker"), F.lit(_PREFILTER_SECTIONS))
    )
    return candidates.drop("_month")


def _since_earliest_window(window_ends: DataFrame) -> Column:
    """Build a constant ``date`` bound so predicate pushdown skips data older than every window."""
    min_window_end = window_ends.agg(F.unix_date(F.min("window_end"))).first()[0]
    start_date = F.date_from_unix_date(
        F.lit(min_window_end).cast("int") - METRIC_WINDOW_DAYS
    )
    return F.col("date") >= start_date.cast("timestamp_ntz")


def _exceeds_tolerance(vendor_value: Column, computed_value: Column) -> Column:
    return F.abs(vendor_value - computed_value) > METRIC_TOLERANCE * computed_value
