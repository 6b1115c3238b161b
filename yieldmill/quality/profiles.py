"""Source data profiling, used as a basis for defining data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_calendar_date
from yieldmill.functions.json_values import (
    json_members,
    json_objects,
    json_type,
    json_value,
)
from yieldmill.models.histories import dated_closes
from yieldmill.operators.cleaning import union_all
from yieldmill.operators.skew import join_group_values
from yieldmill.sources.vendor import is_valid_response
from yieldmill.storage.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def ticker_coverage(companies: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ticker in the company list and each feed, using feed keys as column names."""
    tables = {"list_rows": companies, **feeds}
    indicators = union_all(
        df.select("ticker", F.lit(1).alias(name)) for name, df in tables.items()
    )
    status = (
        F.when(F.col("list_rows") == 0, "unlisted")
        .when(F.array_max(F.array(*feeds)) == 0, "no_data")
        .when(F.array_min(F.array(*feeds)) == 0, "partial")
        .otherwise("complete")
    )
    row_counts = indicators.groupBy("ticker").agg(
        *[F.count(name).alias(name) for name in tables]
    )
    return row_counts.dropna(subset="ticker").withColumn("status", status)


def find_duplicate_days(series: DataFrame, value: str) -> DataFrame:
    """Find duplicate (ticker, date) keys, with their row counts and min and max ``value``."""
    row_counts = (
        series.filter(F.col("date").isNotNull()).groupBy(*series.columns).count()
    )
    return (
        row_counts.groupBy("ticker", to_calendar_date("date").alias("series_date"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_measures(df: DataFrame) -> DataFrame:
    """Compute counts, min, max and mean for every double column in a single table scan."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    value, frequency = F.col("value"), F.col("count")
    unpivoted = df.select(
        F.posexplode(F.array(*double_columns)).alias("column_no", "value")
    )
    # Ensure every column gets an output row, even when the table is empty.
    placeholders = df.sparkSession.range(len(double_columns), numPartitions=1).toDF(
        "column_no"
    )
    value_counts = union_all(
        [unpivoted.groupBy("column_no", "value").count(), placeholders]
    )

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition & frequency.isNotNull(), frequency).otherwise(0))

    column_name = F.get(F.lit(double_columns), F.col("column_no").cast("int")).alias(
        "column_name"
    )
    return (
        value_counts.groupBy("column_no")
        .agg(
            count_rows(F.lit(True)).alias("row_count"),
            count_rows(value.isNull()).alias("null_count"),
            count_rows(value == 0).alias("zero_count"),
            count_rows(value < 0).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value * frequency), count_rows(value.isNotNull())).alias(
                "mean_value"
            ),
        )
        .select(column_name, "*")
        .drop("column_no")
    )


def price_coverage(raw_prices: DataFrame) -> DataFrame:
    """Count rows and approximate distinct tickers and ticker-days, per month and per year.

    HyperLogLog sketches are built once per month, then merged to get the yearly estimates.
    """
    monthly_sketches = (
        dated_closes(raw_prices)
        .groupBy(F.trunc("price_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "price_date"), _SKETCH_BITS).alias(
                "ticker_days"
            ),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"approx_{sketch}")
        for sketch in ("tickers", "ticker_days")
    ]
    return (
        monthly_sketches.withColumn("grain", F.explode(F.lit(["month", "year"])))
        .groupBy("grain", F.expr("trunc(month, grain)").alias("period_start"))
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def profile_vendor_fields(responses: DataFrame) -> DataFrame:
    """Count records and tickers for each field name and JSON type in the vendor responses.

    A record is one price bar or one company profile.
    """
    feed, body = F.col("feed"), F.col("body")
    valid_responses = (
        responses.filter(feed.isin("prices", "info") & F.col("failure").isNull())
        .dropDuplicates(["response_id"])
        .filter(is_valid_response(feed, F.col("failure"), body))
    )
    json_array = F.when(
        feed == "info", F.concat(F.lit("["), body, F.lit("]"))
    ).otherwise(body)
    keys = F.col("keys")
    pairs = F.arrays_zip("keys", "values")
    deduped = F.filter(
        pairs, lambda member, i: F.array_position(keys, member["keys"]) == i + 1
    )
    members = F.when(F.array_distinct(keys) == keys, pairs).otherwise(deduped)
    fields = (
        valid_responses.withColumn("body", json_value(json_array))
        .select(feed, "ticker", F.explode(json_objects(body)).alias("record"))
        .withColumns(json_members("record"))
        .select(feed, "ticker", F.posexplode_outer(members).alias("place", "member"))
        .withColumns(
            {"field_name": F.col("member.keys"), "value": F.col("member.values")}
        )
    )
    # Count each record once: at its first field, or at the null placeholder if it has no fields.
    is_first_field = F.coalesce("place", F.lit(0)) == 0
    field_counts = materialize(
        fields.groupBy(
            feed, "field_name", json_type("value").alias("json_type"), "ticker"
        )
        .agg(F.count("*").alias("uses"), F.count_if(is_first_field).alias("opened"))
        .groupBy(feed, "field_name", "json_type")
        .agg(
            F.sum("uses").alias("record_count"),
            F.count("*").alias("ticker_count"),
            F.sum("opened").alias("opened"),
        )
    )
    feed_totals = field_counts.groupBy(feed).agg(F.sum("opened").alias("records"))
    return (
        join_group_values(
            field_counts.dropna(subset="field_name"),
            feed_totals,
            ["feed"],
            ["field_name"],
        )
        .withColumn("record_share", F.col("record_count") / F.col("records"))
        .drop("opened", "records")
    )
