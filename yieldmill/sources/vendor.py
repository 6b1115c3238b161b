"""Parse the vendor's raw JSON responses into the three raw tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions.dates import to_utc_midnight
from yieldmill.functions.json_values import (
    is_complete_json,
    json_arrays,
    json_members,
    json_number,
    json_object,
    json_objects,
    json_text,
    json_value,
    member_value,
)
from yieldmill.sources.company_list import claimed_years
from yieldmill.sources.schemas import BAR_MEASURES, SNAPSHOT_MEASURES
from yieldmill.storage.workspace import materialize

FEEDS = ("prices", "dividends", "info")
PRICE_HISTORY_YEARS = 10
DEFAULT_CURRENCY = "USD"


class Feeds(NamedTuple):
    """The raw vendor responses and the ones selected for each listed ticker.

    ``outcomes`` holds each feed's latest response ID in a column named after the feed.
    ``failed_feed`` names the first feed whose latest response is missing or invalid.
    """

    outcomes: DataFrame
    responses: DataFrame

    def loaded(self, feed: str) -> DataFrame:
        """Return one feed's ``body``, as a JSON value, for each company with no failed feeds."""
        selected_ids = self.outcomes.filter(F.col("failed_feed").isNull()).select(
            F.col(feed).alias("response_id"), "consecutive_years"
        )
        feed_responses = self.responses.filter(
            (F.col("feed") == feed) & F.col("failure").isNull()
        )
        deduplicated = feed_responses.join(selected_ids, "response_id").dropDuplicates(
            ["response_id"]
        )
        return deduplicated.withColumn("body", json_value("body"))


def is_valid_response(feed: Column, failure: Column, body: Column) -> Column:
    """Check that the request succeeded with a complete JSON object (info) or array (other feeds)."""
    opening_bracket = F.when(feed.isin("prices", "dividends"), "[").otherwise("{")
    return failure.isNull() & is_complete_json(body, opening_bracket)


def resolve_company_feeds(companies: DataFrame, responses: DataFrame) -> Feeds:
    """Select each listed company's latest response per feed and flag the first failed feed.

    Bodies are validated during the scan, so they are not shuffled.
    """
    is_valid = is_valid_response(F.col("feed"), F.col("failure"), F.col("body")).alias(
        "good"
    )
    response_status = F.struct("fetched_at", "response_id", "good")
    # The generator stops Spark from inlining the parsing expression into each feed's aggregate.
    validated = responses.select("*", F.inline(F.array(F.struct(is_valid))))
    latest_responses = validated.groupBy("ticker").agg(
        *[
            F.max(F.when(F.col("feed") == feed, response_status)).alias(feed)
            for feed in FEEDS
        ]
    )
    failures = [F.when(~F.col(feed)["good"].eqNullSafe(True), feed) for feed in FEEDS]
    outcomes = (
        claimed_years(companies)
        .join(latest_responses, "ticker", "left")
        .select(
            "ticker",
            "consecutive_years",
            *[F.col(feed)["response_id"].alias(feed) for feed in FEEDS],
            F.coalesce(*failures).alias("failed_feed"),
        )
    )
    return Feeds(materialize(outcomes), responses)


def unpack_prices(feeds: Feeds, run_date: date) -> DataFrame:
    """Return the loaded companies' price bars, starting ten years before ``run_date``.

    Keys are matched after lowercasing and replacing spaces with underscores. A missing key
    yields null, and bars without a date are dropped.
    """
    bars = feeds.loaded("prices").select(
        "ticker", F.explode(json_objects("body")).alias("bar")
    )
    members_df = bars.withColumns(json_members("bar"))
    members_df = members_df.withColumn("keys", F.transform("keys", _normalize_key))
    typed_df = members_df.select(
        "ticker",
        json_text(member_value("date")).alias("date"),
        *[json_number(member_value(name)).alias(name) for name in BAR_MEASURES],
    )
    # The generator blocks predicate pushdown, which would evaluate the parsing expressions twice.
    parsed_df = typed_df.withColumn("date", F.explode(F.array(to_utc_midnight("date"))))
    start_date = F.add_months(F.lit(run_date), -12 * PRICE_HISTORY_YEARS)
    return parsed_df.filter(F.col("date") >= start_date.cast("timestamp_ntz"))


def unpack_dividends(feeds: Feeds) -> DataFrame:
    """Return the loaded companies' dividend payments, one row per [date, amount] pair."""
    return (
        feeds.loaded("dividends")
        .select("ticker", F.explode(json_arrays("body")).alias("pair"))
        .select(
            "ticker",
            json_text(F.get("pair", 0)).alias("date"),
            json_number(F.get("pair", 1)).alias("amount"),
        )
        .withColumn("date", to_utc_midnight("date"))
    )


def flatten_snapshots(feeds: Feeds) -> DataFrame:
    """Flatten the loaded companies' profiles into typed rows with their fetch timestamp.

    The default currency applies only when the key is missing; an explicit null stays null.
    """
    currency = F.when(
        F.array_contains("keys", "currency"), json_text(member_value("currency"))
    )
    return (
        feeds.loaded("info")
        .withColumn("body", json_object("body"))
        .withColumns(json_members("body"))
        .select(
            "ticker",
            json_text(member_value("longName")).alias("long_name"),
            json_text(member_value("sector")).alias("sector"),
            json_text(member_value("industry")).alias("industry"),
            "consecutive_years",
            *[
                json_number(member_value(key)).alias(name)
                for name, key in SNAPSHOT_MEASURES.items()
            ],
            currency.otherwise(DEFAULT_CURRENCY).alias("currency"),
            F.col("fetched_at").alias("extracted_at"),
        )
    )


def _normalize_key(key: Column) -> Column:
    return F.replace(F.lower(key), F.lit(" "), F.lit("_"))
