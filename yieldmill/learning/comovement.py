"""Approximate nearest-neighbour search for the sector members with the most correlated returns.

Members are compared in blocks of bounded size, and each task emits only the top matches per member.
The initial blocks are random-hyperplane LSH buckets, which similar series tend to share. Later
rounds group members with their best peers so far, because a neighbour's neighbours are likely
matches. This bounds the number of comparisons per member regardless of sector size.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import month_index
from yieldmill.operators.series import latest_per_key
from yieldmill.operators.skew import join_group_values, look_up
from yieldmill.storage.workspace import materialize

NUM_PEERS = 3
MIN_SHARED_MONTHS = 36

BLOCK_SIZE = 256
NUM_SIGNATURES = 8
NEIGHBOUR_ROUNDS = 2

# Number of candidate peers retained per member between rounds.
_SHORTLIST_SIZE = 8
_MEMBER_KEY = ["sector", "ticker"]
_MATCH_SCHEMA = "sector string, ticker string, peer_ticker string, correlation double"


def find_correlated_members(
    members: DataFrame, monthly_returns: DataFrame, block_members: int = BLOCK_SIZE
) -> DataFrame:
    """Find each member's most correlated peers in its sector, using their overlapping months.

    The search is approximate, but correlations are exact. Ties are broken by ascending ticker.
    """
    observation = F.struct(month_index("month_start").alias("month"), "monthly_return")
    histories = monthly_returns.groupBy("ticker").agg(
        F.sort_array(F.collect_list(observation)).alias("history"),
        (F.min("monthly_return") < F.max("monthly_return")).alias("moves"),
    )
    series = materialize(
        histories.where(F.col("moves") & (F.size("history") >= MIN_SHARED_MONTHS))
        .join(members, "ticker")
        .select(*_MEMBER_KEY, "history.month", "history.monthly_return")
    )
    block_counts = series.groupBy("sector").agg(
        (F.count("*") / block_members).alias("blocks")
    )

    top_matches = materialize(
        _best(
            _compare(_assign_lsh_buckets(series, block_counts, block_members), series)
        )
    )
    for round_no in range(NEIGHBOUR_ROUNDS):
        matches = _compare(
            _build_neighbour_blocks(top_matches, block_counts, round_no), series
        )
        top_matches = materialize(_best(matches.unionByName(top_matches.drop("place"))))
    matches = _compare(_build_fallback_blocks(series, top_matches), series)
    return (
        _best(matches.unionByName(top_matches.drop("place")))
        .where(F.col("place") <= NUM_PEERS)
        .select(*_MEMBER_KEY, "place", "peer_ticker", "correlation")
    )


def _assign_lsh_buckets(
    series: DataFrame, block_counts: DataFrame, block_members: int
) -> DataFrame:
    """Assign each member a ``block`` per LSH signature, salting oversized buckets to split them.

    Each block also includes its sector's longest histories, which overlap with nearly all members.
    """
    bucket = F.xxhash64(
        "sector", "seed", _lsh_signature(F.col("seed"), F.ceil(F.log2("blocks")))
    )
    bucketed = materialize(
        join_group_values(series, block_counts, ["sector"], ["ticker"])
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(NUM_SIGNATURES))))
        .select(*_MEMBER_KEY, bucket.alias("bucket"))
    )
    bucket_sizes = bucketed.groupBy("bucket").count()
    salt = F.pmod(
        F.xxhash64("bucket", "ticker"), F.ceil(F.col("count") / block_members)
    )
    assignments = look_up(
        bucketed, bucket_sizes, "bucket", ["ticker"], bucket_sizes
    ).select(*_MEMBER_KEY, F.xxhash64("bucket", salt).alias("block"))
    lengths = series.select(*_MEMBER_KEY, F.size("month").alias("months"))
    longest = latest_per_key(lengths, ["sector"], ["months"], _SHORTLIST_SIZE).drop(
        "months"
    )
    blocks = assignments.select("sector", "block").distinct()
    return assignments.unionByName(
        join_group_values(blocks, longest, ["sector"], ["block"])
    )


def _lsh_signature(seed: Column, num_bits: Column) -> Column:
    """Compute the LSH signature of a series, with one sign bit per random hyperplane."""

    def is_positive_projection(bit: Column) -> Column:
        products = F.zip_with(
            "month",
            "monthly_return",
            lambda month, value: value * (F.getbit(F.xxhash64(seed, month), bit) - 0.5),
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, value: acc + value) > 0

    return F.when(
        num_bits > 0,
        F.transform(F.sequence(F.lit(1), num_bits.cast("int")), is_positive_projection),
    )


def _build_neighbour_blocks(
    top_matches: DataFrame, block_counts: DataFrame, seed: int
) -> DataFrame:
    """Assign each member to a ``block`` with its nearest peers, treating matches as symmetric."""
    pairs = top_matches.select(*_MEMBER_KEY, "peer_ticker", "correlation")
    reversed_pairs = pairs.toDF("sector", "peer_ticker", "ticker", "correlation")
    neighbours = _best(pairs.unionByName(reversed_pairs), 2 * _SHORTLIST_SIZE)
    num_blocks = F.ceil(F.col("blocks") * (_SHORTLIST_SIZE + 1))
    return join_group_values(neighbours, block_counts, ["sector"], ["ticker"]).select(
        "sector",
        F.pmod(F.xxhash64(F.lit(seed), "ticker"), num_blocks).alias("block"),
        F.explode(F.array("ticker", "peer_ticker")).alias("ticker"),
    )


def _build_fallback_blocks(series: DataFrame, top_matches: DataFrame) -> DataFrame:
    """Build a small ``block`` of overlapping candidates for each member with too few peers.

    This only applies to members that share too few months with their sector's longest histories.
    Only their months, not their returns, are compared with the sector's distinct calendars.
    """
    needs_peers = series.join(
        top_matches.where(F.col("place") == NUM_PEERS), _MEMBER_KEY, "left_anti"
    )
    calendars = series.select("sector", "month", "ticker").toDF(
        "sector", "calendar", "peer"
    )
    calendars = latest_per_key(
        calendars, ["sector", "calendar"], ["peer"], _SHORTLIST_SIZE
    )
    candidates = (
        join_group_values(calendars, needs_peers, ["sector"], ["peer"], "inner")
        .select(
            *_MEMBER_KEY,
            "peer",
            F.size(F.array_intersect("month", "calendar")).alias("shared")
        )
        .where(F.col("shared") >= MIN_SHARED_MONTHS)
    )
    return latest_per_key(candidates, _MEMBER_KEY, ["shared"], _SHORTLIST_SIZE).select(
        "sector",
        F.xxhash64("ticker").alias("block"),
        F.explode(F.array("ticker", "peer")).alias("ticker"),
    )


def _best(matches: DataFrame, count: int = _SHORTLIST_SIZE) -> DataFrame:
    """Return each member's top ``count`` distinct peers by correlation, ranked in ``place``."""
    deduplicated = matches.groupBy(*_MEMBER_KEY, "peer_ticker").agg(
        F.max("correlation").alias("correlation")
    )
    rank_window = Window.partitionBy(*_MEMBER_KEY).orderBy(
        F.desc("correlation"), "peer_ticker"
    )
    return deduplicated.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= count
    )


def _compare(blocks: DataFrame, series: DataFrame) -> DataFrame:
    block_series = blocks.distinct().join(series, _MEMBER_KEY)
    return block_series.groupBy("sector", "block").applyInPandas(
        _make_block_matcher(), _MATCH_SCHEMA
    )


def _make_block_matcher() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that finds each member's top matches within a block.

    A closure is serialized by value, so executors need numpy and pandas but not this package.
    """

    def match_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("ticker")
        member_idx = np.repeat(np.arange(len(block)), block["month"].map(len))
        months, month_idx = np.unique(
            np.concatenate(block["month"].tolist()), return_inverse=True
        )
        mask, x = np.zeros((2, len(block), len(months)))
        mask[member_idx, month_idx] = 1
        x[member_idx, month_idx] = np.concatenate(
            [returns - returns.mean() for returns in block["monthly_return"]]
        )

        # Entry (a, b) of each matrix is computed over the months that a and b have in common.
        overlap = np.maximum(mask @ mask.T, 1)
        sums = x @ mask.T
        sum_squares = x**2 @ mask.T
        sum_sq_dev = sum_squares - sums**2 / overlap
        has_variance = sum_sq_dev > 1e-12 * sum_squares
        is_comparable = (
            (overlap >= MIN_SHARED_MONTHS)
            & has_variance
            & has_variance.T
            & ~np.eye(len(x), dtype=bool)
        )
        scale = np.sqrt(np.where(is_comparable, sum_sq_dev * sum_sq_dev.T, np.nan))
        # Round so that identical series tie regardless of floating-point summation order.
        correlation = np.clip((x @ x.T - sums * sums.T / overlap) / scale, -1, 1).round(
            12
        )
        top_idx = np.argsort(-correlation, axis=1, kind="stable")[:, :_SHORTLIST_SIZE]
        tickers = block["ticker"].to_numpy()
        columns = {
            "sector": block["sector"].iloc[0],
            "ticker": np.repeat(tickers, top_idx.shape[1]),
            "peer_ticker": tickers[top_idx].ravel(),
            "correlation": np.take_along_axis(correlation, top_idx, axis=1).ravel(),
        }
        return pd.DataFrame(columns).dropna()

    return match_block
