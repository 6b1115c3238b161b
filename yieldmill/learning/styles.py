"""Find companies with similar valuation, yield and payout, regardless of sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.models.histories import newest_snapshots
from yieldmill.operators.clustering import kmeans
from yieldmill.operators.neighbours import nearest_neighbours
from yieldmill.operators.ordered import rank_within
from yieldmill.storage.workspace import materialize, write_output

STYLE_FEATURES = ("trailing_pe", "price_to_book", "dividend_yield", "payout_ratio")


def build_style_features(raw_fundamentals: DataFrame) -> DataFrame:
    """Convert the style features to percentile ranks, for companies that have all four.

    Percentile ranks put the features on a common scale and limit the influence of outliers.
    """
    snapshots = materialize(
        newest_snapshots(raw_fundamentals, *STYLE_FEATURES).dropna()
    )
    unpivoted = snapshots.unpivot("ticker", list(STYLE_FEATURES), "axis", "figure")
    ranked = rank_within(unpivoted, ["axis"], F.col("figure"), "ticker", "rank")
    percentile = (F.col("rank") - 1) / snapshots.count()
    return materialize(
        ranked.groupBy("ticker").pivot("axis", STYLE_FEATURES).agg(F.max(percentile))
    )


def find_nearest_peers(features: DataFrame, k: int = 5) -> DataFrame:
    """Find each company's ``k`` nearest neighbours by style features."""
    peers = nearest_neighbours(features, "ticker", STYLE_FEATURES, k)
    return peers.withColumnRenamed("neighbour", "peer_ticker")


def cluster_by_style(features: DataFrame, output_dir: str, k: int = 6) -> DataFrame:
    """Cluster companies into styles with k-means, and write the centroids to ``cluster_means``."""
    assigned = kmeans(features, STYLE_FEATURES, k)
    means = assigned.groupBy("cluster_no").agg(
        *[F.avg(name).alias(name) for name in STYLE_FEATURES]
    )
    write_output(means, output_dir, "cluster_means")
    return assigned.drop(*STYLE_FEATURES)
