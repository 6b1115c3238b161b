"""Predict the company list's sector from the vendor's sector and industry labels.

The model counts listed sectors per label pair, per single label and overall. Rare pairs are
smoothed towards their single labels, and rare labels towards the whole market. Subtracting a
company's own vote from the counts gives exactly the model trained on all other companies, so
every listed company gets a leave-one-out evaluation.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.models.histories import newest_snapshots
from yieldmill.operators.skew import join_group_values
from yieldmill.settings import ACCEPTED_SECTORS
from yieldmill.storage.workspace import materialize, write_output

log = logging.getLogger(__name__)

# Grouping columns for each level of the model, in the order of Spark's grouping ids.
_LEVELS = {
    "pair": ["sector", "industry"],
    "sector": ["sector"],
    "industry": ["industry"],
    "all": [],
}

# Pseudo-count given to the prior from the coarser level.
_PRIOR_VOTES = 2.0


def build_labelled_companies(
    companies: DataFrame, raw_fundamentals: DataFrame
) -> DataFrame:
    """Return the latest vendor labels, with the ``listed_sector`` where it is unambiguous."""
    sector = F.col("sector")
    listed = (
        companies.filter(sector.isin(*ACCEPTED_SECTORS))
        .groupBy("ticker")
        .agg(
            F.when(F.min(sector) == F.max(sector), F.min(sector)).alias("listed_sector")
        )
    )
    return newest_snapshots(raw_fundamentals, "sector", "industry").join(
        listed, "ticker", "left"
    )


def train(examples: DataFrame) -> DataFrame:
    """Count the ``votes`` for each accepted sector, per ``level`` and label combination."""
    votes = F.array(
        *[F.count_if(F.col("listed_sector") == name) for name in ACCEPTED_SECTORS]
    )
    level = F.lit(list(_LEVELS))[F.grouping_id().cast("int")]
    labelled = examples.dropna(subset="listed_sector")
    return labelled.cube("sector", "industry").agg(
        level.alias("level"), votes.alias("votes")
    )


def predict(
    companies: DataFrame, model: DataFrame, own_vote: Column | None = None
) -> DataFrame:
    """Add ``predicted_sector`` and ``confidence`` to rows of ticker, sector and industry.

    For companies in the training set, ``own_vote`` is the sector vote to subtract from the counts.
    """
    sector_names = constant(list(ACCEPTED_SECTORS), "array<string>")
    own_vote_one_hot = F.transform(
        sector_names, lambda name: name.eqNullSafe(own_vote).cast("int")
    )
    df = companies.withColumn("own", own_vote_one_hot)
    for level, label_cols in _LEVELS.items():
        level_counts = model.filter(F.col("level") == level).select(
            *label_cols, "votes"
        )
        other_votes = F.zip_with(
            F.coalesce("votes", "own"), "own", lambda total, own: total - own
        )
        df = join_group_values(df, level_counts, label_cols, ["ticker"])
        df = df.withColumn(f"{level}_votes", other_votes).drop("votes")

    uniform_prior = F.array_repeat(
        F.lit(1 / len(ACCEPTED_SECTORS)), len(ACCEPTED_SECTORS)
    )
    market_prior = _smoothed_vote_shares("all_votes", uniform_prior)
    label_prior = F.zip_with(
        _smoothed_vote_shares("sector_votes", market_prior),
        _smoothed_vote_shares("industry_votes", market_prior),
        lambda sector_share, industry_share: (sector_share + industry_share) / 2,
    )
    confidence = F.array_max("shares")
    best_position = F.array_position("shares", confidence).cast("int")
    return df.withColumn(
        "shares", _smoothed_vote_shares("pair_votes", label_prior)
    ).select(
        *companies.columns,
        F.element_at(sector_names, best_position).alias("predicted_sector"),
        confidence.alias("confidence"),
    )


def predict_sectors(
    companies: DataFrame, raw_fundamentals: DataFrame, output_dir: str
) -> DataFrame:
    """Predict every company's sector, and write ``sector_model`` and ``sector_model_quality``."""
    examples = materialize(build_labelled_companies(companies, raw_fundamentals))
    model = write_output(train(examples), output_dir, "sector_model")
    target = F.col("listed_sector")
    predictions = materialize(
        predict(examples, model, own_vote=target).drop("sector", "industry")
    )
    metrics = predictions.agg(
        F.count(target).alias("listed_companies"),
        F.avg((F.col("predicted_sector") == target).cast("double")).alias(
            "held_out_accuracy"
        ),
    )
    saved_metrics = write_output(metrics, output_dir, "sector_model_quality")
    log.info("Sector model: %s", saved_metrics.first().asDict())
    return predictions


def _smoothed_vote_shares(votes_col: str, prior: Column) -> Column:
    """Return each sector's vote share after adding pseudo-counts distributed as ``prior``."""
    total = F.aggregate(votes_col, F.lit(_PRIOR_VOTES), lambda acc, count: acc + count)
    return F.zip_with(
        votes_col, prior, lambda count, share: (count + _PRIOR_VOTES * share) / total
    )
