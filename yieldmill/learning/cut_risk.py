"""A logistic regression model that predicts which companies will cut their dividend next year."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.functions.numeric import clamp, round_to
from yieldmill.models.histories import daily_payments
from yieldmill.operators.series import latest_per_key
from yieldmill.storage.workspace import materialize, write_output

log = logging.getLogger(__name__)

_REGULARIZATION = 0.01
_SCORE_BINS = 10_000


def features() -> dict[str, Column]:
    """Return the year-end feature expressions by name. A value of 0 means neutral or missing."""
    payout = F.col("payout_ratio")
    total = F.col("total")
    growth = F.try_divide(total, "total_before") - 1
    mean_payment = total / F.col("payments")
    feature_exprs = {
        "log_payout": F.when(payout > 0, F.ln(clamp(payout, 0.25, 2.0) / 0.5)),
        "pays_more_than_it_earns": payout > 1,
        "makes_a_loss": payout < 0,
        "did_not_raise": growth <= 0,
        "ordinary_growth": clamp(growth, 0.0, 0.1) - 0.05,
        "unusual_jump": growth > 0.15,
        "extra_payments": F.col("payments") > F.col("payments_before"),
        "special_payment": F.col("largest") > 1.5 * mean_payment,
        "ended_lower": F.col("last") < 0.97 * mean_payment,
    }
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in feature_exprs.items()
    }


def build_labelled_examples(
    raw_dividends: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build ``features`` and a next-year cut label per ticker-year with payments and a snapshot."""
    annual_totals = (
        daily_payments(raw_dividends)
        .groupBy("ticker", F.year("dividend_date").alias("year"))
        .agg(
            round_to(F.sum("amount"), 6).alias("total"),
            F.sum("payments").alias("payments"),
            F.max("amount").alias("largest"),
            F.max_by("amount", "dividend_date").alias("last"),
        )
    )
    year_window = Window.partitionBy("ticker").orderBy("year")
    previous_year = year_window.rangeBetween(-1, -1)
    next_year = year_window.rangeBetween(1, 1)
    labelled = annual_totals.withColumns(
        {
            "total_before": F.first("total").over(previous_year),
            "payments_before": F.first("payments").over(previous_year),
            "was_cut": F.coalesce(F.first("total").over(next_year), F.lit(0.0))
            < F.col("total"),
        }
    )
    snapshots_with_year = snapshots.select(
        "ticker", F.year("extracted_at").alias("year"), "extracted_at", "payout_ratio"
    )
    year_end_snapshots = latest_per_key(
        snapshots_with_year, ["ticker", "year"], ["extracted_at"]
    )
    return labelled.join(year_end_snapshots, ["ticker", "year"]).select(
        "ticker", "year", "was_cut", F.array(*features().values()).alias("features")
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist."""
    # One neutral example per class acts as a weak prior and allows training on very little data.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("was_cut"),
        F.array_repeat(F.lit(0.0), len(features())).alias("features"),
    )
    training = examples.select(*prior.columns).union(prior)
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
        training.select(
            F.col("was_cut").cast("double").alias("label"),
            array_to_vector(F.col("features")).alias("features"),
        )
    )
    model.save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score examples with a saved model, replacing ``features`` with ``cut_probability``."""
    vectors = examples.withColumn("features", array_to_vector(F.col("features")))
    scored = LogisticRegressionModel.load(model_path).transform(vectors)
    probability = vector_to_array(F.col("probability"))[1].alias("cut_probability")
    return scored.select(*examples.drop("features").columns, probability)


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the example count, cut count, ROC AUC and Brier score."""
    was_cut = F.col("was_cut")
    probability = F.col("cut_probability")
    bins = scored.groupBy(F.floor(probability * _SCORE_BINS).alias("bin")).agg(
        F.count_if(was_cut).alias("cuts"),
        F.count_if(~was_cut).cast("double").alias("others"),
        F.sum(F.pow(probability - was_cut.cast("double"), 2)).alias("error"),
    )
    positives = F.col("cuts")
    negatives = F.col("others")
    num_pairs = F.sum(positives) * F.sum(negatives)
    # The number of bins is fixed, so an unpartitioned window is safe here.
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    return bins.withColumn("outranked", negatives_below).agg(
        F.sum(positives + negatives).cast("bigint").alias("examples"),
        F.sum(positives).alias("cuts"),
        F.try_divide(F.sum(positives * F.col("outranked")), num_pairs).alias("roc_auc"),
        (F.sum("error") / F.sum(positives + negatives)).alias("brier_score"),
    )


def backtest(
    raw_dividends: DataFrame, snapshots: DataFrame, scoring_year: int, output_dir: str
) -> DataFrame:
    """Train on the years before ``scoring_year`` and score that year with the saved model.

    Writes ``cut_model`` and ``cut_model_quality``. Data dated after the scoring year does not leak
    into predictions; it is used only for the evaluation labels.
    """
    examples = materialize(build_labelled_examples(raw_dividends, snapshots))
    model_path = f"{output_dir}/cut_model"
    train(examples.filter(F.col("year") < scoring_year), model_path)
    scored = score(
        examples.filter(F.col("year") == scoring_year).drop("year"), model_path
    )
    metrics = write_output(
        evaluate_predictions(scored), output_dir, "cut_model_quality"
    )
    log.info("Cut model on %d: %s", scoring_year, metrics.first().asDict())
    return scored
