"""Tests for byte network gradients and language identification on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldmill.llm.byte_network import ByteNetwork, init_network
from yieldmill.llm.language import LanguageModel, fit_language_model
from yieldmill.llm.queries import document_languages

# Synthetic test sentences.
ENGLISH = "the weather is fine and we are walking through the woods with the children "
GREEK = "ο καιρός είναι καλός και περπατάμε μέσα στο δάσος με τα παιδιά "


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (ENGLISH * 9, "en"),
        (ENGLISH * 9, "en"),
        (GREEK * 9, "el"),
        (None, "fr"),
        (GREEK, None),
    ]
    return spark.createDataFrame([*rows, ("123", "xx")], "text string, lang string")


def test_save_and_load_preserve_predictions(spark, lessons, tmp_path):
    for name, train_df in {"trained": lessons, "untrained": lessons.limit(0)}.items():
        model = fit_language_model(train_df, steps=20)
        model.save(spark, f"{tmp_path}/{name}")
        loaded = LanguageModel.load(spark, f"{tmp_path}/{name}")
        predictions = lessons.select(
            model.predict("text"), loaded.predict("text")
        ).collect()
        assert all(before == after for before, after in predictions)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(w.astype(float) for w in vars(init_network(3, 6, rng)).values())
    )
    windows = rng.integers(97, 103, (5, 12))
    targets = np.eye(3)[[0, 1, 2, 0, 1]]

    def compute_loss():
        return -np.mean(
            np.sum(targets * np.log(network.probabilities(windows)), axis=1)
        )

    gradients = vars(network.gradients(windows, targets))
    for name, weights in vars(network).items():
        max_idx = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        base_loss = compute_loss()
        weights[max_idx] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients[name][max_idx], rel=1e-3
        )


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_rows):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("documents")}
    actual = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(corpus, lessons):
    model = fit_language_model(lessons.withColumn("label", F.lit("mine")), steps=60)
    assert model.languages == ("el", "en")
    texts = [None, "", "12 !? ²", GREEK * 100 + ENGLISH * 30_000, "δάσος", "δάσος"]
    predictions = [
        pred
        for _, pred in sorted(
            corpus(texts).select("doc_id", model.predict("text")).collect()
        )
    ]
    assert [pred.language for pred in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "el",
        "el",
    ]
    assert predictions[0].score == 0 and predictions[4] == predictions[5]


def test_training_is_independent_of_row_order(lessons):
    model, repartitioned_model = (
        fit_language_model(train_df, max_windows=8, steps=5)
        for train_df in (lessons, lessons.repartition(4))
    )
    assert np.array_equal(model.network.output, repartitioned_model.network.output)


def test_model_without_training_labels_predicts_undetermined(corpus, lessons):
    prediction_col = fit_language_model(lessons.limit(0)).predict("text")
    assert corpus([ENGLISH]).select(prediction_col).first()[0] == ("und", 0.0)
    assert corpus([]).select(prediction_col).collect() == []
