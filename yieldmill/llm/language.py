"""Document-level language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.llm.batches import map_texts, utf8
from yieldmill.llm.byte_network import PADDING, ByteNetwork, train_network

UNDETERMINED = "und"
WINDOW_BYTES = 128

_PREDICTION_TYPE = pa.struct([("language", pa.string()), ("score", pa.float64())])
_MODEL_SCHEMA = (
    "languages array<string>, "
    "layers map<string, struct<shape: array<int>, dtype: string, weights: array<double>>>"
)
_IS_LETTER_BYTE = np.array(
    [byte != PADDING and (byte > 127 or chr(byte).isalpha()) for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and its language labels. An untrained model has neither."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, serialized_layers = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        layers = {
            name: np.array(layer.weights, layer.dtype).reshape(layer.shape)
            for name, layer in serialized_layers.items()
        }
        return cls(tuple(languages), ByteNetwork(**layers) if layers else None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table for reuse on unlabelled corpora."""
        layers = vars(self.network) if self.network else {}
        serialized_layers = {
            name: (w.shape, w.dtype.name, w.ravel().tolist())
            for name, w in layers.items()
        }
        spark.createDataFrame(
            [(self.languages, serialized_layers)], _MODEL_SCHEMA
        ).coalesce(1).write.parquet(path)

    def predict(self, text_col: str) -> Column:
        """Return a struct of the most likely ``language`` and its probability ``score``.

        The full text is split into windows and their probabilities are averaged, weighted by letter
        count. Ties go to the first language in ``languages``. Returns ``und`` with score 0 if the
        text is null or has no letters, or if the model is untrained.
        """
        return map_texts(self._predictions, text_col, _PREDICTION_TYPE)

    def _predictions(self, texts: list[bytes]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [i for i, text in enumerate(texts) if _has_letter(text)]
        if self.network is None or not valid_indices:
            return predictions
        windows, text_offsets = _split_into_windows([texts[i] for i in valid_indices])
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        weighted_probs = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts, text_offsets
        )
        scores = (weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)).round(4)
        for i, class_index, score in zip(
            valid_indices, weighted_probs.argmax(axis=1), scores.tolist()
        ):
            predictions[i] = self.languages[class_index], score
        return predictions


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_windows: int = 40_000,
    filters_per_width: int = 16,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``max_windows`` windows sampled from anywhere in the labelled texts.

    The sample is stratified: each language gets an equal share, or all its windows if it has fewer.
    Rows with no label or no letters are skipped. The model depends only on the texts and labels,
    not on row order or any other column.
    """
    labelled_df = docs.filter(
        F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    ).select(
        F.col(label_col).cast("string").alias("label"), utf8(text_col).alias("text")
    )
    sample = _sample_windows(labelled_df, max_windows, seed)
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([label for label, _ in sample], return_inverse=True)
    windows, _ = _split_into_windows([window for _, window in sample])
    network = train_network(windows, labels, filters_per_width, steps, seed)
    return LanguageModel(tuple(languages.tolist()), network)


def _sample_windows(
    labelled_df: DataFrame, max_windows: int, seed: int
) -> list[tuple[str, bytes]]:
    with_counts_df = labelled_df.withColumn(
        "windows", F.ceil(F.length("text") / WINDOW_BYTES)
    )
    label_totals = (
        with_counts_df.groupBy("label").sum("windows").limit(max_windows + 1).collect()
    )
    if len(label_totals) > max_windows:
        raise ValueError(
            "The sample must have room for at least one window of each language"
        )
    if not label_totals:
        return []
    sampling_fractions = F.map_from_arrays(
        F.lit([label for label, _ in label_totals]),
        F.lit(
            [
                max_windows / len(label_totals) / num_windows
                for _, num_windows in label_totals
            ]
        ),
    )

    def compute_sampling_key(index: Column) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64("digest", index), 11)
            / 2**53
            / F.col("share")
        )

    def sample_text_windows(text: Column) -> Column:
        def extract_window(index: Column) -> Column:
            content = F.substring(
                text, (index * WINDOW_BYTES + 1).cast("int"), WINDOW_BYTES
            )
            return F.struct(
                compute_sampling_key(index).alias("lot"), content.alias("window")
            )

        window_indices = F.sequence(F.lit(0), F.col("windows") - 1)
        return F.transform(
            F.filter(window_indices, lambda index: compute_sampling_key(index) < 1),
            extract_window,
        )

    # Wrap the text in a single-element array to avoid copying it for every window.
    sample_df = (
        with_counts_df.withColumn("digest", F.xxhash64(F.lit(seed), "text"))
        .withColumn("share", sampling_fractions[F.col("label")])
        .select("label", F.inline(F.transform(F.array("text"), sample_text_windows)[0]))
        .distinct()
        .orderBy("lot", "label", "window")
        .limit(max_windows)
    )
    return [(row.label, bytes(row.window)) for row in sample_df.collect()]


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of padded windows from non-empty texts, and each text's first row index."""
    window_counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts])
    padded = b"".join(
        t.ljust(n * WINDOW_BYTES, bytes([PADDING]))
        for t, n in zip(texts, window_counts)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        np.cumsum(window_counts) - window_counts,
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))
