"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags have negative scores, so the best contiguous region has the
most text and the least markup (Pasternack and Roth, 2009). Weights are learned from labelled
pages. If a token kind belongs to the main text with probability p, a word of that kind scores p
and a tag scores log p.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.llm.batches import map_texts, utf8
from yieldmill.llm.html_tokens import (
    BOILERPLATE_TAG,
    FURNITURE_WORD,
    INLINE_TAGS,
    LAYOUT_TAGS,
    LINK_WORD,
    PLAIN_WORD,
    PROSE_TAGS,
    Token,
    tokenize,
)

# Token location relative to the page's <article> or <main> elements.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Prior probability that each token kind belongs to the main text.
_WORD_PRIORS = {PLAIN_WORD: 0.8, LINK_WORD: 0.1, FURNITURE_WORD: 0.0}
_TAG_PRIORS = {
    **dict.fromkeys(INLINE_TAGS | PROSE_TAGS, 0.8),
    **dict.fromkeys(LAYOUT_TAGS | {BOILERPLATE_TAG, "other"}, 0.1),
}
_CERTAINTY = 0.999
_COUNTS_SCHEMA = "place string, kind string, seen long, in_main_text long"

Feature = tuple[str, str]


@dataclass(frozen=True)
class Extractor:
    """Main text extractor based on total and main text token counts per (location, kind)."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Extractor":
        """Load an extractor written by ``save``."""
        return _build_extractor(spark.read.schema(_COUNTS_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new Parquet table so later crawls can use the same extractor."""
        rows = [(*feature, *counts) for feature, counts in sorted(self.counts.items())]
        spark.createDataFrame(rows, _COUNTS_SCHEMA).coalesce(1).write.parquet(path)

    def weights(self) -> dict[Feature, float]:
        """Return the score of a single word or tag for each (location, kind) feature."""
        weights = {}
        for kind, prior in {**_WORD_PRIORS, **_TAG_PRIORS}.items():
            for location, location_prior in (
                (UNMARKED, prior),
                (INSIDE, float(prior > 0)),
                (OUTSIDE, 0.0),
            ):
                total, in_main_text = self.counts.get((location, kind), (0, 0))
                probability = min(
                    max((in_main_text + location_prior) / (total + 1), 1 - _CERTAINTY),
                    _CERTAINTY,
                )
                weights[location, kind] = (
                    probability if kind in _WORD_PRIORS else log(probability)
                )
        return weights

    def main_text(self, html_col: str) -> Column:
        """Return the text of each full page's highest-scoring region, excluding boilerplate.

        Character references are decoded, with those outside the Unicode range replaced by U+FFFD.
        Whitespace and block boundaries collapse to single spaces. Ties go to the first region.
        Null, empty and textless pages return an empty string.
        """
        weights = self.weights()
        return map_texts(
            lambda pages: [_extract_main_text(p, weights) for p in pages],
            html_col,
            pa.string(),
        )


def fit_extractor(
    pages: DataFrame, html_col: str = "html", text_col: str | None = None
) -> Extractor:
    """Fit the extractor weights on all labelled pages.

    Labels come from the reference main text in ``text_col``. If that is null or not provided, the
    page's ``<article>`` or ``<main>`` element with the most words is used instead. Pages with no
    label are skipped. Only a few hundred counts are collected to the driver.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_counts = Counter()
        for batch in batches:
            for html, text in zip(batch["html"], batch["text"]):
                _update_feature_counts(
                    feature_counts,
                    tokenize(html.as_py().decode(errors="replace")),
                    text.as_py(),
                )
        if feature_counts:
            columns = [*map(list, zip(*feature_counts)), list(feature_counts.values())]
            yield pa.record_batch(columns, ["place", "kind", "in_main_text", "tokens"])

    label = F.lit(None) if text_col is None else F.col(text_col)
    counts_df = (
        pages.select(utf8(html_col).alias("html"), label.cast("string").alias("text"))
        .mapInArrow(
            count_tokens, "place string, kind string, in_main_text boolean, tokens long"
        )
        # Also count every token as UNMARKED, to learn weights for pages without <article> or <main>.
        .withColumn(
            "place", F.explode(F.array_distinct(F.array("place", F.lit(UNMARKED))))
        )
        .groupBy("place", "kind")
        .agg(
            F.sum("tokens"), F.sum(F.col("tokens") * F.col("in_main_text").cast("int"))
        )
    )
    return _build_extractor(counts_df)


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = running_sum
    return best_region


def _build_extractor(counts_df: DataFrame) -> Extractor:
    return Extractor(
        {
            (location, kind): (total, in_main_text)
            for location, kind, total, in_main_text in counts_df.collect()
        }
    )


def _extract_main_text(page: bytes, weights: Mapping[Feature, float]) -> str:
    tokens = tokenize(page.decode(errors="replace"))
    locations = _classify_locations(_get_landmark_ids(tokens))
    region = find_max_sum_region(
        weights[loc, t.kind] * _token_size(t) for loc, t in zip(locations, tokens)
    )
    return " ".join(
        "".join(t.text for t in tokens[region] if t.kind != FURNITURE_WORD).split()
    )


def _token_size(token: Token) -> int:
    return token.words if token.kind in _WORD_PRIORS else 1


def _count_content_words(token: Token) -> int:
    return 0 if token.kind == FURNITURE_WORD else token.words


def _get_landmark_ids(tokens: list[Token]) -> list[int]:
    """Return each token's enclosing landmark ID, or 0 if it has none.

    Uses ``<article>`` elements if any has content words, otherwise ``<main>`` elements if any does.
    """
    for landmark_ids in ([t.article for t in tokens], [t.main for t in tokens]):
        if any(
            landmark_id and _count_content_words(token)
            for landmark_id, token in zip(landmark_ids, tokens)
        ):
            return landmark_ids
    return [0] * len(tokens)


def _classify_locations(landmark_ids: list[int]) -> list[str]:
    default_location = OUTSIDE if any(landmark_ids) else UNMARKED
    return [INSIDE if landmark_id else default_location for landmark_id in landmark_ids]


def _update_feature_counts(
    feature_counts: Counter, tokens: list[Token], main_text: str | None
) -> None:
    landmark_ids = _get_landmark_ids(tokens)
    if main_text is not None:
        reference_text = " ".join(main_text.split())
        region = find_max_sum_region(
            _count_content_words(t)
            * (1 if " ".join(t.text.split()) in reference_text else -1)
            for t in tokens
        )
        labels = [region.start <= i < region.stop for i in range(len(tokens))]
    elif any(landmark_ids):
        word_counts = Counter()
        for landmark_id, token in zip(landmark_ids, tokens):
            word_counts[landmark_id] += (
                _count_content_words(token) if landmark_id else 0
            )
        largest_id = max(word_counts, key=word_counts.get)
        labels = [landmark_id == largest_id for landmark_id in landmark_ids]
    else:
        return
    for location, token, label in zip(
        _classify_locations(landmark_ids), tokens, labels
    ):
        feature_counts[
            location, token.kind, label and token.kind != FURNITURE_WORD
        ] += _token_size(token)
