"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail the rules, the rest are likely to be low quality too.
A raw failure rate could reject a host based on a single document, so each rate is shrunk towards
a beta prior fitted across all hosts. A host is rejected only when there is enough evidence.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.llm.batches import map_texts, words
from yieldmill.llm.frames import document_key, store, anti_join
from yieldmill.operators.skew import look_up

REPEAT_WINDOW_WORDS = 5
# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH = (10.0, 1000.0)

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, as pseudo-counts of failing and passing documents."""

    failures: float
    passes: float

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.failures) / (documents + self.failures + self.passes)


def base_rules() -> dict[str, Column]:
    """Return the rejection rules that always apply."""
    return {
        "too_short": F.col("n_words") < 10,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    }


def prose_rules() -> dict[str, Column]:
    """Return additional rejection rules for prose corpora."""
    return {
        "symbols": 100 * F.col("n_symbols") > 30 * F.col("n_words"),
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            2 * F.col("n_words"), 20 * F.col("n_words")
        ),
    }


def compute_text_metrics(text_col: str) -> Column:
    """Compute a struct of ``TEXT_METRICS`` over the full text, all zero for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words covered by any 5-gram that occurs more than once.
    """
    return_type = pa.struct([(name, pa.int64()) for name in TEXT_METRICS])
    return map_texts(
        lambda texts: [_compute_metrics(text) for text in texts], text_col, return_type
    )


def evaluate_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: Mapping[str, Column] | None = None,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``host``, ``TEXT_METRICS`` and quality check results.

    ``rules`` are named failure conditions on the metrics (``prose_rules`` by default), applied in
    addition to ``base_rules``. ``failed_rules`` lists the failures, and ``base_failed`` is true if
    any is a base rule. ``host_rejected`` is true if the smoothed ``host_failure_rate`` exceeds the
    threshold. A document is ``kept`` if it passes every rule and its host is not rejected.

    Null or empty text fails as too short. Documents with a null host are grouped as one host.
    Duplicate rows are each counted and returned. Other columns are ignored.
    """
    results = _evaluate_quality(
        docs, id_col, text_col, host_col, rules, max_host_failure_rate
    )
    return results.select(F.col("key.id").alias(id_col), *results.drop("key").columns)


def keep_good_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    rules: Mapping[str, Column] | None = None,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all original columns."""
    results = _evaluate_quality(
        docs, id_col, text_col, host_col, rules, max_host_failure_rate
    )
    # Include the host in the join key: a document may appear on both accepted and rejected hosts.
    rejected_keys = results.filter(~F.col("kept")).select(
        F.struct("key", "host").alias("key")
    )
    join_key = F.struct(
        document_key(id_col, text_col).alias("key"), F.col(host_col).alias("host")
    )
    return anti_join(docs, join_key, rejected_keys)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` using the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. Only variance in
    excess of sampling noise is attributed to differences between hosts.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_counts.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    if variance is None or noise == 1 or mean in (0, 1):
        mean, strength = mean or 0.0, min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    # Round so that the result does not depend on the order in which partitions are summed.
    return BetaPrior(round(mean * strength, 6), round((1 - mean) * strength, 6))


def _evaluate_quality(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    host_col: str,
    rules: Mapping[str, Column] | None,
    max_host_failure_rate: float,
) -> DataFrame:
    all_rules = {**(prose_rules() if rules is None else rules), **base_rules()}
    failed_rules = F.array_compact(
        F.array(*[F.when(rule, name) for name, rule in all_rules.items()])
    )
    doc_metrics = docs.select(
        document_key(id_col, text_col).alias("key"),
        # Wrap the host in a struct to make the join null-safe.
        F.struct(F.col(host_col).alias("host")).alias("origin"),
        compute_text_metrics(text_col).alias("measures"),
    )
    doc_results = store(
        doc_metrics.select("key", "origin", "measures.*").withColumn(
            "failed_rules", failed_rules
        )
    )

    has_failures = F.size("failed_rules") > 0
    host_counts = store(
        doc_results.groupBy("origin").agg(
            F.count("*").alias("documents"), F.count_if(has_failures).alias("failures")
        )
    )
    smoothed_rate = fit_prior(host_counts).shrunk_rate(
        F.col("failures"), F.col("documents")
    )
    host_results = host_counts.select(
        "origin",
        smoothed_rate.alias("host_failure_rate"),
        (smoothed_rate > max_host_failure_rate).alias("host_rejected"),
    )
    return look_up(
        doc_results, host_results, "origin", ["key"], host_counts.drop("failures")
    ).select(
        "key",
        "origin.host",
        *TEXT_METRICS,
        "failed_rules",
        F.arrays_overlap("failed_rules", F.lit(list(base_rules()))).alias(
            "base_failed"
        ),
        "host_failure_rate",
        "host_rejected",
        (~has_failures & ~F.col("host_rejected")).alias("kept"),
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    word_ids = np.fromiter(map({}.setdefault, words(text), count()), np.int32)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(word_ids),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(word_ids),
    )


def _count_words_in_repeated_windows(word_ids: np.ndarray) -> int:
    if len(word_ids) <= REPEAT_WINDOW_WORDS:
        return 0
    windows = sliding_window_view(word_ids, REPEAT_WINDOW_WORDS).copy()
    window_bytes = windows.view(f"S{windows[0].nbytes}").ravel()
    _, inverse, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    repeat_mask = np.convolve(counts[inverse] > 1, np.ones(REPEAT_WINDOW_WORDS, bool))
    return int(np.count_nonzero(repeat_mask))
