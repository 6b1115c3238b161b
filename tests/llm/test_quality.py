"""Text metrics checked against a Python reference, and host filtering on hand-computed cases."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldmill.llm.quality import (
    fit_prior,
    evaluate_documents,
    keep_good_documents,
    compute_text_metrics,
)
from yieldmill.llm.queries import document_quality

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
VALID_TEXT = "one two three four five six seven eight nine ten"
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        duplicate_lines,
        len(repeated),
    )


def test_text_metrics_match_reference(corpus, sample_rows):
    long_text = " ".join(f"w{i % 200_000}" for i in range(200_007))
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "x\r\nx\nx\n",
        "😀\u00a0é <|>",
        long_text,
    ]
    texts += [doc["text"] for doc in sample_rows("documents")]
    actual = dict(
        corpus(texts).select("doc_id", compute_text_metrics("text")).collect()
    )
    assert [actual[n] for n in range(len(texts))] == [
        reference_metrics(text) for text in texts
    ]


def test_base_rules_at_threshold_boundaries(spark):
    def make_text_with_ten_repeated_words(word_count):
        return " ".join(
            ["aa bb cc dd ee"] * 2 + [f"w{n}" for n in range(word_count - 10)]
        )

    texts = [
        VALID_TEXT,
        VALID_TEXT.rpartition(" ")[0],
        make_text_with_ten_repeated_words(50),
        make_text_with_ten_repeated_words(49),
    ]
    docs_df = spark.createDataFrame(
        [(n, text, "s") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    results = sorted(evaluate_documents(docs_df).collect())
    assert [row.base_failed for row in results] == [False, True, False, True]


def test_rejects_host_only_with_sufficient_sample_size(spark):
    host_counts = {"spam": (90, 100), "unlucky": (2, 3), None: (1, 30)}
    host_counts |= {f"host{n}": (n % 3, 30) for n in range(12)}
    rows = [
        ("junk" if n < failed else VALID_TEXT, host)
        for host, (failed, total) in host_counts.items()
        for n in range(total)
    ]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    actual = Counter(row.source for row in keep_good_documents(docs_df).collect())
    assert actual == {
        host: total - failed
        for host, (failed, total) in host_counts.items()
        if host != "spam"
    }


def test_keeps_original_when_duplicate_is_on_rejected_host(spark):
    spam_rows = [(n, "junk", "spam") for n in range(1, 100)]
    valid_rows = [(n, VALID_TEXT, None) for n in range(100)]
    docs_df = spark.createDataFrame(
        [(0, VALID_TEXT, "spam"), *spam_rows, *valid_rows], DOCUMENT_SCHEMA
    )
    assert sorted(map(tuple, keep_good_documents(docs_df).collect())) == valid_rows


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(6, 34, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failures.tolist()), ["documents", "failures"]
    )
    prior = fit_prior(hosts_df)
    assert (prior.failures, prior.passes) == pytest.approx((6, 34), rel=0.1)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    valid_rows = [
        (1, VALID_TEXT, "s"),
        (1, VALID_TEXT, "s"),
        (None, VALID_TEXT, None),
        (4, VALID_TEXT, "s"),
        (5, VALID_TEXT, None),
    ]
    docs_df = spark.createDataFrame(
        [*valid_rows, (1, None, "s"), (None, "", None)], DOCUMENT_SCHEMA
    )
    actual = keep_good_documents(
        docs_df.withColumns({"kept": F.lit("mine"), "key": F.lit(0)})
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, "mine", 0) for row in valid_rows
    )
    assert evaluate_documents(docs_df.limit(0)).collect() == []


def test_document_quality_agrees_with_sample_labels(spark, sample_dir, sample_rows):
    results_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    labelled = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in sample_rows("labels")
    ]
    assert all(row.kept for row, is_good in labelled if is_good and not row.base_failed)
    assert np.mean([row.kept for row, is_good in labelled if not is_good]) < 0.1
