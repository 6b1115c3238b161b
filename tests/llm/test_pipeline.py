"""End-to-end corpus pipeline tests, with documents designed to exercise each stage."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from yieldmill.llm.frames import store
from yieldmill.llm.queries import load_tokenizer
from yieldmill.llm.tokenizer import decode

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words=60):
    """Generate reproducible synthetic text from random six-letter words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )


def test_each_stage_produces_expected_output(spark):
    texts = {n: generate_text(n) for n in range(20)}
    texts |= {
        0: generate_text(0, 200_000),
        5: f"{generate_text(5)}!{generate_text(4)}",
        None: generate_text(99),
    }
    texts |= {
        20: None,
        21: "",
        22: "spam " * 50,
        23: generate_text(1),
        24: f"{texts[0]} more",
    }
    rows = [
        (n, text, None, None if n in range(4) else "web", None)
        for n, text in texts.items()
    ]
    extra_columns = dict.fromkeys(
        ["key", "kept", "fingerprint", "slot", "row", "token_ids"], F.lit("mine")
    )
    docs = spark.createDataFrame([*rows, rows[7]], DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1] if results else docs, "unused")))
    assert all(result.columns == docs.columns for result in results[:-1])
    filtered, deduplicated, without_repeats, mixed = (
        result.collect() for result in results[:-1]
    )

    assert {row.doc_id for row in filtered} == texts.keys() - {20, 21, 22}
    assert Counter(row.doc_id for row in deduplicated) == Counter([*range(20), None])
    expected = {n: texts[n] for n in [*range(20), None]} | {5: f"{generate_text(5)}!"}
    assert {row.doc_id: row.text for row in without_repeats} == expected
    assert all(row.n_chars == len(row.text) for row in without_repeats)
    # With weights 327 and 673, the small source runs out at slot 14, where it needs a fifth block.
    assert Counter(row.source for row in mixed) == {None: 4, "web": 10}
    decoded = (
        results[-1].select("doc_id", decode("token_ids", load_tokenizer())).collect()
    )
    assert dict(decoded) == {row.doc_id: row.text for row in mixed}


def test_tokenization_preserves_mixture_order(spark, many_partitions):
    rows = [
        (n, generate_text(n, 1 + n), None, "web" if n % 5 else "books", None)
        for n in range(100)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), "unused"
    )
    tokens_df = corpus_pipeline.encode_tokens(spark, store(mixed_df), "unused")
    actual = sorted(map(tuple, tokens_df.select("position", "doc_id").collect()))
    assert actual == list(enumerate(row.doc_id for row in mixed_df.collect()))


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
