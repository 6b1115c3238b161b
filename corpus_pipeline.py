"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns the same columns as the ``documents`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.llm import mixing, quality, repeats, simhash, tokenizer
from yieldmill.llm.frames import (
    unique_column_name,
    store_and_clean_up,
    with_row_position,
)
from yieldmill.llm.queries import load_tokenizer, read_corpus_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates with SimHash, keeping the first document of each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence."""
    deduplicated_df = repeats.remove_repeats(docs, min_bytes=100)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, without repeating documents."""
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a round-trip validation flag.

    ``position`` is the document's index in the mixture, which defines the training order.
    """
    tokens_col = unique_column_name(docs, "_tokens")
    return (
        with_row_position(docs, "position")
        .withColumn(tokens_col, tokenizer.round_trip("text", load_tokenizer()))
        .withColumn("token_ids", F.col(tokens_col)["ids"])
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn(
            "round_trips", F.col(tokens_col)["decoded"] == F.nvl("text", F.lit(""))
        )
        .drop("text", tokens_col)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
