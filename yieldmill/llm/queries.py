"""Queries that run the corpus operators on a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.llm import (
    mixing,
    quality,
    repeats,
    simhash,
    tokenizer,
    urls,
    vector_search,
)
from yieldmill.llm.html_text import fit_extractor
from yieldmill.llm.language import fit_language_model
from yieldmill.llm.piece_model import PieceModel

TOKENIZER_FILE = "piece_bpe_32k.model"

SITE_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-text statistics per document and a SHA-256 of the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return repeats.find_repeats(docs).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, source verdict and keep flag."""
    evaluated = quality.evaluate_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.withColumn("failed_rules", F.array_join("failed_rules", ","))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and the listed or mined rule that matched."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, urls.build_site_list(spark, SITE_RULES)).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", fit_extractor(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = load_tokenizer(tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", tokenizer.round_trip("text", model).alias("tokens"))
    return encoded.select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return docs.select(
        "doc_id", "held_out", model.predict("text").alias("prediction")
    ).select(
        "doc_id",
        "held_out",
        F.col("prediction.language").alias("lang_pred"),
        "prediction.score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize("embedding", 1024).alias("vector")
    )
    return vector_search.top_k_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a mixture slot, weighting sources by the square root of their size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.compute_temperature_weights(docs))
