"""Encoding and decoding, checked against the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from yieldmill.llm.piece_model import PieceModel
from yieldmill.llm.queries import TOKENIZER_FILE, load_tokenizer, token_digests
from yieldmill.llm.tokenizer import decode, encode, round_trip


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


def test_encode_and_decode_match_sentencepiece_on_edge_cases(corpus, model, library):
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    texts = [
        None,
        "",
        "▁a▁",
        "<s><0x41>",
        "a\0b\r\n\t",
        "\U0010ffff 😀 \ufffd",
        "日本語 のテキスト",
    ]
    texts += [
        " " * spaces + suffix for spaces in range(70) for suffix in ("", "x", "\n", "7")
    ]
    texts += [
        unit * repeats
        for unit in ("a", "ab", "=", "-", ".", " a")
        for repeats in range(1, 40)
    ]
    texts += [
        "".join(rng.choices(pieces[:limit], k=12)) for limit in (300, 32_000) * 2000
    ]
    texts += [
        "".join(pieces),
        "ab" * 100_000,
        " " * 50_000,
        "some  words,\nmore " * 80_000,
    ]
    encoded_df = corpus(texts).withColumn("ids", encode("text", model))
    rows = sorted(
        encoded_df.select("doc_id", "ids", decode("ids", model).alias("back")).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "")
        assert (row.ids, row.back) == (ids, library.decode(ids))


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(1)
    byte_ids = [3 + byte for byte in "é▁😀".encode() + b"\xfe\xff"]
    candidate_ids = [0, 1, 2, 35, 259, 264, 28705, 28708, *byte_ids]
    valid = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(3000)]
    invalid = [None, [None], [-1], [32_000]]
    ids_df = spark.createDataFrame(
        list(enumerate(valid + invalid)), "n long, ids array<int>"
    )
    decoded = [
        text for _, text in sorted(ids_df.select("n", decode("ids", model)).collect())
    ]
    assert decoded == [library.decode(ids) for ids in valid] + [None] * len(invalid)


def test_round_trip_uses_single_arrow_eval_node(corpus, model, library, capsys):
    texts = [None, "", " a▁b ", "é😀\n", "long text " * 150_000, "again", "again"]
    result_df = (
        corpus(texts)
        .withColumn("trip", round_trip("text", model))
        .select("doc_id", "trip.*")
    )
    expected = [library.encode(text or "") for text in texts]
    assert sorted(result_df.collect()) == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(expected)
    ]
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(corpus, model, library):
    docs_df = corpus([(None, "again"), (None, "again")]).withColumn(
        "ids", F.lit("mine")
    )
    encoded_df = docs_df.withColumn("ids", encode("text", model))
    assert [row.ids for row in encoded_df.collect()] == [library.encode("again")] * 2
    assert corpus([]).select(encode("text", model)).collect() == []


def test_load_rejects_non_bpe_model(model_file, tmp_path):
    # Synthetic model file: the appended trainer spec declares a unigram model.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.load(tmp_path / "other.model")


def test_token_digests_match_sentencepiece_on_sample(
    spark, sample_dir, sample_rows, library
):
    def compute_digests(doc):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(map(compute_digests, sample_rows("documents")))
    assert sorted(token_digests(spark, sample_dir).collect()) == expected
