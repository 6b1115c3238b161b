"""Suffix arrays and substring deduplication, checked against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yieldmill.llm.anchors import find_anchor_runs
from yieldmill.llm.queries import repeated_passages
from yieldmill.llm.repeats import find_repeats, remove_repeats
from yieldmill.llm.suffix_array import permuted_prefix_lengths, build_suffix_array

BYTE_CHUNKS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(
    bytes
) | st.binary(max_size=200)
REPETITIVE_BYTES = st.lists(
    st.builds(bytes.__mul__, BYTE_CHUNKS, st.integers(1, 20)), max_size=6
).map(b"".join)


def reference_removal(texts, window):
    """Return the removed spans and remaining bytes of each text, in input order."""
    seen, results = set(), []
    for text in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if text[i : i + window] in seen:
                removal_mask[i : i + window] = b"x" * window
            seen.add(text[i : i + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def run_removal(docs_df, **options):
    rows = find_repeats(docs_df, **options).orderBy("doc_id").collect()
    return [(row.removed_spans, bytes(row.kept_bytes)) for row in rows]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES)
def test_suffix_array_and_lcp_match_naive_sort(text):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        permuted_prefix_lengths(text, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_suffix_array_handles_lms_names_exceeding_16_bits():
    text = random.Random(0).randbytes(300_000) + b"ab" * 5
    prefixes = [
        text[i : i + 20] for i in build_suffix_array(np.frombuffer(text, np.uint8))
    ]
    assert prefixes == sorted(text[i : i + 20] for i in range(len(text)))


def test_runs_cover_each_window_once_and_equal_windows_share_anchor():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 70_000, 0, 500)]
    texts.append(b"a" * 900)
    runs = find_anchor_runs(texts, 12, 4)
    anchors = {}
    covered = []
    for text_idx, start, window_count, anchor in zip(
        runs.text, runs.start, runs.windows, runs.anchor
    ):
        for i in range(start, start + window_count):
            assert anchors.setdefault(texts[text_idx][i : i + 12], anchor) == anchor
            covered.append((text_idx, i))
    assert covered == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - 11)
    ]


@pytest.mark.parametrize("shard_bytes", [150, 1 << 20])
def test_overlapping_repeats_match_brute_force_for_any_shard_size(
    corpus, many_partitions, shard_bytes
):
    rng = random.Random(2)
    phrases = ["".join(rng.choices("abé ", k=rng.randint(3, 40))) for _ in range(12)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 8))) for _ in range(60)]
    texts += ["a" * 700, "xy" * 50, None, texts[3], "q" * 16, "r" * 17, "q" * 15]
    assert run_removal(
        corpus(texts), min_bytes=16, shard_bytes=shard_bytes
    ) == reference_removal(texts, 16)


def test_repeats_require_min_length_within_one_document(corpus):
    passage = random.Random(3).randbytes(600_000).hex()
    texts = [
        passage[:60],
        passage[60:120],
        passage,
        passage[:99],
        passage[-100:],
        "z" * 2_000_000,
    ]
    spans = [spans for spans, _ in run_removal(corpus([*texts, "!" + passage]))]
    assert spans == [[], [], [], [], [(0, 100)], [(1, 2_000_000)], [(1, 1_200_001)]]


def test_repeated_passages_match_brute_force_on_sample(spark, sample_dir, sample_rows):
    docs = sorted(sample_rows("documents"), key=lambda doc: doc["doc_id"])
    sizes = [len(doc["text"].encode()) for doc in docs]
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, size, (spans, kept_bytes) in zip(
            docs, sizes, reference_removal([d["text"] for d in docs], 100)
        )
    ]
    assert sorted(repeated_passages(spark, sample_dir).collect()) == expected


def test_remove_repeats_respects_utf8_boundaries_and_handles_edge_cases(corpus):
    original, duplicate = (1, "abcdé"), (2, "abcdé")
    rows = [
        original,
        original,
        duplicate,
        (3, "xabcdèy"),
        (4, None),
        (5, ""),
        (None, "abcd!"),
    ]
    docs_df = corpus(rows).withColumns({"_cut": F.lit(1), "suspects": F.lit(2)})
    expected = [original, original, (3, "xy"), (4, None), (5, ""), (None, "!")]
    actual = remove_repeats(docs_df, min_bytes=4).collect()
    assert sorted(map(tuple, actual), key=str) == [(*row, 1, 2) for row in expected]


def test_empty_input_has_no_repeats(corpus):
    assert run_removal(corpus([])) == []
