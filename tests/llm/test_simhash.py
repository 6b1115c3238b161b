"""SimHash groups, the Gray-order index and connected components, checked against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from yieldmill.llm.components import connected_components
from yieldmill.llm.hamming_index import find_spanning_edges
from yieldmill.llm.queries import near_duplicates
from yieldmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_pairs(fingerprints, max_distance):
    def hamming_distance(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()

    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]


def test_fingerprints_match_reference_on_edge_cases(corpus):
    long_text = " ".join(f"w{i % 70_001}" for i in range(400_000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "TWO words",
        "a b c",
        "a\vb\fc\rd",
        "ÉCOLE\u00a0x y z",
        long_text,
    ]
    actual = dict(corpus(texts).select("doc_id", fingerprint("text")).collect())
    assert [actual[n] % 2**64 for n in range(len(texts))] == [
        plain_simhash(t) for t in texts
    ]


@pytest.mark.parametrize(("distance", "page_nodes"), [(2, 16), (3, 4096), (0, 4096)])
def test_index_components_match_brute_force(
    spark, many_partitions, distance, page_nodes
):
    rng = random.Random(distance)
    values = {0, 1, 1 << 63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))}
    dense_cluster = [rng.getrandbits(64)] * 400
    for centre in dense_cluster + rng.choices(sorted(values), k=300):
        values.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, distance, page_nodes).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, brute_force_pairs(signed, distance)
    )


def test_connected_components_on_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 1500)]
        + [(-5, -5)]
    )
    edges_df = spark.createDataFrame(edges * 2, "left long, right long")
    actual = connected_components(edges_df, links_at_once=12).collect()
    assert sorted(node for node, _ in actual) == [*range(41), *range(100, 1500)]
    assert len({(node < 100, component) for node, component in actual}) == 2
    assert all((node < 100) == (component < 100) for node, component in actual)


def test_near_duplicates_match_brute_force_on_sample(spark, sample_dir, sample_rows):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"]) for doc in sample_rows("documents")
    }
    component_ids = reference_components(
        fingerprints, brute_force_pairs(fingerprints, 2)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(near_duplicates(spark, sample_dir).collect()) == expected


def test_near_duplicate_grouping_is_transitive(corpus):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 500)) for start in range(80)
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    component_ids = reference_components(
        fingerprints, brute_force_pairs(fingerprints, 2)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 2
        for doc_id, root_id in component_ids.items()
    )
    assert (
        dict(find_near_duplicate_groups(corpus(texts)).drop("fingerprint").collect())
        == component_ids
    )


def test_groups_and_deduplicates_rows_with_nulls_and_duplicate_ids(corpus):
    rows = [
        (5, None),
        (3, ""),
        (7, "a b c"),
        (7, "a b c"),
        (None, "A B C"),
        (7, "other"),
        (None, "lone"),
    ]
    docs_df = corpus(rows).withColumns({"fingerprint": F.lit("mine"), "_key": F.lit(1)})
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    expected_groups = [(5, 3), (3, 3), (7, 7), (7, 7), (None, 7), (7, 7), (None, None)]
    assert sorted(map(tuple, groups), key=str) == sorted(expected_groups, key=str)
    expected_rows = [
        (*row, "mine", 1)
        for row in [(3, ""), (7, "a b c"), (7, "other"), (None, "lone")]
    ]
    assert (
        sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=str)
        == expected_rows
    )


def test_empty_input_has_no_groups(corpus):
    assert find_near_duplicate_groups(corpus([])).collect() == []
