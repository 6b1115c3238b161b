"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.llm.batches import map_texts, words
from yieldmill.llm.components import connected_components
from yieldmill.llm.frames import (
    document_key,
    unique_column_name,
    store,
    store_and_clean_up,
)
from yieldmill.llm.hamming_index import find_spanning_edges
from yieldmill.operators.skew import look_up

HASH_SEED = 42

_HASHES_PER_BATCH = 1 << 15


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, reinterpreted as a signed bigint.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    Shingles are consecutive words joined by a space, with ASCII letters lowercased. A text with
    fewer than ``shingle_words`` words is a single shingle. Text that is null or has no words
    hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(
        lambda texts: [_simhash(t, shingle_words) for t in texts], text_col, pa.int64()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts
    that are null or have no words share fingerprint zero and so form one group. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored.
    """
    return _with_group_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one unmodified row with the smallest id per ``find_near_duplicate_groups`` group."""
    key_col = unique_column_name(docs, "_key")
    grouped = _with_group_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    )
    duplicates = grouped.filter(F.col("key") != F.col("leader")).select(
        F.col("key").alias(key_col)
    )
    # Match the stored key type exactly so the join needs no cast and dropDuplicates reuses its shuffle.
    keyed = docs.withColumn(
        key_col, document_key(id_col, text_col).cast(duplicates.schema[0].dataType)
    )
    return (
        keyed.join(duplicates, key_col, "left_anti")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _with_group_representatives(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, plus its group's minimum key as ``leader``."""
    fingerprints = store(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so the index and the graph process each one only once.
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    components = store_and_clean_up(
        docs.sparkSession,
        lambda: connected_components(find_spanning_edges(nodes, max_distance)),
    )
    members = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    component_sizes = components.groupBy("component").count()
    labeled = look_up(
        members, representatives, "component", ["fingerprint"], component_sizes
    )
    representative_lookup = nodes.join(
        labeled.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    fingerprint_counts = nodes.select("fingerprint", "copies")
    return look_up(
        fingerprints, representative_lookup, "fingerprint", ["key"], fingerprint_counts
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    lowercased = text.lower()
    word_iters = tee(words(lowercased), shingle_words)
    shingles = map(
        b" ".join, zip(*(islice(it, skip, None) for skip, it in enumerate(word_iters)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    if not len(hashes) and (all_words := lowercased.split()):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(all_words), HASH_SEED)], "<u8"
        )

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
