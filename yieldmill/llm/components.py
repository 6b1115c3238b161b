"""Distributed connected components by graph contraction."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.llm.batches import rebatch
from yieldmill.llm.frames import store
from yieldmill.operators.skew import look_up

EDGE_BATCH_SIZE = 100_000

Pairs = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` has bigint columns ``left`` and ``right``. A component is labelled with one of its
    nodes. Each round gives every node a pseudo-random priority, and tasks process the edges in
    bounded batches. A node is labelled with the minimum-priority node that any batch connects it
    to, and nodes with the same label are contracted. Each round removes at least a constant
    fraction of the nodes, and no task ever needs a whole component or all edges of a node.
    """
    rounds = []
    edges = _store_distinct_edges(edges)
    while edge_count := edges.count():
        coalesced = edges.coalesce(ceil(edge_count / links_at_once))
        labels = store(_propose_labels(coalesced, links_at_once, seed=len(rounds)))
        rounds.append(labels)
        edges = _store_distinct_edges(
            _relabel_endpoint(_relabel_endpoint(edges, labels, "left"), labels, "right")
        )

    components = (rounds.pop().drop("degree") if rounds else edges).toDF(
        "node", "component"
    )
    for labels in reversed(rounds):
        lookup = components.withColumnRenamed("node", "name")
        joined = look_up(
            labels, lookup, "name", ["node"], labels.select("node", "degree"), "left"
        )
        component = F.coalesce("component", "name").alias("component")
        components = store(joined.select("node", component))
    return components


def label_local_components(pairs: Iterable[Pairs], n_nodes: int) -> np.ndarray:
    """Label each of ``n_nodes`` indices with the smallest index in its connected component."""
    roots = np.arange(n_nodes)
    for a, b in pairs:
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def _store_distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return store(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _propose_labels(edges: DataFrame, links_at_once: int, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, links_at_once):
            endpoints, priorities = np.concatenate(table.columns).reshape(2, -1)
            _, first_idx, inverse = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            labels = nodes[label_local_components([inverse.reshape(2, -1)], len(nodes))]
            yield pa.record_batch(
                {"node": nodes, "name": labels, "degree": np.bincount(inverse)}
            )

    return (
        edges.select("left", "right", hash_node("left"), hash_node("right"))
        .mapInArrow(label_batches, "node long, name long, degree long")
        .groupBy("node")
        .agg(
            F.min_by("name", hash_node("name")).alias("name"),
            F.sum("degree").alias("degree"),
        )
    )


def _relabel_endpoint(edges: DataFrame, labels: DataFrame, endpoint: str) -> DataFrame:
    lookup = labels.select(F.col("node").alias(endpoint), "name")
    labelled = look_up(
        edges, lookup, endpoint, ["left", "right"], labels.select("node", "degree")
    )
    return labelled.drop(endpoint).withColumnRenamed("name", endpoint)
