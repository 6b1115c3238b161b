"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors are stored in blocks. Each block holds its exact vectors and an approximation file: each
dimension is split into equal-frequency cells, and each component is encoded as a one-byte cell
index. Scanning the cells gives lower and upper bounds on every vector's distance, the negated inner
product. Exact vectors are then read in order of their lower bound, until the next bound exceeds
the kth smallest distance found. Most are never read.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldmill.llm.batches import rebatch
from yieldmill.llm.frames import store

CELLS = 64
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 256
MAX_SCORE = 2**63 - 1

_BLOCKS_PER_TILE = 4
_QUERY_BLOCKS_PER_TILE = 64
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector_col: str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or not finite."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_same_id: bool = True,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return the top ``k`` integer vectors per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id, and with fewer than ``k`` candidates all are returned. Shorter
    vectors are treated as zero-padded, and scores too large for a bigint are clamped to
    ``MAX_SCORE``. Rows with a null id, vector or component are dropped. Rows are deduplicated by
    id, keeping the lexicographically greatest vector. Other columns are ignored.

    Neither side is broadcast. Vector and query blocks are joined on a grid of tiles of bounded
    size. Each task reuses a query's kth distance as the pruning threshold for the next block, so
    it reads and emits progressively fewer vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks = _materialize_blocks(vectors, id_col, vector_col, block_vectors)
    query_blocks = _materialize_blocks(queries, id_col, vector_col, BLOCK_QUERIES)
    n_rows = max(1, ceil(blocks.count() / _BLOCKS_PER_TILE))
    n_cols = max(1, ceil(query_blocks.count() / _QUERY_BLOCKS_PER_TILE))

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash(F.col("ids")[0]), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    query_blocks = query_blocks.select(
        F.col("ids").alias("query_ids"),
        F.col("integer_type").alias("query_type"),
        F.col("exact").alias("queries"),
        explode_buckets(n_rows).alias("row"),
        hash_bucket(n_cols).alias("column"),
    )
    tiles = blocks.select(
        "*", hash_bucket(n_rows).alias("row"), explode_buckets(n_cols).alias("column")
    )
    pairs = tiles.join(query_blocks.hint("merge"), ["column", "row"])
    hits = pairs.mapInArrow(
        partial(_search_blocks, k=k, skip_same_id=skip_same_id), _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_vector_approximations(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each dimension's cell boundaries and the cell index of every component."""
    boundaries = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, CELLS + 1).astype(int)
    ]
    cells = [
        np.searchsorted(edges, values)
        for edges, values in zip(boundaries[1:-1].T, vectors.T)
    ]
    return boundaries, np.column_stack(cells).astype(np.uint8)


def distance_bounds(
    queries: np.ndarray, boundaries: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance from each query to each approximated vector."""
    low, high = (
        np.take_along_axis(boundaries, cells + i, axis=0).astype(float) for i in (0, 1)
    )
    weights = queries.astype(float)
    # The margin covers the rounding of floating-point sums, so the bounds hold for any integers.
    margin = np.abs(boundaries.astype(float)).max(axis=0) * 2.0**-36
    midpoint = -weights @ ((low + high) / 2).T
    radius = np.abs(weights) @ ((high - low) / 2 + margin).T
    return tuple(
        np.clip(midpoint + sign * radius, -MAX_SCORE, MAX_SCORE) for sign in (-1, 1)
    )


def _materialize_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_size: int
) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, block_size):
            vectors = _to_matrix(table["vector"].combine_chunks())
            arrays = dict(
                zip(
                    ("marks", "cells", "exact"),
                    (*build_vector_approximations(vectors), vectors),
                )
            )
            buffers = {name: [values.tobytes()] for name, values in arrays.items()}
            metadata = {
                "ids": [table["id"].to_numpy()],
                "integer_type": [vectors.dtype.str],
            }
            yield pa.record_batch(metadata | buffers)

    typed = df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
    valid = (
        typed.toDF("id", "vector")
        .dropna()
        .filter(F.forall("vector", lambda x: x.isNotNull()))
    )
    deduplicated = valid.groupBy("id").agg(F.max("vector").alias("vector"))
    schema = (
        "ids array<long>, integer_type string, marks binary, cells binary, exact binary"
    )
    return store(deduplicated.mapInArrow(encode_blocks, schema))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as zero-padded rows, using the narrowest integer dtype that holds them."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    min_value = np.minimum(values, ~values).min(initial=-1)
    matrix = np.zeros(mask.shape, np.min_scalar_type(min_value))
    matrix[mask] = values
    return matrix


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, skip_same_id: bool
) -> Iterator[pa.RecordBatch]:
    tile_column, top_k_distances = None, {}
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        # Reset state per tile column: each query belongs to one, and columns arrive in sequence.
        if pair["column"].as_py() != tile_column:
            tile_column = pair["column"].as_py()
            top_k_distances = {}
        ids, query_ids = (pair[name].values.to_numpy() for name in ("ids", "query_ids"))
        matrices = [
            _matrix_from_buffer(
                pair["queries"], pair["query_type"].as_py(), len(query_ids)
            ),
            _matrix_from_buffer(pair["marks"], pair["integer_type"].as_py(), CELLS + 1),
            _matrix_from_buffer(pair["cells"], "uint8", len(ids)),
            _matrix_from_buffer(pair["exact"], pair["integer_type"].as_py(), len(ids)),
        ]
        n_dims = min(matrix.shape[1] for matrix in matrices)
        queries, boundaries, cells, vectors = (
            matrix[:, :n_dims] for matrix in matrices
        )

        hits, bounds = [], distance_bounds(queries, boundaries, cells)
        for query_id, query, lower, upper in zip(query_ids, queries, *bounds):
            prior_distances = top_k_distances.get(query_id, np.zeros(0, np.int64))
            cutoff = prior_distances[-1] if len(prior_distances) == k else MAX_SCORE
            candidates = np.flatnonzero(
                (lower <= cutoff) & ((ids != query_id) | (not skip_same_id))
            )
            indices, distances = _find_nearest(
                query, ids, vectors, candidates, lower, upper, k
            )
            indices = indices[distances <= cutoff]
            distances = distances[distances <= cutoff]
            top_k_distances[query_id] = np.sort(np.append(prior_distances, distances))[
                :k
            ]
            hits.append((np.full(len(indices), query_id), ids[indices], -distances))
        columns = [np.concatenate(column) for column in zip(*hits)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _matrix_from_buffer(blob: pa.BinaryScalar, dtype: str, n_rows: int) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), dtype).reshape(n_rows, -1)


def _find_nearest(
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of the ``k`` nearest candidates, using bounds to prune reads."""
    if len(candidates) > k:
        kth_upper_bound = np.partition(upper[candidates], k - 1)[k - 1]
        candidates = candidates[lower[candidates] <= kth_upper_bound]
    pending = candidates[np.argsort(lower[candidates])]
    indices = pending[:0]
    distances = np.zeros(0, np.int64)
    batch_size = k
    while len(pending) and (len(indices) < k or lower[pending[0]] <= distances[-1]):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        indices = np.append(indices, batch)
        distances = np.append(distances, -_inner_products(vectors[batch], query))
        nearest = np.lexsort((ids[indices], distances))[:k]
        indices = indices[nearest]
        distances = distances[nearest]
    return indices, distances


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute clamped inner products, falling back to Python integers if int64 might overflow."""
    magnitude = np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    dtype = np.int64 if magnitude.max() < MAX_SCORE / 2 else object
    products = vectors.astype(dtype) @ query.astype(dtype)
    return np.clip(products, -MAX_SCORE, MAX_SCORE).astype(np.int64)
