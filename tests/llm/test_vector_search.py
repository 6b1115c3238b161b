"""Vector search, checked against brute-force pairwise scoring."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldmill.llm.queries import nearest_embeddings
from yieldmill.llm.vector_search import (
    build_vector_approximations,
    distance_bounds,
    quantize,
    top_k_inner_products,
)
from yieldmill.statements import statement

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        scores = {n: min(score, 2**63 - 1) for n, score in scores.items()}
        top_k_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    return results


def test_distance_bounds_hold_and_prune_most_vectors():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.normal(0, 300, (count, 32)).astype(np.int32) for count in (4000, 20)
    )
    lower, upper = distance_bounds(queries, *build_vector_approximations(vectors))
    distances = -queries.astype(np.int64) @ vectors.T
    assert (lower <= distances).all() and (distances <= upper).all()
    assert np.mean(lower <= np.sort(distances)[:, 9:10]) < 0.05


@pytest.mark.parametrize("spread", [2, 10**8])
def test_ties_duplicates_and_large_scores_match_brute_force(
    spark, many_partitions, spread
):
    random_vectors = (
        np.random.default_rng(1).integers(-spread, spread, (400, 6)).tolist()
    )
    vectors = dict(enumerate(random_vectors + [random_vectors[0]] * 200 + [[0] * 6]))
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    result_df = top_k_inner_products(df, df.filter("vec_id % 20 = 0"), block_vectors=40)
    assert sorted(result_df.collect()) == brute_force_search(
        vectors, range(0, 601, 20), 10
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    valid_vectors = {
        1: [1, 2, 3],
        2: [5],
        3: [],
        4: [-1, -1, -1, 9],
        7: [2**40],
        8: [2**41],
    }
    ignored_rows = [(1, [1, 2, 3]), (2, [4]), (None, [9]), (5, None), (6, [1, None])]
    df = spark.createDataFrame(
        [*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA
    ).withColumn("rank", F.lit("x"))
    assert sorted(top_k_inner_products(df, df).collect()) == brute_force_search(
        valid_vectors, valid_vectors, 10
    )
    assert top_k_inner_products(df.limit(0), df).collect() == []
    single_id_df = df.filter("vec_id = 1")
    assert top_k_inner_products(single_id_df, single_id_df).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(list(enumerate(rows)), "n long, v array<float>")
    actual = [
        vector for _, vector in sorted(df.select("n", quantize("v", 1024)).collect())
    ]
    assert actual == [[512, -1], [], None, None, None, None]


def test_nearest_embeddings_match_reference_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.execute(statement("nearest_embeddings")).fetchall()
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == sorted(expected)
