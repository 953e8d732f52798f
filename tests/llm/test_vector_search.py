"""Test vector approximation file (VA-file) search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from spate.llm import queries, sql
from spate.llm.tables import literal_table
from spate.llm.vector_search import (
    NEGATIVE_INNER_PRODUCT,
    SQUARED_EUCLIDEAN,
    build_index,
    search,
)
from tests.llm import corpus
from tests.support.compare import assert_matches_sql, assert_rows


def brute_force_top_k(rows: list[tuple]) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }

    def find_nearest(query_id: int) -> list[tuple]:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        return sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )[:5]

    query_ids = [query_id for query_id in vectors if query_id % 50 == 0]
    return [
        (query_id, rank, vec_id, -distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(find_nearest(query_id), 1)
    ]


def test_top_k_with_duplicates_ties_and_invalid_vectors(spark, small_dir, tmp_path):
    rows = corpus.read_input_rows(small_dir, "embeddings")
    rows += [(vec_id, rows[7][1]) for vec_id in range(1000, 1260)] + [
        rows[0],
        (None, rows[0][1]),
    ]
    edge_cases = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [-math.inf],
        [0.0] * 64,
        [],
        [0.5, -0.25],
        [64.0] * 70,
    ]
    rows += [(2000 + 50 * i, vector) for i, vector in enumerate(edge_cases)]
    data_dir = corpus.folder(spark, tmp_path, embeddings=rows)
    assert_rows(queries.nearest_embeddings(spark, data_dir), brute_force_top_k(rows))


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, medium_dir),
        sql.NEAREST_EMBEDDINGS,
        medium_dir,
    )


@pytest.mark.parametrize(
    "rows",
    [[(0, [1.0]), (-50, [-1.0]), (3, [0.5])], [(1, [1.0])]],
    ids=["few", "no queries"],
)
def test_tables_with_fewer_than_k_vectors(spark, tmp_path, rows):
    data_dir = corpus.folder(spark, tmp_path, embeddings=rows)
    assert_rows(queries.nearest_embeddings(spark, data_dir), brute_force_top_k(rows))


@pytest.mark.parametrize(
    ("metric", "bits"), [(NEGATIVE_INNER_PRODUCT, 1), (SQUARED_EUCLIDEAN, 3)]
)
def test_sharded_search_is_exact_with_coarse_quantization(spark, metric, bits):
    vectors, query_vectors = np.split(
        np.random.default_rng(1).normal(size=(412, 6)), [400]
    )
    distances = (
        -query_vectors @ vectors.T
        if metric is NEGATIVE_INNER_PRODUCT
        else ((query_vectors[:, None] - vectors) ** 2).sum(2)
    )
    vectors_df = literal_table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<double>"
    )
    queries_df = literal_table(
        spark,
        list(enumerate(query_vectors.tolist())),
        "query_id long, vector array<double>",
    )
    index = build_index(vectors_df, bits, block_rows=70, blocks_per_shard=2)
    expected = [
        (query_id, rank, vec_id, float(row[vec_id]))
        for query_id, row in enumerate(distances)
        for rank, vec_id in enumerate(row.argsort()[:3].tolist(), 1)
    ]
    assert_rows(
        search(index, queries_df, 3, metric, exclude_own_id=False, queries_per_task=5),
        expected,
    )


def test_task_processes_multiple_query_batches(spark):
    n_queries = 300 * spark.sparkContext.defaultParallelism
    vectors, query_vectors = np.split(
        np.random.default_rng(2)
        .integers(-3, 4, size=(40 + n_queries, 3))
        .astype(float),
        [40],
    )
    vectors_df = literal_table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<double>"
    )
    queries_df = literal_table(
        spark,
        list(enumerate(query_vectors.tolist())),
        "query_id long, vector array<double>",
    )
    result_df = search(
        build_index(vectors_df, block_rows=15), queries_df, 1, exclude_own_id=False
    )
    assert_rows(
        result_df.select("query_id", "vec_id"),
        enumerate((query_vectors @ vectors.T).argmax(axis=1).tolist()),
    )
