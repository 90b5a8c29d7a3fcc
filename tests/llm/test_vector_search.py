"""Test pruned top-k inner product search against a brute-force search."""

import math
from operator import mul
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playmart.llm import queries, vector_search
from playmart.llm.sql import TOP_NEIGHBOURS
from playmart.llm.vector_search import Vectors, search, find_top_k_inner_products
from tests.llm.corpora import read_table_rows


def brute_force_knn(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in sorted(query_vectors.items()):
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return result


def expected_neighbours(rows) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    return brute_force_knn(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0},
        vectors,
        5,
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def embeddings(spark, vectors: dict, element_type=pa.int64()):
    table = pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(element_type)),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(0) for name in ("id", "norm", "vector")}
    )


def test_top_neighbours_match_brute_force_and_reference_sql(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    actual = collect_sorted_rows(queries.top_neighbours(spark, sample_dir))
    assert actual == expected_neighbours(rows)
    sql_result = duckdb.read_parquet(f"{sample_dir}/embeddings.parquet").query(
        "embeddings", TOP_NEIGHBOURS
    )
    assert actual == sorted(sql_result.fetchall())


@pytest.mark.parametrize("n_rows", [0, 1, 3, 99])
def test_handles_edge_case_vectors(spark, tmp_path, n_rows):
    rows = [
        (0, [1.0, -0.5]),
        (50, [0.0, 0.0]),
        (-50, [-1.0]),
        (1, None),
        (100, [None, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 1.0]),
        (4, []),
        (5, [0.0, 2.0**45, 7.0]),
        (0, [1.0, -0.5]),
    ]
    rows = (rows + [(vec_id, [1.0, -0.5]) for vec_id in range(140, 160)])[:n_rows]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(
        pa.table(list(zip(*rows)) or [[], []], schema=schema),
        tmp_path / "embeddings.parquet",
    )
    assert collect_sorted_rows(
        queries.top_neighbours(spark, str(tmp_path))
    ) == expected_neighbours(rows)


def test_handles_multiple_tiers_blocks_and_tied_scores(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (rng.integers(-3, 4, (2500, 4)) * rng.integers(1, 9, (2500, 1))).tolist()
        )
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 8 == 0
    }
    result_df = find_top_k_inner_products(
        embeddings(spark, query_vectors),
        embeddings(spark, vectors),
        3,
        block_rows=150,
        bucket_rows=32,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(query_vectors, vectors, 3)


def test_handles_floating_point_vectors_and_negative_scores(spark):
    vectors = {n: [n / 4, 1.5] for n in range(1, 40)}
    query_vectors = {100: [-1.0, -0.25]}
    result_df = find_top_k_inner_products(
        embeddings(spark, query_vectors, pa.float64()),
        embeddings(spark, vectors, pa.float32()),
        4,
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(query_vectors, vectors, 4)


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = embeddings(spark, {0: [2**40], 1: [2**40], 2: [-(2**40)]})
    assert collect_sorted_rows(
        find_top_k_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    ) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_equal_norm_clusters_use_coordinate_pruning():
    rng = np.random.default_rng(1)
    directions = 50 * np.eye(24)[rng.integers(24, size=3000)] + rng.normal(
        size=(3000, 24)
    )
    values = (
        10**5 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    items = Vectors(np.arange(3000), np.linalg.norm(values, axis=1), values)
    with patch.object(
        vector_search, "_by_length", wraps=vector_search._by_length
    ) as by_length_spy:
        query_indices, ids, scores = search(
            items.only(slice(60)), np.full(60, -np.inf), items, 5, bucket_rows=400
        )
    vectors = dict(enumerate(values.tolist()))
    expected = brute_force_knn(
        {vec_id: vectors[vec_id] for vec_id in range(60)}, vectors, 5
    )
    assert sorted(zip(query_indices, ids, scores)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    first_bucket_count, second_bucket_count, *_ = (
        len(call.args[1]) for call in by_length_spy.call_args_list
    )
    assert first_bucket_count == 60 and second_bucket_count < 10
