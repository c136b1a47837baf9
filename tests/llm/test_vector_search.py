import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm.bit_slices import BitSlicedIndex
from riskloom.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from riskloom.llm.vector_search import build_index, quantise, search_top_k
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(embeddings: dict[int, list], k: int) -> list[tuple]:
    vectors = {
        n: [math.floor(256 * x) for x in values] for n, values in embeddings.items()
    }
    result = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in vectors.items()
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        result += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return result


@pytest.mark.parametrize("spread", [1, 2, 200, 1 << 62])
@pytest.mark.parametrize(("rows", "dimensions"), [(1, 1), (64, 3), (150, 17)])
def test_bit_sliced_scores_are_exact_at_any_bit_width(spread, rows, dimensions):
    rng = np.random.default_rng(rows)
    vectors, queries = (
        rng.integers(-spread, spread, (n, dimensions)) for n in (rows, 9)
    )
    eligible = rng.random((9, rows)) < 0.9
    scores = queries.astype(object) @ vectors.astype(object).T
    expected = [
        (query, row, scores[query, row])
        for query in range(9)
        for row in sorted(
            np.flatnonzero(eligible[query]), key=lambda r: -scores[query, r]
        )[:5]
    ]
    assert sorted(zip(*BitSlicedIndex.of(vectors).top(queries, eligible, 5))) == sorted(
        expected
    )


def test_search_matches_brute_force_across_segments_with_ties_and_edge_cases(spark):
    valid = dict(enumerate(np.random.default_rng(1).normal(size=(100, 6)).tolist()))
    valid |= {100 + n: [3.0] * 6 for n in range(50)}
    valid |= {
        -1: [0.0] * 6,
        200: [],
        201: [1.0, -2.5],
        202: [0.5] * 9,
        203: [1e9, -1e-9],
    }
    invalid = [(300, None), (301, [1.0, None]), (302, [math.nan]), (303, [-math.inf])]
    rows = [*valid.items(), *invalid, (None, [1.0]), (7, valid[7]), (201, [0.0, 0.0])]
    vectors = quantise(
        table(spark, rows, EMBEDDINGS_SCHEMA).withColumn("vector", lit("extra"))
    )
    actual = search_top_k(
        build_index(vectors, segment_rows=30), vectors, k=5, block_rows=60
    )
    assert_rows_equal(actual, brute_force_knn(valid, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_neighbours_when_fewer_than_k(spark, count):
    embeddings = {n: [n, 0.5] for n in range(count)}
    vectors = quantise(table(spark, embeddings.items(), EMBEDDINGS_SCHEMA))
    assert_rows_equal(
        search_top_k(build_index(vectors), vectors, k=5), brute_force_knn(embeddings, 5)
    )


def test_sample_report_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(nearest_vectors(spark, folder), NEAREST_VECTORS_SQL, folder)
