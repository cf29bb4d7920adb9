"""Tests for top-k search against brute-force scoring of every candidate."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from rolemill.llm.impact_search import ImpactIndex, quantize, top_inner_products
from rolemill.session import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.rows import values

COLUMNS = "query_id rank vec_id score"
RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "dense": RNG.normal(0, 128, (900, 32)),
    "ties": RNG.integers(-1, 2, (900, 4)),
    "flood": RNG.normal(0, 128, (900, 16))[np.arange(900) * (np.arange(900) % 3 > 0)],
    "outliers": RNG.standard_cauchy((900, 8)).clip(-1e6, 1e6) * 100,
    "near ties of huge scores": 10**9 + RNG.integers(0, 3, (900, 5)),
    "zeros": np.zeros((30, 3)),
}


def vectors(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_results_are_exact_across_tiles_and_blocks(spark, shape):
    matrix = VECTOR_DISTRIBUTIONS[shape].astype(np.int64)
    input_df = vectors(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        input_df.filter("vec_id % 20 = 0"), input_df, 10, 200, 16
    )
    expected = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda n: (-scores[n], n)
        )[:10]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert values(result_df, COLUMNS) == expected


def test_search_terminates_early_with_few_candidates():
    matrix = RNG.normal(0, 128, (5000, 64)).astype(np.int64)
    index = ImpactIndex(matrix)
    # Invalidate the lowest impact level so the test fails if the search reads it.
    index._levels[-1] = None
    candidate_mask = index.possible_members(matrix[:50], np.zeros((5000, 50), bool), 10)
    assert candidate_mask.sum(axis=0).max() <= 260
    assert np.take_along_axis(
        candidate_mask, np.argsort(-matrix @ matrix[:50].T, 0)[:10], 0
    ).all()


def test_edge_case_rows_return_documented_results(spark):
    rows = [
        (0, [2, 1]),
        (0, [2, 1]),
        *[(1, [3])] * 2,
        (2, []),
        (3, None),
        (4, [1, None]),
    ]
    input_df = vectors(spark, [*rows, (None, [9, 9]), (5, [-1, 0, 7])])
    result_df = top_inner_products(input_df.filter("vec_id IN (0, 3, 4)"), input_df)
    assert values(result_df, COLUMNS) == [
        (0, 1, 1, 6),
        (0, 2, 1, 6),
        (0, 3, 2, 0),
        (0, 4, 5, -2),
    ]
    assert top_inner_products(input_df.limit(0), input_df).isEmpty()
    assert top_inner_products(input_df, input_df.limit(0)).isEmpty()


def test_raises_on_int64_score_overflow(spark):
    input_df = vectors(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_inner_products(input_df, input_df).collect()


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001, 0.0009], [], None, [1, None], [math.nan], [1, -math.inf]]
    input_df = create_local_df(spark, enumerate(rows), "n int, embedding array<float>")
    actual = values(
        input_df.withColumn("vector", quantize("embedding", 1024)), "n vector"
    )
    assert [vector for _, vector in actual] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
