"""Test distributed nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from rolemill.operators import nearest
from rolemill.operators.nearest import NearestSearch
from rolemill.session import create_local_df, session_setting
from tests.rows import values

QUERY_SCHEMA = "query int, embedding array<float>, wanted int, needs array<double>"
TARGET_SCHEMA = "owner int, part int, embedding array<float>, offers array<double>"


@pytest.fixture(scope="module")
def rows() -> tuple[list, list]:
    """Query and target rows. A third of the targets share a vector; a third are near-duplicates."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 384)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[0] + vectors[1::3] / 10_000
    targets = [(n // 4, n, v.tolist(), [n % 5]) for n, v in enumerate(vectors)]
    query_vectors = (vectors[:24] + rng.normal(size=(24, 384)) / 2).astype(np.float32)
    queries = [
        (n, v.tolist(), [1, 3, 7][n % 3], [n % 6]) for n, v in enumerate(query_vectors)
    ]
    return queries, [targets[n] for n in rng.permutation(len(targets))]


def cosine(left: list, right: list) -> float:
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force(
    queries, targets, once_per_owner: bool, with_conditions: bool
) -> list[tuple]:
    matches = []
    for query_id, query_vector, k, needs in queries:
        best_by_key = {}
        for distance, owner, part in sorted(
            (-cosine(query_vector, target_vector), owner, part)
            for owner, part, target_vector, offers in targets
            if offers >= needs or not with_conditions
        ):
            best_by_key.setdefault(owner if once_per_owner else part, (part, -distance))
        for rank, (part, similarity) in enumerate(list(best_by_key.values())[:k], 1):
            matches.append((query_id, rank, part, pytest.approx(similarity, abs=1e-13)))
    return matches


@pytest.mark.parametrize("max_broadcast", [100, 10], ids=["broadcast", "tiles"])
@pytest.mark.parametrize(
    "narrowed", [False, True], ids=["all targets", "eligible owners"]
)
def test_search_matches_brute_force(spark, rows, monkeypatch, max_broadcast, narrowed):
    monkeypatch.setattr(nearest, "MAX_TILE_ROWS", 20)
    queries_df = create_local_df(spark, rows[0], QUERY_SCHEMA)
    targets_df = create_local_df(spark, rows[1], TARGET_SCHEMA)
    search = NearestSearch("query", ["owner", "part"], narrowed, max_broadcast)
    candidates_df = search.candidates(
        queries_df if narrowed else queries_df.drop("needs"), targets_df.coalesce(2)
    )
    actual = values(search.best(candidates_df, 7, "rank"), "query rank part similarity")
    assert actual == brute_force(
        *rows, once_per_owner=narrowed, with_conditions=narrowed
    )


@pytest.mark.parametrize(
    "narrowed", [False, True], ids=["all targets", "eligible owners"]
)
def test_tiled_search_processes_queries_in_arrow_batches(
    spark, rows, monkeypatch, narrowed
):
    original_top_pairs = nearest.top_pairs

    def top_pairs_with_batch_limit(queries, *args):
        if queries.num_rows > 7:
            raise MemoryError("more than a batch of queries is held")
        return original_top_pairs(queries, *args)

    monkeypatch.setattr(nearest, "top_pairs", top_pairs_with_batch_limit)
    monkeypatch.setattr(nearest, "MAX_TILE_ROWS", 20)
    queries_df = create_local_df(spark, rows[0], QUERY_SCHEMA)
    targets_df = create_local_df(spark, rows[1], TARGET_SCHEMA)
    search = NearestSearch("query", ["owner", "part"], narrowed, max_broadcast=0)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        candidates_df = search.candidates(
            queries_df if narrowed else queries_df.drop("needs"), targets_df
        )
        actual = values(
            search.best(candidates_df, 7, "rank"), "query rank part similarity"
        )
    assert actual == brute_force(
        *rows, once_per_owner=narrowed, with_conditions=narrowed
    )


def test_tasks_emit_only_top_k_candidates_despite_ties(spark, rows):
    queries_df = create_local_df(spark, rows[0], QUERY_SCHEMA)
    targets_df = create_local_df(spark, rows[1], TARGET_SCHEMA)
    search = NearestSearch("query", ["owner", "part"])
    candidates_df = search.candidates(queries_df.drop("needs"), targets_df.coalesce(1))
    assert candidates_df.count() == sum(values(queries_df, "wanted"))
