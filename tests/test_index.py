"""Tests for the vector index, comparing approximate nearest-neighbour search with exact results."""

import math
import re

import numpy as np
import pytest

from rolemill.functions.matrices import to_matrix, normalize_rows
from rolemill.operators import cells, neighbours, search
from rolemill.plans.index import (
    INDEX_VECTORS,
    WrongModelError,
    build_index,
    current_index,
)
from rolemill.plans.search import run_search, indexed_retrieval, searchable_chunks
from rolemill.queries import search as queries
from rolemill.queries import search_sql
from rolemill.rules import WEB
from rolemill.schemas import (
    JOB_EMBEDDINGS,
    PROFILES,
    SAVED_JOBS,
    SEARCH_REQUESTS,
    SERVED_JOBS,
)
from rolemill.sources.changes import append, merge, replace
from rolemill.sources.inputs import open_tables, create_working_copy
from tests.failures import stopping_at_commit
from tests.plans import count, plan_of
from tests.rows import (
    at_hour,
    bookmark,
    chunk,
    make_vector,
    make_df,
    job,
    profile,
    request,
    values,
)
from tests.sql import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def tables(spark, large_sample_dir):
    return open_tables(spark, large_sample_dir)


@pytest.fixture(scope="module")
def index(tables):
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, SERVED_JOBS)
    build_index(warehouse, "enc-v2")
    return current_index(warehouse, "enc-v2")


@pytest.fixture(scope="module")
def requests(tables):
    return search.accepted(search.prepare_requests(tables.read(SEARCH_REQUESTS)), WEB)


def compute_recall(result_df, exact_results, columns: str) -> float:
    expected_keys = {
        tuple(row.values()) for row in exact_results.select(columns.split()).to_pylist()
    }
    return len(expected_keys.intersection(values(result_df, columns))) / len(
        expected_keys
    )


def test_cell_centroids_have_approximately_converged(index):
    arrow_table = index.vectors.toArrow()
    normalized = normalize_rows(to_matrix(arrow_table["embedding"]), np.float64)
    cell_ids = arrow_table["cell"].to_numpy()
    assert 0.25 <= len(set(cell_ids)) / math.sqrt(len(cell_ids)) <= 4
    centroids = np.array(
        [normalized[cell_ids == n].mean(axis=0) for n in range(len(index.cells))]
    )
    similarity = normalized @ normalize_rows(centroids, np.float64).T
    assigned_similarity = similarity[np.arange(len(cell_ids)), cell_ids]
    assert arrow_table["centre_similarity"].to_numpy() == pytest.approx(
        assigned_similarity, abs=1e-12
    )
    assert np.mean(similarity.argmax(axis=1) == cell_ids) >= 0.9
    assert len(np.unique(np.column_stack([normalized, cell_ids]), axis=0)) == len(
        np.unique(normalized, axis=0)
    )


def test_recall_increases_with_probes_and_probing_all_cells_is_exact(
    index, requests, large_sample_dir
):
    exact_results = run_sql(search_sql.VECTOR_SEARCH, large_sample_dir)
    key_columns = "request_id job_id chunk_index"
    assert (
        compute_recall(
            indexed_retrieval(index, 1)(requests), exact_results, key_columns
        )
        < 0.9
    )
    assert (
        compute_recall(indexed_retrieval(index)(requests), exact_results, key_columns)
        >= 0.9
    )
    assert index.usual_probes < len(index.cells) / 3
    assert_same_rows(
        indexed_retrieval(index, len(index.cells))(requests).toArrow(), exact_results
    )


def test_indexed_search_meets_recall_threshold(tables, index, large_sample_dir):
    results = run_search(tables, tables.read(SEARCH_REQUESTS), indexed_retrieval(index))
    exact_results = run_sql(search_sql.SEARCH_JOBS, large_sample_dir)
    assert compute_recall(results.matches, exact_results, "request_id job_id") >= 0.85


def test_training_raises_when_cells_do_not_converge(index):
    with pytest.raises(cells.CellConvergenceError):
        cells.train_cells(
            index.vectors, cells.TrainingConfig(settled_share=0, max_steps=1)
        )


def test_index_syncs_appended_vectors_and_replaced_jobs_without_retraining(
    tables, requests
):
    def filter_by_hash_bucket(table, bucket: int, in_bucket: bool):
        return tables.read(table).filter(
            f"(pmod(hash(job_id), 3) = {bucket}) = {in_bucket}"
        )

    warehouse = create_working_copy(tables)
    warehouse.commit(
        replace(JOB_EMBEDDINGS, filter_by_hash_bucket(JOB_EMBEDDINGS, 0, False)),
        replace(SERVED_JOBS, filter_by_hash_bucket(SERVED_JOBS, 1, False)),
    )
    initial_index = build_index(warehouse, "enc-v2")
    for change in (
        append(JOB_EMBEDDINGS, filter_by_hash_bucket(JOB_EMBEDDINGS, 0, True)),
        replace(SERVED_JOBS, filter_by_hash_bucket(SERVED_JOBS, 2, False)),
    ):
        warehouse.commit(change)
        updated_index = current_index(warehouse, "enc-v2")
        vectors_df = searchable_chunks(warehouse, "enc-v2")
        assert updated_index.cells.centres == pytest.approx(initial_index.cells.centres)
        chunk_key = "job_id chunk_index"
        assert values(warehouse.read(INDEX_VECTORS), chunk_key) == values(
            vectors_df, chunk_key
        )
        exact_results = search.exact_pools(requests, vectors_df).toArrow()
        result_df = indexed_retrieval(updated_index)(requests)
        assert (
            compute_recall(result_df, exact_results, f"request_id {chunk_key}") >= 0.9
        )

    version = warehouse.version
    current_index(warehouse, "enc-v2")
    assert warehouse.version == version
    with pytest.raises(WrongModelError):
        current_index(warehouse, "enc-v1")


def test_empty_index_accepts_new_vectors_and_updates_atomically(spark, stocked):
    warehouse = stocked({JOB_EMBEDDINGS: [], SERVED_JOBS: [job("a")]})
    requests_df = search.prepare_requests(make_df(spark, SEARCH_REQUESTS, [request()]))

    def collect_similarities() -> list:
        return values(
            indexed_retrieval(current_index(warehouse, "enc-v2"))(requests_df),
            "similarity",
        )

    build_index(warehouse, "enc-v2")
    assert collect_similarities() == []
    warehouse.commit(
        append(JOB_EMBEDDINGS, make_df(spark, JOB_EMBEDDINGS, [chunk(1, "a")]))
    )
    assert collect_similarities() == [1]
    updated_chunk = chunk(1, "a", make_vector(0, 1), created_at=at_hour(1))
    warehouse.commit(
        merge(JOB_EMBEDDINGS, make_df(spark, JOB_EMBEDDINGS, [updated_chunk]))
    )
    with stopping_at_commit(1):
        collect_similarities()
    assert values(warehouse.read(INDEX_VECTORS), "centre_similarity") == [1]
    assert collect_similarities() == [0]


def test_search_of_over_1000_cells_uses_partition_pruning(tables, requests):
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, SERVED_JOBS)
    training_config = cells.TrainingConfig(cells_per_root=40)
    vector_index = build_index(
        warehouse, "enc-v2", training=training_config, rows_per_folder=100
    )
    cell_ids = list(range(1100))
    assert len(vector_index.cells) > 1.5 * len(cell_ids)
    assert set(values(vector_index.in_cells(cell_ids), "cell")) == set(cell_ids)
    scanned_files_df = (
        vector_index.in_cells(cell_ids)
        .selectExpr("input_file_name() AS file")
        .distinct()
    )
    assert scanned_files_df.count() < 0.7 * len(vector_index.vectors.inputFiles())

    plan = plan_of(indexed_retrieval(vector_index, probes=40)(requests))
    assert re.search(r"PartitionFilters: \[cell_range", plan)
    assert re.search(r"cell#\d+ INSET ([\d, ]+)", plan)[1].count(",") > 1024


def check_ranking_and_get_recall(
    result_df, columns: str, similarity: dict, job_ids: list, top_k: int
) -> float:
    """Validate the reported ranks and similarities, and return recall@k.

    `similarity` maps each query to its scores for all jobs (NaN if excluded). Ties at the cutoff count as hits.
    """
    rankings = {query: [] for query in similarity}
    job_positions = {job_id: n for n, job_id in enumerate(job_ids)}
    for query, rank, job_id, score in values(result_df, columns):
        assert score == pytest.approx(
            similarity[query][job_positions[job_id]], abs=1e-12
        )
        rankings[query].append((-score, job_id))
        assert rank == len(set(rankings[query])) <= top_k
    hits = expected_count = 0
    for query, ranking in rankings.items():
        assert ranking == sorted(ranking)
        top_scores = np.sort(similarity[query][~np.isnan(similarity[query])])[-top_k:]
        hits += sum(-distance >= top_scores[0] - 1e-12 for distance, _ in ranking)
        expected_count += len(top_scores)
    return hits / expected_count


def unit_vectors(job_vectors_df) -> tuple[list, np.ndarray]:
    arrow_table = job_vectors_df.toArrow()
    return arrow_table["job_id"].to_pylist(), normalize_rows(
        to_matrix(arrow_table["embedding"]), np.float64
    )


def recall_of_similar_jobs(result_df, job_vectors_df) -> float:
    job_ids, normalized = unit_vectors(job_vectors_df)
    similarity = normalized @ normalized.T
    np.fill_diagonal(similarity, np.nan)
    columns = "job_id match_rank similar_job_id similarity"
    return check_ranking_and_get_recall(
        result_df, columns, dict(zip(job_ids, similarity)), job_ids, 5
    )


def recall_of_recommendations(
    result_df, job_vectors_df, bookmarks_df, profiles_df
) -> float:
    job_ids, normalized = unit_vectors(job_vectors_df)
    job_positions = {job_id: n for n, job_id in enumerate(job_ids)}
    saved_by_profile = {}
    for profile_id, job_id in values(
        bookmarks_df.join(profiles_df, "profile_id"), "profile_id job_id"
    ):
        if job_id in job_positions:
            saved_by_profile.setdefault(profile_id, []).append(job_positions[job_id])
    similarity = {}
    for profile_id, saved_positions in saved_by_profile.items():
        if (profile_vector := normalized[saved_positions].sum(axis=0)).any():
            similarity[profile_id] = (
                normalized @ profile_vector / np.linalg.norm(profile_vector)
            )
            similarity[profile_id][saved_positions] = np.nan
    return check_ranking_and_get_recall(
        result_df, "profile_id match_rank job_id similarity", similarity, job_ids, 8
    )


def test_similar_and_recommended_jobs_meet_recall_thresholds(
    spark, tables, large_sample_dir
):
    vectors_df = neighbours.job_vectors(searchable_chunks(tables, "enc-v2"))
    assert (
        recall_of_similar_jobs(
            queries.similar_jobs(spark, large_sample_dir), vectors_df
        )
        >= 0.85
    )
    result_df = queries.recommend_jobs(spark, large_sample_dir)
    source_tables = (SAVED_JOBS, PROFILES)
    assert (
        recall_of_recommendations(
            result_df, vectors_df, *map(tables.read, source_tables)
        )
        >= 0.8
    )


@pytest.fixture(scope="module")
def shapeless(cluster_like):
    """Return unclustered random job vectors. A third are duplicates, and job 2 is the negation of job 1."""
    random_vectors = np.random.default_rng(0).normal(size=(600, 384))
    random_vectors[::3], random_vectors[2] = random_vectors[0], -random_vectors[1]
    chunks = [
        chunk(n, f"job {n}", vector.tolist()) for n, vector in enumerate(random_vectors)
    ]
    return neighbours.job_vectors(make_df(cluster_like, JOB_EMBEDDINGS, chunks))


def test_recall_meets_threshold_on_unclustered_vectors_with_many_duplicates(shapeless):
    assert recall_of_similar_jobs(neighbours.similar_jobs(shapeless), shapeless) >= 0.85


def test_full_recall_is_exact_when_profile_bookmarks_most_duplicates(
    cluster_like, shapeless
):
    saved_by_profile = {
        1: range(0, 550, 3),
        2: [1, 2],
        3: [4, 5, 700],
        4: [700],
        99: [7],
    }
    bookmark_rows = [
        bookmark(0, profile_id, f"job {n}")
        for profile_id, jobs in saved_by_profile.items()
        for n in jobs
    ]
    bookmarks_df = make_df(cluster_like, SAVED_JOBS, bookmark_rows)
    profiles_df = make_df(cluster_like, PROFILES, map(profile, range(1, 6)))
    result_df = neighbours.recommend_from_bookmarks(
        shapeless, bookmarks_df, profiles_df, recall=1
    )
    assert (
        recall_of_recommendations(result_df, shapeless, bookmarks_df, profiles_df) == 1
    )


def test_candidate_count_does_not_grow_with_bookmark_count(shapeless):
    distinct_df = shapeless.filter("int(substring(job_id, 5)) % 3 != 0")
    queries_df = distinct_df.filter("job_id = 'job 1'").selectExpr(
        "1L AS query", "embedding"
    )
    excluded_df = distinct_df.filter("job_id < 'job 5'").selectExpr(
        "1L AS query", "job_id"
    )
    candidate_ids = values(
        neighbours._nearest_jobs(queries_df, distinct_df, 8, 1, excluded_df), "job_id"
    )
    assert len(candidate_ids) == 8 and min(candidate_ids) >= "job 5"


def test_nearest_jobs_uses_one_python_worker_per_task(shapeless):
    distinct_df = shapeless.filter("int(substring(job_id, 5)) % 3 != 0")
    queries_df = distinct_df.selectExpr("job_id AS query", "embedding")
    plan = plan_of(neighbours._nearest_jobs(queries_df, distinct_df, 6, 1))
    assert count(r"\w*Arrow\w*", plan) == 1
