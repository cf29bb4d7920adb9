"""Compare named queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rolemill.plans.curate import EmptyInputError
from rolemill.queries import (
    candidates_sql,
    curation_sql,
    embedding_sql,
    market_sql,
    tracker_sql,
)
from rolemill.queries.catalog import named_queries
from tests.odd_tables import make_edge_case_tables
from tests.rows import write_tables
from tests.sql import assert_same_rows, run_sql

# ingest_feed_files reads a landing directory instead of tables, so the feed tests cover it.
QUERIES = {
    name: query
    for name, query in named_queries().items()
    if name != "ingest_feed_files"
}

# Reference SQL that omits implementation-defined output, such as generated IDs and vectors.
PARTIAL_STATEMENTS = {
    "append_notes": tracker_sql.NOTES_WITHOUT_IDS,
    # Sketch counts are exact at the low cardinalities used here.
    "approx_active_postings": market_sql.EXACT_ACTIVE_POSTINGS,
    "audit_log": tracker_sql.AUDIT_LOG_WITHOUT_JSON,
    "curate_postings": curation_sql.CURATION_COUNTS,
    "embed_chunks": embedding_sql.NEXT_MODEL_CHUNKS,
    "embed_pending": embedding_sql.PENDING_CHUNKS,
    "move_applications": tracker_sql.APPLICATIONS_WITHOUT_IDS,
    "save_jobs": tracker_sql.BOOKMARKS_WITHOUT_IDS,
    "stream_embeddings": embedding_sql.PENDING_CHUNKS,
    "upsert_embeddings": embedding_sql.UPSERTED_CHUNKS_WITHOUT_IDS,
    "upsert_profiles": candidates_sql.SAVED_PROFILES_WITHOUT_IDS,
}

# These queries have no reference SQL. Other modules cover them with brute-force, round-trip
# or held-out accuracy tests.
TESTED_ELSEWHERE = {
    "ann_search",
    "approx_salary_quantiles",
    "build_vector_index",
    "embed_queries",
    "estimate_missing_salary",
    "export_jobs_json",
    "fit_match_weights",
    "recommend_from_activity",
    "recommend_jobs",
    "search_jobs_from_text",
    "search_jobs_indexed",
    "similar_jobs",
}

REQUIRE_NONEMPTY_INPUT = {
    "bronze_postings",
    "curate_feeds",
    "curate_postings",
    "refresh_serving",
}


def get_reference_sql(name: str) -> str:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return PARTIAL_STATEMENTS.get(name) or getattr(sql_module, name.upper())


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_tables = make_edge_case_tables()
    return {
        "sample": sample_dir,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(edge_case_tables, ())
        ),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, cluster_like, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](
            cluster_like if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, tables, folders, results):
    future = results[name, tables]
    if tables == "empty" and name in REQUIRE_NONEMPTY_INPUT:
        assert isinstance(future.exception(), EmptyInputError)
    elif name in TESTED_ELSEWHERE:
        assert future.result().num_rows > 0 or tables == "empty"
    else:
        assert_same_rows(
            future.result(), run_sql(get_reference_sql(name), folders[tables])
        )
