"""Vector search queries over the served jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.encoders import Encoder, HashingEncoder
from rolemill.functions.text import or_empty
from rolemill.operators import chunks, neighbours, search
from rolemill.plans import embed
from rolemill.plans.index import StoredIndex, build_index, current_index, indexed_model
from rolemill.plans.search import (
    REJECTED_REQUESTS,
    SearchResults,
    run_search,
    exact_retrieval,
    indexed_retrieval,
    searchable_chunks,
)
from rolemill.queries.common import CURRENT_MODEL, select_flattened
from rolemill.rules import AGENT, WEB, Channel
from rolemill.schemas import (
    JOB_EMBEDDINGS,
    PROFILES,
    SAVED_JOBS,
    SEARCH_REQUESTS,
    SERVED_JOBS,
)
from rolemill.sources.changes import replace
from rolemill.sources.inputs import open_tables, open_target, create_working_copy
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming.runner import replay, utc_now
from rolemill.streaming.vectors import STANDING_MATCHES, start_standing_searches_stream

_EXPLAINED_MATCH = (
    "request_id match_rank job_id chunk_index company title match_score similarity skill_overlap"
    " quality_score matched_skills missing_skills semantic_weight skills_weight quality_weight"
)
_SCORED_HIT = (
    "request_id job_id pool_rank match_score similarity skill_overlap quality_score"
)


def _accepted_web_requests(tables: Tables) -> DataFrame:
    return search.accepted(search.prepare_requests(tables.read(SEARCH_REQUESTS)), WEB)


def _run_exact_search(
    tables: Tables, model_name: str, channel: Channel
) -> SearchResults:
    retrieve = exact_retrieval(searchable_chunks(tables, model_name))
    return run_search(tables, tables.read(SEARCH_REQUESTS), retrieve, channel)


def _write_rejects_and_get_matches(
    results: SearchResults, warehouse: Warehouse
) -> DataFrame:
    """Write the rejected requests to the warehouse and return the matches."""
    warehouse.commit(replace(REJECTED_REQUESTS, results.rejected))
    return results.matches


def _get_or_build_index(
    tables: Tables, model_name: str, target: str | None
) -> tuple[Warehouse, StoredIndex]:
    """Return the target warehouse and its index, building the index only if none exists."""
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, SERVED_JOBS, target=target)
    get_index = current_index if indexed_model(warehouse) else build_index
    return warehouse, get_index(warehouse, model_name)


def prepare_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation error, or its result limit, pool size and profile."""
    prepared = search.prepare_requests(
        open_tables(spark, data_dir).read(SEARCH_REQUESTS)
    )
    return select_flattened(prepared, "request_id variant error k pool_size profile_id")


def vector_search(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return the exact nearest-neighbour chunks of served jobs for each web request."""
    tables = open_tables(spark, data_dir)
    pools = search.exact_pools(
        _accepted_web_requests(tables), searchable_chunks(tables, model_name)
    )
    return select_flattened(pools, "request_id pool_rank job_id chunk_index similarity")


def best_chunk_per_job(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return the most similar chunk per job in each web request's retrieval pool."""
    return search.best_chunk_per_job(vector_search(spark, data_dir, model_name))


def match_score(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score every job in each web request's pool, to explain why a job is not in the top k."""
    return select_flattened(
        _run_exact_search(open_tables(spark, data_dir), model_name, WEB).scored,
        _SCORED_HIT,
    )


def match_score_agent(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score every job in each agent request's retrieval pool."""
    return select_flattened(
        _run_exact_search(open_tables(spark, data_dir), model_name, AGENT).scored,
        _SCORED_HIT,
    )


def search_jobs(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Return top jobs per web request by similarity, skills and quality, with a score breakdown."""
    results = _run_exact_search(open_tables(spark, data_dir), model_name, WEB)
    return select_flattened(
        _write_rejects_and_get_matches(results, open_target(spark, target)),
        _EXPLAINED_MATCH,
    )


def search_jobs_agent(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Return the top jobs for each agent request in the agent's compact format."""
    preview = F.substring(or_empty("description_text"), 1, rules.AGENT_PREVIEW_LENGTH)
    results = _run_exact_search(open_tables(spark, data_dir), model_name, AGENT)
    matches = _write_rejects_and_get_matches(results, open_target(spark, target))
    return select_flattened(
        matches.withColumn("description_preview", preview),
        "request_id match_rank job_id match_score similarity quality_score matched_skills"
        " missing_skills description_preview",
    )


def search_jobs_from_text(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    target: str | None = None,
) -> DataFrame:
    """Run the web search from raw text, embedding requests and served jobs with the same encoder.

    Job embeddings are persisted in the target, so later searches encode only new and updated jobs.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_target(spark, target)
    jobs = tables.read(SERVED_JOBS.name)
    model = embed.EmbeddingModel(repr(encoder), encoder)
    embed.sync_vectors(warehouse, jobs, model, utc_now(), of_any_model=False)
    vectors = chunks.filter_by_model(warehouse.read(JOB_EMBEDDINGS), model.name)
    requests = search.encode_requests(tables.read(SEARCH_REQUESTS), encoder)
    retrieve = exact_retrieval(vectors.select("job_id", "chunk_index", "embedding"))
    return select_flattened(
        _write_rejects_and_get_matches(
            run_search(tables, requests, retrieve), warehouse
        ),
        _EXPLAINED_MATCH,
    )


def result_cards(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Format the web search results as display cards."""
    tables = open_tables(spark, data_dir)
    matches = materialize(_run_exact_search(tables, model_name, WEB).matches)
    vectors = tables.read(
        JOB_EMBEDDINGS, matching=matches.select("job_id", "chunk_index")
    )
    return search.result_cards(matches, vectors, model_name)


def search_with_preferences(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return the nearest jobs per web request, pre-filtered by location and salary preferences."""
    tables = open_tables(spark, data_dir)
    vectors = tables.read(JOB_EMBEDDINGS)
    jobs = tables.read(SERVED_JOBS)
    requests = _accepted_web_requests(tables)
    profiles = tables.read(PROFILES, matching=requests.select("profile_id"))
    nearest_jobs = search.nearest_eligible_jobs(
        requests, vectors, jobs, profiles, model_name
    )
    return select_flattened(nearest_jobs, "request_id match_rank job_id similarity")


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Build and store an index of the searchable chunks, and return their cell assignments."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, SERVED_JOBS, target=target)
    index = build_index(warehouse, model_name)
    return select_flattened(index.vectors, "job_id chunk_index cell centre_similarity")


def ann_search(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    probes: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the approximate nearest-neighbour chunks for each web request.

    Increasing `probes` improves recall, up to an exhaustive search.
    """
    tables = open_tables(spark, data_dir)
    _, index = _get_or_build_index(tables, model_name, target)
    pools = indexed_retrieval(index, probes)(_accepted_web_requests(tables))
    return select_flattened(pools, "request_id job_id chunk_index pool_rank similarity")


def search_jobs_indexed(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    probes: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the web search with index-based retrieval. All steps after retrieval are exact."""
    tables = open_tables(spark, data_dir)
    warehouse, index = _get_or_build_index(tables, model_name, target)
    retrieve = indexed_retrieval(index, probes)
    results = run_search(tables, tables.read(SEARCH_REQUESTS), retrieve)
    return select_flattened(
        _write_rejects_and_get_matches(results, warehouse),
        "request_id job_id match_rank chunk_index similarity match_score quality_score"
        " matched_skills missing_skills",
    )


def similar_jobs(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    recall: float = neighbours.DEFAULT_RECALL,
) -> DataFrame:
    """Return the five approximate nearest neighbours of each served job, excluding itself."""
    vectors = neighbours.job_vectors(
        searchable_chunks(open_tables(spark, data_dir), model_name)
    )
    return neighbours.similar_jobs(vectors, recall=recall)


def recommend_jobs(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    recall: float = neighbours.DEFAULT_RECALL,
) -> DataFrame:
    """Recommend eight served jobs per candidate based on similarity to their bookmarks."""
    tables = open_tables(spark, data_dir)
    vectors = neighbours.job_vectors(searchable_chunks(tables, model_name))
    bookmarks = tables.read(SAVED_JOBS)
    profiles = tables.read(PROFILES)
    return neighbours.recommend_from_bookmarks(
        vectors, bookmarks, profiles, recall=recall
    )


def stream_standing_searches(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Replay all vectors as a stream and return the nearest jobs for each web request."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, SERVED_JOBS, target=target)
    vectors = replay(tables, JOB_EMBEDDINGS, warehouse)
    requests = tables.read(SEARCH_REQUESTS)
    start_standing_searches_stream(
        warehouse, vectors, requests, model_name
    ).awaitTermination()
    return warehouse.read(STANDING_MATCHES).drop("wanted")
