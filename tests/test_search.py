"""Test search request validation, candidate pools, scoring and ranking."""

import math

import pytest

from rolemill.operators import search
from rolemill.plans import search as plans
from rolemill.queries import search as queries
from rolemill.rules import AGENT, WEB
from rolemill.schemas import (
    DOUBLE,
    INT,
    JOB_EMBEDDINGS,
    PROFILES,
    SEARCH_REQUESTS,
    SERVED_JOBS,
    SKILLS,
    STRING_ARRAY,
    struct_of,
)
from rolemill.session import create_local_df
from tests.rows import (
    PLAIN_TEXT,
    chunk,
    collect_dicts,
    make_vector,
    make_df,
    job,
    profile,
    request,
    skill,
    values,
    write_tables,
)

HITS_SCHEMA = struct_of(
    similarity=DOUBLE,
    quality_score=INT,
    extracted_skills=STRING_ARRAY,
    own_skills=STRING_ARRAY,
)


@pytest.mark.parametrize(
    ("channel", "expected"),
    [
        (WEB, [86.0, 61.0, 73.5, 81.5, 0.0, 100.0]),
        (AGENT, [86.0, 61.0, 73.5, 61.0, 0.0, 100.0]),
    ],
)
def test_match_score_weights_similarity_skill_overlap_and_quality(
    spark, channel, expected
):
    profile_skills = ["python", "sql", "spark"]
    hits = [
        (0.8, 90, profile_skills, profile_skills),
        (0.8, 90, ["terraform", "kubernetes"], profile_skills),
        (0.8, 90, [], profile_skills),
        (0.8, 90, ["sql"], None),
        (math.nan, None, ["dbt"], profile_skills),
        (1.5, 100, ["sql"], profile_skills),
    ]
    scored = collect_dicts(
        search.score_matches(create_local_df(spark, hits, HITS_SCHEMA), channel)
    )
    assert [row["match_score"] for row in scored] == expected
    assert scored[0]["matched_skills"] == ["python", "spark", "sql"]
    assert scored[1]["missing_skills"] == ["kubernetes", "terraform"]


def test_requests_are_validated_and_normalized_per_channel(spark):
    requests = [
        request(1, profile_id=-2),
        request(2, top_k="9" * 400),
        request(3, channel="agent", profile_id=-2, query_text=None),
        request(4, channel="agent", top_k=" 11 "),
        request(5, query_text="\xa0", top_k="x"),
        request(6, top_k="2.0", query_embedding=None),
        request(7, query_embedding=make_vector()),
    ]
    prepared_df = search.prepare_requests(make_df(spark, SEARCH_REQUESTS, requests))
    assert values(prepared_df, "request_id error k pool_size profile_id") == [
        (1, None, 8, 32, 1),
        (2, None, 20, 80, 1),
        (3, None, 5, 25, -2),
        (4, None, 10, 55, 1),
        (5, "blank_query", None, None, None),
        (6, "bad_top_k", None, None, None),
        (7, "bad_vector", None, None, None),
    ]


def vector_with_cosine(cosine: float) -> list[float]:
    return make_vector(cosine, math.sqrt(1 - cosine**2))


def test_search_returns_best_chunk_per_job_within_candidate_pool(spark, stocked):
    cosines = (0.5, 0.82, 0.8, 0.79, 0.78)
    job_a_chunks = [
        chunk(n, "a", vector_with_cosine(cosine), chunk_index=n)
        for n, cosine in enumerate(cosines)
    ]
    unsearchable = [chunk(7, "gone"), chunk(8, "b", model_name="enc-v1")]
    warehouse = stocked(
        {
            SERVED_JOBS: [
                job("a", tags=["python"], source_url=""),
                job("b", title="QA", tags=["dbt"]),
            ],
            JOB_EMBEDDINGS: [
                *job_a_chunks,
                chunk(6, "b", vector_with_cosine(0.7)),
                *unsearchable,
            ],
            PROFILES: [profile()],
            SKILLS: [skill(1, 1, " Python ")],
        }
    )
    requests = [request(1, top_k="5"), request(2, top_k="1"), request(3, top_k="")]
    retrieve = plans.exact_retrieval(plans.searchable_chunks(warehouse, "enc-v2"))
    results = plans.run_search(
        warehouse, make_df(spark, SEARCH_REQUESTS, requests), retrieve
    )
    results.store(warehouse)

    matches_df = warehouse.read(plans.SEARCH_MATCHES)
    assert values(
        matches_df, "request_id match_rank job_id chunk_index similarity match_score"
    ) == [
        (1, 1, "a", 1, 0.82, 87.3),
        (1, 2, "b", 0, 0.7, 53.5),
        (2, 1, "a", 1, 0.82, 87.3),
    ]
    assert values(warehouse.read(plans.REJECTED_REQUESTS), "request_id error") == [
        (3, "bad_top_k")
    ]


def test_text_search_matches_keywords_at_end_of_long_description(spark, tmp_path):
    keywords_by_job = {
        "bees": "honey hives wax",
        "cider": "press barrels yeast",
        "sheep": "wool shears lambs",
    }
    jobs, requests = [], []
    for n, (job_id, keywords) in enumerate(keywords_by_job.items()):
        jobs.append(job(job_id, description_text=PLAIN_TEXT * 50 + f"{keywords} " * 9))
        requests.append(request(n, query_text=keywords, query_embedding=None))
    data_dir = write_tables(
        tmp_path,
        {SERVED_JOBS: jobs, SEARCH_REQUESTS: requests, PROFILES: [], SKILLS: []},
    )
    top_matches_df = queries.search_jobs_from_text(spark, data_dir).filter(
        "match_rank = 1"
    )
    assert values(top_matches_df, "request_id job_id") == list(
        enumerate(keywords_by_job)
    )
