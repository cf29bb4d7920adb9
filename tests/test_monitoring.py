"""Test posting families (connected components) and feed monitoring sketches."""

import random
from datetime import date

import pytest

from rolemill.operators import families, monitoring
from rolemill.plans import summaries
from rolemill.schemas import RAW_POSTINGS, SERVED_JOBS
from tests.rows import make_df, job, raw_posting, values


def brute_force_components(edges: list[tuple[str, str]]) -> list[tuple]:
    components = []
    for job_id, identity in edges:
        connected = [
            comp for comp in components if job_id in comp[0] or identity in comp[1]
        ]
        jobs = {job_id}.union(*(comp[0] for comp in connected))
        identities = {identity}.union(*(comp[1] for comp in connected))
        components = [comp for comp in components if comp not in connected] + [
            (jobs, identities)
        ]
    return sorted(
        (node, min(jobs), len(jobs), len(keys))
        for jobs, keys in components
        for node in jobs
    )


def test_families_match_brute_force_on_long_chains_and_skewed_keys(spark):
    rng = random.Random(0)
    chain_edges = [
        (f"chain {n}", f"link {n + step}") for n in range(200) for step in (0, 1)
    ]
    hot_key_edges = [(f"flood {n}", "one advert") for n in range(200)]
    star_edges = [("much edited", f"edit {n}") for n in range(100)]
    random_edges = [
        (f"job {rng.randrange(150)}", f"ad {rng.randrange(150)}") for _ in range(160)
    ]
    edges = chain_edges + hot_key_edges + star_edges + random_edges
    postings_df = make_df(
        spark, RAW_POSTINGS, [raw_posting(job_id, company=key) for job_id, key in edges]
    )
    families_df = families.posting_families(postings_df)
    columns = "job_id family_id family_jobs family_identities"
    assert values(families_df, columns) == brute_force_components(edges)


def test_sketches_estimate_date_ranges_and_merge_late_batches_idempotently(
    spark, warehouse
):
    # Day d has 50,000 listings, with IDs starting at 10,000 * d. Each pair shares an identity.
    postings_df = spark.range(500_000).selectExpr(
        "id div 50000 AS day",
        "day * 10000 + id % 50000 AS listing",
        "string(listing) AS job_id",
        "'feed' AS source",
        "string(listing div 2) AS company",
        "'' AS title",
        "'' AS location",
        "'' AS published_at",
        "string(DATE '2025-01-01' + int(day)) AS ingested_at",
    )
    is_late = "day > 5 OR listing % 3 = 0"
    summaries.summarize_days(
        warehouse, postings_df.filter(f"NOT ({is_late})"), "on time"
    )
    for _ in range(2):
        summaries.summarize_days(warehouse, postings_df.filter(is_late), "late")
    activity_df = summaries.activity_between(
        warehouse, date(2025, 1, 3), date(2025, 1, 8)
    )
    assert values(activity_df, "records job_ids identities") == [
        (300_000, pytest.approx(100_000, rel=0.05), pytest.approx(50_000, rel=0.05))
    ]


def test_salary_quantiles_are_within_rank_error_tolerance(spark):
    salaries_df = spark.range(-5, 200_001).selectExpr("id AS salary_min")
    text_columns = ("title", "company", "location", "description_text")
    tags_expr = "if(salary_min <= 1000, array('sql'), array()) AS tags"
    jobs_df = salaries_df.selectExpr(
        "*", tags_expr, *(f"'' AS {name}" for name in text_columns)
    )
    actual = values(monitoring.salary_quantiles(jobs_df), "skill jobs p25 p50 p75 p90")
    assert actual == [
        (
            skill,
            n,
            *(pytest.approx(p * n, abs=0.01 * n + 1) for p in (0.25, 0.5, 0.75, 0.9)),
        )
        for skill, n in (("all", 200_000), ("sql", 1000))
    ]


def test_salary_quantiles_preserve_large_integer_precision(spark):
    jobs_df = make_df(
        spark, SERVED_JOBS, [job(salary_min=2**62 + 1), job(salary_min=None)]
    )
    assert values(monitoring.salary_quantiles(jobs_df), "jobs p25 p90") == [
        (1, 2**62 + 1, 2**62 + 1)
    ]
