"""Tests for skill matching with a much larger dictionary and jobs that require many skills."""

import random
from fractions import Fraction

import pytest

from rolemill.operators import search, skills
from rolemill.rules import WEB
from rolemill.schemas import INT, PROFILES, SERVED_JOBS, SKILLS, STRING_ARRAY
from rolemill.session import create_local_df
from tests.rows import at_hour, make_df, job, profile, skill, values

DICTIONARY = [f"trade's {n:03d}" for n in range(200)]
SCORED_JOBS = SERVED_JOBS.widened(quality_score=INT, extracted_skills=STRING_ARRAY)


@pytest.fixture
def own_skills(cluster_like, monkeypatch):
    monkeypatch.setattr(skills, "KNOWN_SKILLS", DICTIONARY)

    def make_profile_skills(skill_lists: list[list[str]]):
        rows = [
            skill(0, n, name.upper())
            for n, names in enumerate(skill_lists)
            for name in names
        ]
        profiles_df = make_df(
            cluster_like, PROFILES, map(profile, range(len(skill_lists)))
        )
        return skills.skills_from_raw_names(
            profiles_df, make_df(cluster_like, SKILLS, rows)
        )

    return make_profile_skills


def test_skill_gaps_and_match_scores_support_large_dictionary(cluster_like, own_skills):
    jobs_df = make_df(
        cluster_like, SCORED_JOBS, [job(quality_score=100, extracted_skills=DICTIONARY)]
    )
    schema = "request_id long, profile_id long, job_id string, similarity double"
    hits_df = create_local_df(cluster_like, [(1, 0, "a", 1.0)], schema)
    skills_df = own_skills([DICTIONARY[40:]])
    assert values(
        skills.with_skill_gap(hits_df, jobs_df, skills_df), "missing_skills"
    ) == [DICTIONARY[:40]]
    assert values(
        search.score_hits(hits_df, jobs_df, skills_df, WEB), "match_score"
    ) == [95]


def test_best_jobs_by_skills_matches_brute_force_ranking(cluster_like, own_skills):
    rng = random.Random(0)
    skills_by_profile = [
        rng.sample(DICTIONARY, rng.choice([1, 3, 90])) for _ in range(40)
    ] + [["unknown"]]
    job_skill_sets = [
        rng.sample(DICTIONARY, rng.choice([0, 2, 32, 60])) for _ in range(30)
    ]
    jobs = [
        job(
            f"job {n}",
            extracted_skills=rng.choice(job_skill_sets),
            quality_score=rng.choice([65, 100]),
            published_at=rng.choice([None, at_hour(0), at_hour(1)]),
        )
        for n in range(500)
    ]

    def get_top_matches(profile_id: int, profile_skills: set[str]) -> list[tuple]:
        def score_fit(row: dict) -> float:
            overlap = Fraction(
                len(profile_skills & {*row["extracted_skills"]}),
                len(row["extracted_skills"]),
            )
            return (
                int(250_000 * overlap + 1000 * row["quality_score"] + Fraction(1, 2))
                / 10_000
            )

        def sort_key(row: dict) -> tuple:
            published_at = row["published_at"] or at_hour(-9)
            return (
                -score_fit(row),
                -row["quality_score"],
                -published_at.timestamp(),
                row["job_id"],
            )

        ranked = sorted(
            (row for row in jobs if profile_skills & {*row["extracted_skills"]}),
            key=sort_key,
        )
        return [
            (
                profile_id,
                rank,
                row["job_id"],
                score_fit(row),
                sorted({*row["extracted_skills"]} - profile_skills),
            )
            for rank, row in enumerate(ranked[:8], 1)
        ]

    actual_df = skills.best_jobs_by_skills(
        make_df(cluster_like, SCORED_JOBS, jobs), own_skills(skills_by_profile)
    )
    expected = [
        row
        for n, names in enumerate(skills_by_profile)
        for row in get_top_matches(n, set(names))
    ]
    assert (
        values(actual_df, "profile_id match_rank job_id fit_score missing_skills")
        == expected
    )
