"""Test profile upserts, seeding and deletion, and table constraint checks."""

import pytest

from rolemill.operators import integrity
from rolemill.plans import profiles
from rolemill.schemas import (
    AGENT_ACTION_LOG,
    APPLICATIONS,
    CONTACTS,
    INTERVIEW_NOTES,
    PROFILE_REQUESTS,
    PROFILES,
    SAVED_JOBS,
    SKILLS,
)
from tests.failures import stopping_at_commit
from tests.rows import (
    EXTREME_LONGS,
    application,
    at_hour,
    bookmark,
    make_df,
    note,
    profile,
    profile_request,
    skill,
    values,
)


@pytest.fixture
def candidates(stocked):
    skills = [skill(1, 1, "Old"), skill(2, 2, "Kept"), skill(3, 77, "Dangling")]
    return stocked({PROFILES: [profile(1), profile(2)], SKILLS: skills})


def skills_by_name(warehouse) -> list:
    joined_df = warehouse.read(SKILLS).join(
        warehouse.read(PROFILES), "profile_id", "left"
    )
    assert len(set(values(joined_df, "skill_id"))) == joined_df.count()
    return values(joined_df, "display_name skill_name")


def test_profile_and_skill_upserts_are_atomic_and_idempotent(spark, candidates):
    latest_body = {
        "display_name": "Last",
        "remote_only": None,
        "skills": [" SQL ", "sql", ""],
    }
    requests = [
        profile_request(1, "save", latest_body, profile_id=1, ts=at_hour(9)),
        profile_request(2, "save", {"display_name": "Late arrival"}, profile_id=1),
        *[
            profile_request(
                3, "save", {"min_salary": "5", "skills": ["dbt"]}, profile_id=77
            )
        ]
        * 2,
    ]
    requests_df = make_df(spark, PROFILE_REQUESTS, requests)
    initial_skills = skills_by_name(candidates)
    with stopping_at_commit(1):
        profiles.save_profiles(candidates, requests_df)
    assert skills_by_name(candidates) == initial_skills

    assert values(profiles.save_profiles(candidates, requests_df), "is_new") == [
        False,
        False,
        True,
    ]
    assert profiles.save_profiles(candidates, requests_df).isEmpty()
    assert values(
        candidates.read(PROFILES), "display_name remote_only min_salary created_at"
    ) == [
        ("Candidate", True, None, at_hour(3)),
        ("Candidate 2", False, None, at_hour(-500)),
        ("Last", False, None, at_hour(-500)),
    ]
    assert skills_by_name(candidates) == [
        (None, "Dangling"),
        ("Candidate", "dbt"),
        ("Candidate 2", "Kept"),
        ("Last", "SQL"),
    ]


def test_seeding_deduplicates_by_name_and_is_idempotent(spark, candidates):
    requests = [
        profile_request(
            1, "ensure", {"display_name": "Candidate 2", "skills": ["Ignored"]}
        ),
        profile_request(2, "ensure", {"display_name": "Demo", "skills": ["First"]}),
        profile_request(3, "ensure", {"display_name": "Demo", "skills": ["Second"]}),
    ]
    requests_df = make_df(spark, PROFILE_REQUESTS, requests)
    initial_skills = skills_by_name(candidates)
    assert values(profiles.ensure_profiles(candidates, requests_df), "creator_id") == [
        None,
        2,
        2,
    ]
    assert (
        values(profiles.ensure_profiles(candidates, requests_df), "creator_id")
        == [None] * 3
    )
    assert skills_by_name(candidates) == [*initial_skills, ("Demo", "First")]


def test_reseeding_does_not_overwrite_renamed_profile(spark, candidates):
    body = {"display_name": "Demo", "skills": ["SQL"]}
    seed_df = make_df(spark, PROFILE_REQUESTS, [profile_request(1, "ensure", body)])
    [demo_id] = values(profiles.ensure_profiles(candidates, seed_df), "profile_id")
    renamed_body = {"display_name": "Real", "resume_text": "Mine", "skills": ["dbt"]}
    save_request = profile_request(2, "save", renamed_body, profile_id=demo_id)
    profiles.save_profiles(candidates, make_df(spark, PROFILE_REQUESTS, [save_request]))
    assert values(profiles.ensure_profiles(candidates, seed_df), "profile_id") != [
        demo_id
    ]
    renamed_df = candidates.read(PROFILES).filter(f"profile_id = {demo_id}")
    assert values(renamed_df, "display_name resume_text") == [("Real", "Mine")]
    assert skills_by_name(candidates)[-2:] == [("Demo", "SQL"), ("Real", "dbt")]


@pytest.mark.parametrize("highest_stored", [2, 2**50 + 1, 2**63 - 1])
def test_new_profile_ids_do_not_collide_at_extreme_values(
    spark, stocked, highest_stored
):
    warehouse = stocked({PROFILES: [profile(1), profile(highest_stored)]})
    requests = [{**profile_request(0, "save"), "request_id": n} for n in EXTREME_LONGS]
    profiles.save_profiles(warehouse, make_df(spark, PROFILE_REQUESTS, requests))
    names = dict(values(warehouse.read(PROFILES), "profile_id display_name"))
    assert len(names) == 2 + len(requests)
    assert [names[n] for n in (1, highest_stored)] == [
        "Candidate 1",
        f"Candidate {highest_stored}",
    ]


def test_deleted_profile_id_is_not_reused(spark, stocked):
    warehouse = stocked({PROFILES: [profile(1), profile(2)]})
    requests = [profile_request(1, "delete", profile_id=2), profile_request(2, "save")]
    profiles.delete_profiles(warehouse, make_df(spark, PROFILE_REQUESTS, requests))
    saved_df = profiles.save_profiles(
        warehouse, make_df(spark, PROFILE_REQUESTS, requests)
    )
    assert values(saved_df, "profile_id")[0] > 2


def test_profile_deletion_cascades_to_child_tables(spark, stocked):
    ids = (1, 2, 77)
    child_tables = {
        SKILLS: [skill(n, n, "SQL") for n in ids],
        SAVED_JOBS: [bookmark(n, n, "a") for n in ids],
        APPLICATIONS: [application(n, n, "a") for n in ids],
        INTERVIEW_NOTES: [note(n, n) for n in ids],
        CONTACTS: [{"contact_id": n, "profile_id": n} for n in ids],
    }
    log_rows = [{"action_id": n, "profile_id": n} for n in ids]
    warehouse = stocked(
        {PROFILES: [profile(1), profile(2)], AGENT_ACTION_LOG: log_rows, **child_tables}
    )
    requests = [profile_request(1, "delete", profile_id=n) for n in (1, 1, 77, None)]
    requests_df = make_df(spark, PROFILE_REQUESTS, requests)

    assert values(profiles.delete_profiles(warehouse, requests_df), "row_id") == [1] * 6
    for table in (PROFILES, *child_tables):
        on_disk_df = spark.read.parquet(*warehouse.parts(table).folders())
        assert values(on_disk_df, table.id_column) == (
            [2] if table == PROFILES else [2, 77]
        )
    assert values(warehouse.read(AGENT_ACTION_LOG), "profile_id") == [None, 2, 77]
    assert profiles.delete_profiles(warehouse, requests_df).isEmpty()


def test_violations_are_counted_per_constraint_and_nulls_only_violate_not_null(spark):
    applications = [
        application(1, 1, "a"),
        application(1, 1, "b", stage="Applied"),
        *[application(n, 77, "a") for n in (2, 3, 4)],
        *[application(None, None, "a", stage=None)] * 2,
    ]
    tables = {
        PROFILES: make_df(spark, PROFILES, [profile(1), profile(1)]),
        APPLICATIONS: make_df(spark, APPLICATIONS, applications),
    }
    assert values(
        integrity.violations(tables), "table_name rule violations checked_rows"
    ) == [
        ("candidate_profiles", "not_null", 0, 2),
        ("candidate_profiles", "primary_key", 2, 2),
        ("job_applications", "check", 1, 7),
        ("job_applications", "foreign_key", 3, 7),
        ("job_applications", "not_null", 2, 7),
        ("job_applications", "primary_key", 2, 7),
        ("job_applications", "unique", 3, 7),
    ]
