"""Boundary tests for the application and skill views."""

from rolemill.operators import applications, skills
from rolemill.rules import KNOWN_SKILLS
from rolemill.schemas import (
    APPLICATIONS,
    INTERVIEW_NOTES,
    PROFILES,
    SERVED_JOBS,
    SKILLS,
)
from tests.rows import application, at_hour, make_df, job, note, profile, skill, values

HOURS_PER_WEEK = 7 * 24


def test_application_is_stale_only_after_threshold_is_exceeded(spark):
    rows = [
        application(1, 1, "a", updated_at=at_hour(-HOURS_PER_WEEK)),
        application(2, 1, "b", updated_at=at_hour(-HOURS_PER_WEEK - 0.001)),
        application(3, 1, "c", updated_at=at_hour(-91 * 24)),
        application(4, 1, "d", updated_at=at_hour(-91 * 24), stage="offer"),
    ]

    def collect_stale(days: int) -> list:
        stale_df = applications.find_stale_applications(
            make_df(spark, APPLICATIONS, rows), at_hour(0), days
        )
        return values(stale_df, "stale_rank application_id days_stale")

    assert collect_stale(7) == [(1, 3, 91), (2, 2, 7)]
    assert collect_stale(1000) == [(1, 3, 91)]


def test_board_includes_empty_stages_and_excludes_closed_applications(spark):
    rows = [
        application(1, 1, "a", title_snapshot=""),
        application(2, 1, "b", updated_at=at_hour(0)),
        application(3, 1, "c", stage="rejected"),
        application(4, 77, "a"),
    ]
    board_df = applications.board(
        make_df(spark, APPLICATIONS, rows), make_df(spark, PROFILES, [profile()])
    )
    assert values(board_df, "stage_order stage slot stage_count title") == [
        (1, "saved", 0, 0, None),
        (2, "applied", 1, 2, "Former title"),
        (2, "applied", 2, 2, "a"),
        (3, "interviewing", 0, 0, None),
        (4, "offer", 0, 0, None),
    ]


def test_follow_up_is_due_from_scheduled_time_and_includes_latest_note(spark):
    rows = [
        application(n, 1, str(n), follow_up_at=at_hour(hour))
        for n, hour in enumerate((1, 0, -47))
    ]
    tables = {
        APPLICATIONS: rows,
        INTERVIEW_NOTES: [note(9, 1), note(8, 1)],
        SERVED_JOBS: [job("1")],
    }
    due_df = applications.find_due_follow_ups(
        *(make_df(spark, *table) for table in tables.items()), at_hour(0)
    )
    assert values(
        due_df, "application_id days_overdue job_served note_count last_note"
    ) == [
        (1, 0, True, 2, "note 9"),
        (2, 1, False, 0, None),
    ]


def test_job_requiring_all_skills_is_ranked_by_fraction_matched(spark):
    jobs = [
        job("all", tags=list(KNOWN_SKILLS)),
        job("two", tags=["sql", "dbt"]),
        job("none"),
    ]
    raw_skills = [
        skill(1, 1, " SQL "),
        skill(2, 1, "Delta\xa0 Lake"),
        skill(3, 2, "PySpark"),
    ]
    profiles_df = make_df(spark, PROFILES, [profile(1), profile(2)])
    profile_skills_df = skills.skills_from_raw_names(
        profiles_df, make_df(spark, SKILLS, raw_skills)
    )
    matches_df = skills.best_jobs_by_skills(
        make_df(spark, SERVED_JOBS, jobs), profile_skills_df
    )
    assert values(matches_df, "profile_id match_rank job_id fit_score") == [
        (1, 1, "two", 22.5),
        (1, 2, "all", 12.9412),
    ]
