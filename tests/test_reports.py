"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from rolemill.queries.catalog import named_queries
from rolemill.schemas import INPUT_TABLES
from tests.rows import (
    application,
    at_hour,
    bookmark,
    chunk,
    command,
    make_vector,
    job,
    profile,
    raw_posting,
    request,
    skill,
    values,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Run a named query and return its sorted rows. Unspecified input tables are empty."""

    def run_report(name: str, columns: str | None = None, **tables: list[dict]) -> list:
        data_dir = write_tables(
            tmp_path, {table: tables.get(table.name, ()) for table in INPUT_TABLES}
        )
        result_df = named_queries()[name](spark, data_dir)
        return values(result_df, columns or " ".join(result_df.columns))

    return run_report


def ingested_on_day(day: int) -> dict:
    return {"ingested_at": at_hour(24 * day).isoformat()}


def stage_command(seq: int, job_id: str, stage: str, hour: float) -> dict:
    return command(seq, "stage", job_id, stage=stage, ts=at_hour(hour))


def test_rejected_duplicate_references_smallest_retained_job_id(report):
    postings = [
        raw_posting("b", company="One"),
        raw_posting("a", company="Two"),
        raw_posting("c", company="One"),
        *[raw_posting("c", company="Two", source_url="")] * 2,
        raw_posting("short", company="Three", description_text="Too short"),
        raw_posting("worse", company="Three", description_text="", source_url=""),
    ]
    assert report("rejected_postings", raw_postings=postings) == [
        ("c", "duplicate", "a", 3, 100),
        ("short", "low_quality", None, 1, 60),
        ("worse", "low_quality", None, 1, 50),
    ]


def test_funnel_counts_reached_stages_and_final_rejections_once(report):
    existing = [
        application(1, 1, "a", stage="offer"),
        application(2, 1, "b", stage="rejected"),
    ]
    commands = [
        stage_command(1, "a", "withdrawn", 1),
        *[stage_command(2, "b", "applied", 2)] * 2,
        # March 1 is a Saturday, so these fall on either side of a week boundary.
        stage_command(3, "c", "saved", 47.9),
        stage_command(4, "d", "interviewing", 48),
        stage_command(5, "d", "rejected", 49),
    ]
    tables = {"served_jobs": list(map(job, "abcd")), "profiles": [profile()]}
    assert report(
        "application_funnel", applications=existing, tracker_commands=commands, **tables
    ) == [
        (date(2025, 2, 10), 2, 2, 1, 1, 0, 1, 0.5),
        (date(2025, 2, 24), 1, 0, 0, 0, 0, 0, None),
        (date(2025, 3, 3), 1, 1, 1, 0, 1, 0, 0.0),
    ]


def test_transitions_include_nonpositive_durations_and_use_exact_median(report):
    existing = [application(1, 1, "a", updated_at=at_hour(3))]
    commands = [
        stage_command(n, "a", "applied", hour) for n, hour in enumerate([1, 1, 2, 11])
    ]
    commands += [
        stage_command(4, "a", "offer", 11.5),
        stage_command(5, "b", "saved", 0),
        stage_command(6, "b", "ghosted", 1),
    ]
    tables = {"served_jobs": list(map(job, "ab")), "profiles": [profile()]}
    assert report(
        "stage_transitions", applications=existing, tracker_commands=commands, **tables
    ) == [
        ("applied", "applied", 4, 1, 0.8, 2.0, 0.5),
        ("applied", "offer", 1, 1, 0.2, 0.5, 0.5),
        ("none", "saved", 1, 1, 1.0, None, None),
    ]


def test_posting_counts_as_new_for_every_source_on_first_seen_date(report):
    postings = [
        *[raw_posting("a", company="One", **ingested_on_day(0))] * 2,
        raw_posting(
            "b", company="One", source="pagedfeed", source_url="", **ingested_on_day(0)
        ),
        raw_posting(
            "a", company="One", description_text="Lorem ipsum", **ingested_on_day(1)
        ),
        raw_posting("c", title="Data Engineer", **ingested_on_day(1)),
        raw_posting("d", ingested_at="some day", description_text=None),
    ]
    assert report("feed_quality_daily", raw_postings=postings) == [
        ("arrayfeed", "2025-03-01", 2, 1, 1, 0, 0, 0, 0, 0, 100.0),
        ("arrayfeed", "2025-03-02", 2, 2, 1, 1, 1, 0, 1, 1, 67.5),
        ("arrayfeed", "unknown", 1, 1, 0, 0, 0, 0, 0, 0, 100.0),
        ("pagedfeed", "2025-03-01", 1, 1, 1, 0, 0, 1, 0, 0, 90.0),
    ]


def test_reposts_are_grouped_by_company_ignoring_case_and_whitespace(report):
    postings = [
        *[raw_posting("a", company="Big Farm")] * 2,
        raw_posting("b", company=" BIG  farm", source="pagedfeed"),
        raw_posting("a", company="big farm", title="Beekeeper"),
        # Null and empty company names are grouped together but have distinct posting identities.
        raw_posting("c", company=None),
        raw_posting("c", company=""),
    ]
    assert report("company_reposts", raw_postings=postings) == [
        ("", 2, 1, 2, 0, 0, 1, 0.0),
        ("big farm", 4, 2, 2, 1, 1, 2, 0.5),
    ]


def test_reverted_content_creates_new_version(report):
    postings = [
        raw_posting(salary_min=5, **ingested_on_day(4)),
        *[raw_posting(salary_min=5, **ingested_on_day(0))] * 2,
        *(
            raw_posting(salary_min=salary, **ingested_on_day(1))
            for salary in (None, 5, 4)
        ),
        raw_posting(salary_min=None, **ingested_on_day(2)),
        raw_posting(salary_min=None, **ingested_on_day(3)),
        raw_posting(salary_min=9, ingested_at=None),
    ]
    columns = "version salary_min valid_from valid_to fetches"
    assert report("posting_versions", columns, raw_postings=postings) == [
        (1, 5, at_hour(0), at_hour(48), 2),
        (2, None, at_hour(48), at_hour(96), 2),
        (3, 5, at_hour(96), None, 1),
    ]


def test_demand_supply_lists_every_skill_with_top_cooccurring_skill(report):
    jobs = [
        job("a", tags=["sql", "python", "SQL"], title="Data Engineer"),
        job("b", tags=["sql", "dbt"]),
        job("c", tags=["kafka"]),
    ]
    skills = [
        skill(1, 1, "SQL"),
        skill(2, 1, " sql"),
        skill(3, 9, "sql"),
        skill(4, 1, "aws"),
    ]
    rows = report(
        "skill_demand_supply", served_jobs=jobs, profiles=[profile()], skills=skills
    )
    assert len(rows) == 17 and ("gcp", 0, 0, 0, None, None, 0) in rows
    assert [row for row in rows if row[1] or row[3]] == [
        ("aws", 0, 0, 1, None, None, 0),
        ("dbt", 1, 0, 0, 0.0, "sql", 1),
        ("kafka", 1, 0, 0, 0.0, None, 0),
        ("python", 1, 1, 0, 0.0, "sql", 1),
        ("sql", 2, 1, 1, 0.5, "dbt", 1),
    ]


def test_top_missing_skills_counts_each_served_job_once(report):
    rows = report(
        "top_missing_skills",
        served_jobs=[
            job("a", tags=["sql", "dbt", "aws", "gcp"]),
            job("b", tags=["sql"]),
            job("c"),
        ],
        profiles=[profile(n) for n in (1, 2, 3)],
        skills=[skill(1, 2, "AWS"), skill(2, 3, "sql")],
        saved_jobs=[bookmark(0, 1, job_id) for job_id in ("a", "b", "c", "gone")],
        applications=[
            application(0, *pair) for pair in ((1, "a"), (2, "a"), (3, "b"), (9, "a"))
        ],
    )
    assert rows == [
        (1, 1, "sql", 2, 3),
        (1, 2, "aws", 1, 3),
        (1, 3, "dbt", 1, 3),
        (2, 1, "dbt", 1, 1),
        (2, 2, "gcp", 1, 1),
        (2, 3, "sql", 1, 1),
    ]


def test_unlisted_skills_are_normalized_and_deduplicated(report):
    jobs = [
        job("a", tags=["Bee\xa0 Care", "bee care", " ", None, "SQL"]),
        job("b", tags=None),
    ]
    skills = [skill(1, 1, " BEE care"), skill(2, 9, "bee care"), skill(3, 1, "PySpark")]
    assert report("unlisted_skills", served_jobs=jobs, skills=skills) == [
        ("bee care", 1, 2),
        ("pyspark", 0, 1),
    ]


def test_coverage_includes_invalid_vectors_and_is_null_without_served_jobs(report):
    embeddings = [
        chunk(1, "a", []),
        *(chunk(n, "gone", chunk_index=n) for n in (2, 3)),
        chunk(4, "gone", model_name="ENC-V2"),
    ]
    jobs = list(map(job, "abcd"))
    assert report(
        "embedding_coverage", job_embeddings=embeddings, served_jobs=jobs
    ) == [
        ("ENC-V2", 1, 1, 0, 4, 1, 1, 0.0),
        ("enc-v2", 3, 2, 1, 3, 2, 2, 0.25),
    ]
    assert report("embedding_coverage", "coverage", job_embeddings=embeddings) == [
        None,
        None,
    ]


def test_semantic_text_preserves_labels_for_empty_fields(report):
    null_fields = dict.fromkeys(
        ("title", "company", "location", "description_text", "tags")
    )
    jobs = [
        job("a", title=" QA", tags=["k8s"], description_text="SQL\n"),
        job("b", **null_fields),
    ]
    assert report("semantic_text", "semantic_text", served_jobs=jobs) == [
        "Role:  QA. Company: Orchard a. Location: Remote. Skills: sql, kubernetes."
        " Description: SQL\n",
        "Role: . Company: . Location: . Skills: . Description: ",
    ]


def test_result_cards_use_defaults_for_empty_but_not_whitespace_fields(report):
    empty_fields = {
        "company": "",
        "title": None,
        "location": "",
        "source_url": "",
        "apply_url": None,
    }
    rows = report(
        "result_cards",
        "match_rank company_label title_label location_label salary_label link preview",
        served_jobs=[
            job("a", company=" ", source_url=None, apply_url="u", salary_min=80_000),
            job("b", description_text="😀" * 700, **empty_fields),
        ],
        job_embeddings=[chunk(1, "a"), chunk(2, "b", make_vector(1, 9), chunk_text="")],
        search_requests=[request()],
    )
    assert rows == [
        (1, " ", "Fruit Picker", "Remote", "$80,000+", "u", "passage 1"),
        (
            2,
            "Unknown company",
            "Untitled role",
            "Remote / unspecified",
            None,
            "#",
            "😀" * 650,
        ),
    ]


def test_preferences_filter_before_top_k_and_are_skipped_for_unknown_profiles(report):
    jobs = [
        job("a", location=None),
        job("b", salary_min=10, salary_max=49),
        job("c", location="Fully REMOTE", salary_min=None, salary_max=50),
        job("d", salary_min=-5),
        job("e"),
    ]
    distant_chunks = [
        chunk(n, job_id, make_vector(3, 4)) for n, job_id in enumerate("cde", 3)
    ]
    rows = report(
        "search_with_preferences",
        served_jobs=jobs,
        job_embeddings=[chunk(1, "a"), chunk(2, "b"), *distant_chunks],
        profiles=[profile(remote_only=True, min_salary=50)],
        search_requests=[request(1, top_k="2"), request(2, top_k="2", profile_id=9)],
    )
    assert rows == [
        (1, 1, "c", 0.6),
        (1, 2, "d", 0.6),
        (2, 1, "a", 1.0),
        (2, 2, "b", 1.0),
    ]


def test_lookup_keeps_all_bookmarks_and_joins_on_exact_job_id(report):
    bookmarks = [
        bookmark(1, 1, "a"),
        bookmark(2, 9, "a"),
        bookmark(3, 1, "A"),
        bookmark(4, 1, "a "),
    ]
    jobs = [job("a", company=None)]
    columns = "saved_job_id found company title"
    assert report(
        "lookup_postings", columns, saved_jobs=bookmarks, served_jobs=jobs
    ) == [
        (1, True, None, "Fruit Picker"),
        (2, True, None, "Fruit Picker"),
        (3, False, None, None),
        (4, False, None, None),
    ]


def test_applications_are_ordered_by_latest_update_then_id(report):
    applications = [
        application(3, 1, "a"),
        application(2, 1, "b", company_snapshot=None),
        application(4, 1, "c", updated_at=at_hour(0), stage="withdrawn"),
        application(1, 9, "a"),
    ]
    columns = "profile_id list_rank application_id company"
    assert report("list_applications", columns, applications=applications) == [
        (1, 1, 4, "Former company"),
        (1, 2, 2, None),
        (1, 3, 3, "Former company"),
        (9, 1, 1, "Former company"),
    ]


def test_skills_are_sorted_by_code_point_and_profiles_without_skills_are_kept(report):
    same_name_profiles = [profile(n, display_name="Twin") for n in (1, 2)]
    skills = [skill(1, 1, "dbt"), skill(2, 1, "SQL"), skill(3, 9, "aws")]
    columns = "profile_id skills normalized_skills skill_count"
    assert report(
        "profiles_with_skills", columns, profiles=same_name_profiles, skills=skills
    ) == [
        (1, "SQL|dbt", "dbt|sql", 2),
        (2, "", "", 0),
    ]
