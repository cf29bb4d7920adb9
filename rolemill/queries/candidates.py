"""Queries on candidates: their profiles, bookmarks, applications and dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.operators import dashboard as figures
from rolemill.operators import applications, integrity, profiles
from rolemill.operators.serving import with_served_job
from rolemill.operators.skew import join_dimension
from rolemill.plans import profiles as requests
from rolemill.plans.dashboard import dashboard
from rolemill.queries.common import PERIOD_START, select_flattened
from rolemill.schemas import (
    APPLICATIONS,
    INTERVIEW_NOTES,
    OPERATIONAL_TABLES,
    PROFILE_REQUESTS,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
    SKILLS,
    Table,
)
from rolemill.sources.inputs import open_tables, create_working_copy


def _after_saves(
    spark: SparkSession, data_dir: str, table: Table, target: str | None
) -> DataFrame:
    """Return `table` after all saves. `ref_id` is the request ID for inserts, else the profile ID."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, PROFILES, SKILLS, target=target)
    requests.save_profiles(warehouse, tables.read(PROFILE_REQUESTS))
    inserts = warehouse.read(requests.SAVE_LOG).filter("is_new")
    joined = join_dimension(
        warehouse.read(table), inserts, "profile_id", salt_by=table.id_column
    )
    return joined.withColumns(
        {
            "is_new": F.isnotnull("request_id"),
            "ref_id": F.coalesce("request_id", "profile_id"),
        }
    )


def _as_int(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumns({name: F.expr(f"int({name})") for name in names})


def profiles_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile with its sorted skills."""
    tables = open_tables(spark, data_dir)
    enriched = profiles.with_skill_lists(tables.read(PROFILES), tables.read(SKILLS))
    return select_flattened(
        enriched.selectExpr("*", "bigint(size(skills)) AS skill_count"),
        "profile_id display_name headline remote_only min_salary skills normalized_skills"
        " skill_count",
    )


def upsert_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert profiles from the save requests and return all profiles. Inserts get new IDs."""
    saved = _after_saves(spark, data_dir, PROFILES, target)
    return select_flattened(saved, f"is_new ref_id {' '.join(PROFILES.columns)}")


def replace_skills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace each saved profile's skills with its latest cleaned list and return all skills."""
    saved = _after_saves(spark, data_dir, SKILLS, target)
    return select_flattened(saved, "is_new ref_id normalized_skill skill_name")


def ensure_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Get or create a profile for each requested display name, flagging the ones created."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, PROFILES, SKILLS, target=target)
    return requests.ensure_profiles(
        warehouse, tables.read(PROFILE_REQUESTS)
    ).selectExpr(
        "request_id",
        "display_name",
        "creator_id IS NOT NULL AS is_new",
        "coalesce(creator_id, profile_id) AS ref_id",
        "creator_id <=> request_id AS created",
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the requested profiles and their dependent rows, and list the deleted rows."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, *OPERATIONAL_TABLES, target=target)
    return requests.delete_profiles(warehouse, tables.read(PROFILE_REQUESTS))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of each operational table."""
    tables = open_tables(spark, data_dir)
    return integrity.violations(
        {t: tables.read(t) for t in OPERATIONAL_TABLES if tables.exists(t)}
    )


def lookup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bookmark to its current job record, flagging jobs that are no longer served."""
    tables = open_tables(spark, data_dir)
    return select_flattened(
        with_served_job(
            tables.read(SAVED_JOBS), tables.read(SERVED_JOBS), "saved_job_id"
        ),
        "saved_job_id profile_id job_id found company title location salary_min salary_max"
        " source_url apply_url description_text published_at",
    )


def list_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each candidate's applications, most recently updated first."""
    ranked = applications.listed(open_tables(spark, data_dir).read(APPLICATIONS))
    return select_flattened(
        _as_int(ranked, "list_rank"),
        "application_id profile_id list_rank job_id company title stage follow_up_at created_at"
        " updated_at",
    )


def stale_applications(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_START,
    days: int = rules.STALE_DAYS,
) -> DataFrame:
    """Return each candidate's active applications not updated within `days`, ranked oldest first."""
    stale = applications.find_stale_applications(
        open_tables(spark, data_dir).read(APPLICATIONS), as_of, days
    )
    return select_flattened(
        _as_int(stale, "stale_rank"),
        "application_id profile_id job_id company title stage updated_at days_stale stale_rank",
    )


def stage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's four-stage application board, including empty stages."""
    tables = open_tables(spark, data_dir)
    board = applications.board(tables.read(APPLICATIONS), tables.read(PROFILES))
    return select_flattened(
        _as_int(board, "slot", "stage_order"),
        "profile_id stage slot stage_order stage_count application_id company title",
    )


def follow_ups_due(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_START
) -> DataFrame:
    """Return due follow-ups with the latest note and whether the job is still served."""
    tables = open_tables(spark, data_dir)
    applications_df, notes, jobs = map(
        tables.read, (APPLICATIONS, INTERVIEW_NOTES, SERVED_JOBS)
    )
    return select_flattened(
        applications.find_due_follow_ups(applications_df, notes, jobs, as_of),
        "application_id profile_id job_id stage follow_up_at days_overdue job_served note_count"
        " last_note",
    )


def profile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookmarks and applications per profile."""
    tables = open_tables(spark, data_dir)
    return figures.profile_activity(
        *map(tables.read, (PROFILES, SAVED_JOBS, APPLICATIONS))
    )


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's activity with served-job health metrics and embedding counts."""
    return dashboard(open_tables(spark, data_dir))
