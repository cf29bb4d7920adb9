"""Apply batches of profile requests: save, get-or-create and delete."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators import profiles
from rolemill.operators.history import TRACKED_ACTIONS
from rolemill.operators.ids import IdRange
from rolemill.operators.skew import join_dimension
from rolemill.schemas import (
    APPLICATIONS,
    CONTACTS,
    BOOLEAN,
    INTERVIEW_NOTES,
    LONG,
    PROFILE_REQUESTS,
    PROFILES,
    SAVED_JOBS,
    SKILLS,
    Table,
)
from rolemill.sources.changes import append, delete, merge, replace
from rolemill.sources.scratch import materialize
from rolemill.sources.warehouse import Warehouse

# One row per applied save request, with the profile it wrote and whether it was an insert.
SAVE_LOG = Table(
    "profile_save_log", dict(request_id=LONG, profile_id=LONG, is_new=BOOLEAN)
)
DELETED_ROWS = "deleted_rows"

CHILD_TABLES = (SKILLS, SAVED_JOBS, APPLICATIONS, CONTACTS)

_LAST_ID_KEY = "last_profile_id"


def _profile_ids(warehouse: Warehouse) -> IdRange:
    """Return ids for new profiles, which must not reuse a deleted id or inherit orphaned rows."""
    tables = filter(warehouse.is_written, (PROFILES, *CHILD_TABLES))
    used_ids = (warehouse.read(table).select("profile_id") for table in tables)
    return IdRange.unused_by(*used_ids, above=warehouse.marks.get(_LAST_ID_KEY, 0))


def _new_skills(warehouse: Warehouse, profiles_df: DataFrame) -> DataFrame:
    ids = IdRange.unused_by(warehouse.read(SKILLS).select("skill_id"))
    return profiles.skill_rows(profiles_df).withColumn("skill_id", ids.next_id())


def save_profiles(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Upsert profiles and replace their skills in a single commit.

    Skips requests that were already applied. Returns the rest, each with its `profile_id`.
    """
    warehouse.create_missing(PROFILES, SKILLS, SAVE_LOG)
    save_requests = profiles.filter_by_action(
        PROFILE_REQUESTS.conform(requests), "save"
    )
    applied = warehouse.read(SAVE_LOG, matching=save_requests.select("request_id"))
    existing = warehouse.read(PROFILES, matching=save_requests.select("profile_id"))
    pending = save_requests.dropDuplicates(["request_id"]).join(
        applied, "request_id", "left_anti"
    )
    with_ids, last_id = _profile_ids(warehouse).number(
        profiles.resolve_saves(pending, existing)
    )
    resolved = with_ids.withColumn(
        "profile_id", F.expr("if(is_new, new_id, profile_id)")
    )

    upserts = materialize(profiles.saved_profiles(resolved))
    updated_ids = upserts.filter("NOT is_new").select("profile_id")
    skills = warehouse.read(SKILLS, matching=updated_ids)
    old_skills = join_dimension(
        skills, updated_ids, "profile_id", "left_semi", salt_by="skill_id"
    )
    skill_changes = _new_skills(warehouse, upserts).unionByName(
        old_skills.select("skill_id"), allowMissingColumns=True
    )
    warehouse.commit(
        append(SAVE_LOG, resolved),
        merge(PROFILES, upserts),
        merge(SKILLS, skill_changes, delete_when=F.isnull("profile_id")),
        marks={_LAST_ID_KEY: last_id},
    )
    return SAVE_LOG.conform(resolved)


def ensure_profiles(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create a profile and its skills for each requested display name that doesn't exist yet.

    Returns each request's `profile_id`. For profiles created by this run, `creator_id` identifies
    the request that created them.
    """
    warehouse.create_missing(PROFILES, SKILLS)
    ensure_requests = profiles.filter_by_action(
        PROFILE_REQUESTS.conform(requests), "ensure"
    )
    deduplicated = ensure_requests.drop("profile_id").dropDuplicates(["request_id"])
    with_ids, last_id = _profile_ids(warehouse).number(
        profiles.with_body_fields(deduplicated)
    )
    resolved = materialize(
        profiles.resolve_get_or_create(with_ids, warehouse.read(PROFILES))
    )
    created = resolved.filter("request_id = creator_id").selectExpr(
        "*", "ts AS created_at", "ts AS updated_at"
    )
    warehouse.commit(
        append(PROFILES, created),
        append(SKILLS, _new_skills(warehouse, created)),
        marks={_LAST_ID_KEY: last_id},
    )
    return resolved.select("request_id", "display_name", "profile_id", "creator_id")


def delete_profiles(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Cascade-delete profiles and their child rows in one commit, and return the deletion log.

    The tables are rewritten, so their live files contain no data from those profiles. Rows in the
    assistant's audit log are retained, with `profile_id` set to null.
    """
    requested_ids = profiles.filter_by_action(
        PROFILE_REQUESTS.conform(requests), "delete"
    ).select("profile_id")
    ids_to_delete = requested_ids.distinct().join(
        warehouse.read(PROFILES), "profile_id", "left_semi"
    )

    def find_child_rows(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return join_dimension(
            df, ids_to_delete, "profile_id", "left_semi", salt_by=table.id_column
        )

    deletions = {PROFILES: ids_to_delete} | {
        t: find_child_rows(t) for t in CHILD_TABLES if warehouse.exists(t)
    }
    if APPLICATIONS in deletions and warehouse.exists(INTERVIEW_NOTES):
        applications = deletions[APPLICATIONS].select("application_id", "profile_id")
        deletions[INTERVIEW_NOTES] = join_dimension(
            warehouse.read(INTERVIEW_NOTES),
            applications,
            "application_id",
            "inner",
            salt_by="note_id",
        )
    deletion_log = reduce(
        DataFrame.union,
        (_to_deletion_log(table, df) for table, df in deletions.items()),
    )
    report = warehouse.stage(replace(DELETED_ROWS, deletion_log))

    changes = [
        delete(table, _keys_to_delete(table, report.rows)) for table in deletions
    ]
    if warehouse.exists(TRACKED_ACTIONS):
        anonymized = find_child_rows(TRACKED_ACTIONS).withColumn(
            "profile_id", F.lit(None).cast(LONG)
        )
        changes.append(merge(TRACKED_ACTIONS, anonymized))
    warehouse.commit(
        report, *changes, marks={_LAST_ID_KEY: _profile_ids(warehouse).start - 1}
    )
    return report.rows.drop("job_id")


def _to_deletion_log(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{table.export_name}' AS table_name",
        f"{table.id_column} AS row_id",
        "profile_id",
        "job_id" if "job_id" in table.key else "string(NULL) AS job_id",
    )


def _keys_to_delete(table: Table, deletion_log: DataFrame) -> DataFrame:
    table_entries = deletion_log.filter(F.col("table_name") == table.export_name)
    return table_entries.withColumn(table.id_column, F.col("row_id"))
