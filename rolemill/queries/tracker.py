"""Queries that validate and apply tracker commands and report on the resulting stage transitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.operators import applications, history
from rolemill.operators.commands import normalize_commands
from rolemill.operators.history import TRACKED_ACTIONS
from rolemill.operators.skew import join_dimension
from rolemill.operators.tracker import TRACKED_NOTES
from rolemill.plans import track
from rolemill.queries.common import PERIOD_END, select_flattened
from rolemill.schemas import (
    APPLICATIONS,
    INTERVIEW_NOTES,
    PROFILE_JOB_KEY,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
    TRACKER_COMMANDS,
    Table,
)
from rolemill.sources.inputs import open_tables, create_working_copy
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming import tracker as streams
from rolemill.streaming.runner import replay

_STATE = (SAVED_JOBS, APPLICATIONS, INTERVIEW_NOTES)


def _apply_effect_to_copy(
    tables: Tables, effect: track.Effect, *state_tables: Table, target: str | None
) -> Warehouse:
    """Apply one effect for all commands to a working copy of the tables and return the copy."""
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, *state_tables, target=target
    )
    track.apply_commands(warehouse, tables.read(TRACKER_COMMANDS), [effect])
    return warehouse


def _accepted_transitions(tables: Tables) -> DataFrame:
    return track.accepted_moves(tables, tables.read(TRACKER_COMMANDS))


def _build_history(tables: Tables) -> DataFrame:
    stage_commands = normalize_commands(
        tables.read(TRACKER_COMMANDS).filter("action = 'stage'")
    )
    return history.application_history(
        tables.read(APPLICATIONS), _accepted_transitions(tables), stage_commands
    )


def validate_commands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each command's validation status and error, and write out the rejected commands."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, APPLICATIONS, target=target
    )
    commands = tables.read(TRACKER_COMMANDS)
    return track.apply_commands(
        warehouse, commands, [track.report_rejected]
    ).selectExpr(
        "seq",
        "profile_id",
        "error IS NULL AS accepted",
        "error",
        "if(error IS NULL, stage, NULL) AS stage",
    )


def save_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all accepted save commands and return the saved jobs."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, SAVED_JOBS, target=target
    )
    track.apply_saves(warehouse, tables.read(TRACKER_COMMANDS))
    return select_flattened(
        warehouse.read(SAVED_JOBS), "profile_id job_id saved_job_id notes saved_at"
    )


def move_applications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all accepted stage transitions and return the applications."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, APPLICATIONS, INTERVIEW_NOTES, target=target
    )
    track.apply_moves(warehouse, tables.read(TRACKER_COMMANDS))
    return select_flattened(
        warehouse.read(APPLICATIONS),
        "profile_id job_id application_id company_snapshot title_snapshot stage follow_up_at"
        " created_at updated_at",
    )


def append_notes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the accepted notes and return all notes with their application's profile and job IDs."""
    tables = open_tables(spark, data_dir)
    warehouse = _apply_effect_to_copy(
        tables, track.append_notes, APPLICATIONS, INTERVIEW_NOTES, target=target
    )
    application_keys = tables.read(APPLICATIONS).select(
        "application_id", F.struct(*PROFILE_JOB_KEY).alias("owner")
    )
    notes = join_dimension(
        warehouse.read(TRACKED_NOTES),
        application_keys,
        "application_id",
        salt_by="note_id",
    )
    return notes.selectExpr(
        "seq IS NOT NULL AS is_new",
        "coalesce(seq, note_id) AS ref_id",
        "application_id",
        *(f"coalesce({name}, owner.{name}) AS {name}" for name in PROFILE_JOB_KEY),
        "note_text",
        "created_at",
    )


def audit_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each agent write with its tool, arguments and result, extracting the main JSON fields."""
    tables = open_tables(spark, data_dir)
    warehouse = _apply_effect_to_copy(
        tables, track.log_agent_actions, APPLICATIONS, target=target
    )
    return (
        warehouse.read(TRACKED_ACTIONS)
        .withColumn(
            "given",
            F.from_json("arguments", "job_id string, notes string, stage string"),
        )
        .selectExpr(
            "seq",
            "profile_id",
            "tool_name",
            "arguments",
            "result",
            "given.job_id AS arg_job_id",
            "given.notes AS arg_notes",
            "given.stage AS arg_stage",
            "to_timestamp_ltz(get_json_object(result, '$.follow_up_at')) AS result_follow_up_at",
            "created_at",
        )
    )


def apply_tracker_commands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all commands to the tracker tables and return the state per (profile, job) pair."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, *_STATE, target=target
    )
    track.apply_commands(warehouse, tables.read(TRACKER_COMMANDS))
    return select_flattened(
        applications.build_tracker_state(*map(warehouse.read, _STATE)),
        "profile_id job_id bookmark_notes saved_at stage follow_up_at updated_at note_count",
    )


def application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's state before and after every accepted stage transition."""
    return _build_history(open_tables(spark, data_dir)).drop("channel")


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application funnel (tracked, applied, interviewed, offered) by weekly cohort."""
    tables = open_tables(spark, data_dir)
    return applications.build_cohort_funnel(
        tables.read(APPLICATIONS), _accepted_transitions(tables)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and time in the previous stage for each pair of stages."""
    transitions = applications.summarize_transitions(
        _build_history(open_tables(spark, data_dir))
    )
    return select_flattened(
        transitions,
        "from_stage to_stage moves applications share mean_hours median_hours",
    )


def stream_tracker(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all commands, possibly out of order, and return the saved jobs and applications."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(
        tables, SERVED_JOBS, PROFILES, *_STATE, target=target
    )
    command_stream = replay(tables, TRACKER_COMMANDS, warehouse)
    streams.track_commands(warehouse, command_stream).awaitTermination()
    return select_flattened(
        applications.build_tracker_state(*map(warehouse.read, _STATE)),
        "profile_id job_id bookmark_notes saved_at company_snapshot title_snapshot stage"
        " follow_up_at created_at updated_at",
    )


def stream_stale_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Stream all commands and return the alerts for stale applications."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, SERVED_JOBS, PROFILES, target=target)
    command_stream = replay(tables, TRACKER_COMMANDS, warehouse)
    query = streams.start_stale_alerts_stream(
        warehouse, command_stream, clock=lambda: as_of
    )
    query.awaitTermination()
    return warehouse.read(streams.STALE_ALERTS)
