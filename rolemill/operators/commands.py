"""Validate tracker commands. Accepted commands are applied in (ts, seq) order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.channels import effective_profile_id
from rolemill.functions.text import is_blank, strip
from rolemill.operators.skew import join_dimension
from rolemill.rules import STAGES
from rolemill.schemas import PROFILE_JOB_KEY, TRACKER_COMMANDS

_WRITE_ERROR = f"""CASE
    WHEN action = 'note' THEN NULL
    WHEN action IS NULL OR action NOT IN ('save', 'stage') THEN 'unknown_action'
    WHEN action = 'stage' AND (stage IN {STAGES}) IS NOT TRUE THEN 'bad_stage'
    WHEN job_known IS NULL THEN 'unknown_job'
    WHEN profile_known IS NULL THEN 'unknown_profile'
END"""


def normalize_commands(commands: DataFrame) -> DataFrame:
    """Resolve each command's effective profile id, and strip and lowercase its stage."""
    stage = F.when(F.col("action") == "stage", F.lower(strip("stage")))
    return commands.withColumns({"profile_id": effective_profile_id(), "stage": stage})


def check_write_commands(
    commands: DataFrame, jobs: DataFrame, profiles: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Validate `normalize_commands` output, adding the job's `company` and `title` and any `error`.

    Notes depend on other commands and are validated by `check_note_commands`. As in
    `skew.join_dimension`, `sample_from` is a cheap-to-read approximation of `commands`.
    """
    served_jobs_df = jobs.selectExpr("job_id", "company", "title", "true AS job_known")
    known_profiles_df = profiles.selectExpr("profile_id", "true AS profile_known")
    with_job_df = join_dimension(
        commands, served_jobs_df, "job_id", salt_by="seq", sample_from=sample_from
    )
    return (
        join_dimension(
            with_job_df,
            known_profiles_df,
            "profile_id",
            salt_by="seq",
            sample_from=sample_from,
        )
        .withColumn("error", F.expr(_WRITE_ERROR))
        .selectExpr(*TRACKER_COMMANDS.columns, "company", "title", "error")
    )


def check_note_commands(checked_df: DataFrame, applications: DataFrame) -> DataFrame:
    """Validate the notes in `check_write_commands` output against the stored applications.

    A note requires an application that is already stored or is created by an earlier accepted
    stage change. It gets the stored `application_id`, or else the stage changes' id as `opened_as`.
    """
    stage_changes_df = accepted(checked_df, "stage").selectExpr(
        *PROFILE_JOB_KEY, "new_id", "struct(ts, seq) AS opening"
    )
    # Applications not created by a command have null ts and seq, which sort before any command.
    stored_df = applications.selectExpr(
        *PROFILE_JOB_KEY,
        "application_id",
        "struct(set_by.created.ts, set_by.created.seq) AS opening",
    )
    creation_events_df = (
        stage_changes_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(PROFILE_JOB_KEY)
        .agg(
            F.expr("min(opening) AS opening"),
            F.expr("min(application_id) AS application_id"),
            F.expr("min(new_id) AS opened_as"),
        )
    )
    error = F.when(is_blank("note"), "blank_note").when(
        F.expr("(opening < struct(ts, seq)) IS NOT TRUE"), "no_application"
    )
    return (
        join_dimension(
            checked_df.filter("action = 'note'"),
            creation_events_df,
            PROFILE_JOB_KEY,
            salt_by="seq",
        )
        .withColumn("error", error)
        .drop("opening")
    )


def accepted(checked_df: DataFrame, action: str) -> DataFrame:
    """Return the commands for `action` that passed validation."""
    return checked_df.filter(f"error IS NULL AND action = '{action}'")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the commands that failed validation, each with its `error`."""
    return checked_df.filter("error IS NOT NULL").selectExpr(
        *TRACKER_COMMANDS.columns, "error"
    )
