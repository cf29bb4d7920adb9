"""Views of candidates' applications. Rankings are never truncated, regardless of profile size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.text import first_non_empty, or_empty, text_array
from rolemill.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    add_days,
    utc_week_start,
    whole_days_between,
)
from rolemill.operators import windows
from rolemill.operators.skew import join_dimension
from rolemill.schemas import PROFILE_JOB_KEY
from rolemill.sources.scratch import materialize

_SNAPSHOT_NAMES = {"company_snapshot": "company", "title_snapshot": "title"}
_IS_ACTIVE = f"stage IN {rules.ACTIVE_STAGES}"


def _order_by_update_time(
    applications: DataFrame, *group_cols: str, latest_first: bool
) -> windows.OrderedGroups:
    updated_micros = F.unix_micros("updated_at")
    sort_keys = [
        -updated_micros if latest_first else updated_micros,
        F.col("application_id"),
    ]
    return windows.OrderedGroups(applications, group_cols, sort_keys)


def listed(applications: DataFrame) -> DataFrame:
    """Return every application with its `list_rank` within the profile, latest update first."""
    groups = _order_by_update_time(applications, "profile_id", latest_first=True)
    ranked_df = groups.measure(applications, list_rank=windows.running_count())
    return ranked_df.withColumnsRenamed(_SNAPSHOT_NAMES)


def find_stale_applications(
    applications: DataFrame, as_of: datetime, days: int = rules.STALE_DAYS
) -> DataFrame:
    """Return active applications not updated for over `days`, with `days_stale` and `stale_rank`."""
    as_of_col = F.lit(as_of)
    cutoff = add_days(as_of_col, -min(max(days, 1), rules.MAX_STALE_DAYS))
    stale_df = applications.filter(_IS_ACTIVE).filter(F.col("updated_at") < cutoff)
    return (
        _order_by_update_time(stale_df, "profile_id", latest_first=False)
        .measure(stale_df, stale_rank=windows.running_count())
        .withColumn("days_stale", whole_days_between("updated_at", as_of_col))
        .withColumnsRenamed(_SNAPSHOT_NAMES)
    )


def board(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per card on each profile's board, plus a slot 0 row for each empty stage."""
    group_cols = ["profile_id", "stage"]
    visible_df = applications.filter(f"stage IN {rules.BOARD_STAGES}").select(
        *group_cols,
        "application_id",
        "updated_at",
        or_empty("company_snapshot").alias("company"),
        F.coalesce(first_non_empty("title_snapshot"), "job_id").alias("title"),
    )
    profile_ids_df = profiles.select("profile_id")
    matched_df = join_dimension(
        visible_df, profile_ids_df, "profile_id", "left_semi", salt_by="application_id"
    )
    cards_df = _order_by_update_time(
        visible_df, *group_cols, latest_first=True
    ).measure(
        matched_df, slot=windows.running_count(), stage_count=windows.group_size()
    )
    stages = text_array(rules.BOARD_STAGES)
    empty_stages_df = (
        profile_ids_df.withColumn("stage", F.explode(stages))
        .join(visible_df.select(group_cols).distinct(), group_cols, "left_anti")
        .selectExpr(*group_cols, "0L AS slot", "0L AS stage_count")
    )
    board_df = cards_df.drop("updated_at").unionByName(
        empty_stages_df, allowMissingColumns=True
    )
    return board_df.withColumn("stage_order", F.array_position(stages, F.col("stage")))


def find_due_follow_ups(
    applications: DataFrame, notes: DataFrame, jobs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active applications due for follow-up, with their latest note and `job_served` flag."""
    as_of_col = F.lit(as_of)
    due_df = applications.filter(_IS_ACTIVE).filter(F.col("follow_up_at") <= as_of_col)
    note_summary_df = notes.groupBy("application_id").agg(
        F.expr("count(*) AS note_count"),
        F.expr("max_by(note_text, struct(created_at, note_id)) AS last_note"),
    )
    served_jobs_df = jobs.selectExpr("job_id", "true AS job_served")
    return (
        join_dimension(due_df, served_jobs_df, "job_id", salt_by="application_id")
        .join(note_summary_df, "application_id", "left")
        .withColumn("days_overdue", whole_days_between("follow_up_at", as_of_col))
        .fillna({"job_served": False, "note_count": 0})
    )


def _ever_reached(*stages: str) -> Column:
    return F.bool_or(F.col("stage").isin(*stages))


def build_cohort_funnel(applications: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Count stored and new applications per weekly cohort by the stages they ever reached."""
    # Stored rows have no command order, so they get null ts and seq, which sort before any command.
    stored_df = applications.selectExpr(
        *PROFILE_JOB_KEY, "stage", "created_at", "NULL AS ts", "NULL AS seq"
    )
    progress_df = (
        stored_df.union(
            stage_changes.selectExpr(
                *PROFILE_JOB_KEY, "stage", "ts AS created_at", "ts", "seq"
            )
        )
        .groupBy(PROFILE_JOB_KEY)
        .agg(
            F.expr("min_by(created_at, struct(ts, seq)) AS created_at"),
            F.expr("max_by(stage, struct(ts, seq)) AS final_stage"),
            _ever_reached("applied", "interviewing", "offer").alias("has_applied"),
            _ever_reached("interviewing", "offer").alias("has_interviewed"),
            _ever_reached("offer").alias("has_offer"),
        )
    )
    return (
        progress_df.groupBy(utc_week_start("created_at").alias("cohort_week"))
        .agg(
            F.expr("count(*) AS tracked"),
            F.expr("count_if(has_applied) AS applied"),
            F.expr("count_if(has_interviewed) AS interviewed"),
            F.expr("count_if(has_offer) AS offered"),
            F.expr("count_if(final_stage = 'rejected') AS rejected"),
            F.expr("count_if(final_stage = 'withdrawn') AS withdrawn"),
        )
        .selectExpr("*", "try_divide(offered, applied) AS offer_rate")
    )


def summarize_transitions(history: DataFrame) -> DataFrame:
    """Compute the count, share, and mean and exact median wait time of each stage transition.

    All rows fall into a few stage pairs, so the median is derived from a distributed ranking.
    Spark's built-in exact median would collect each pair's wait times in a single task.
    """
    transition_cols = ["from_stage", "to_stage"]
    wait_times_df = materialize(
        history.select(
            F.expr("coalesce(previous_stage, 'none') AS from_stage"),
            F.col("stage").alias("to_stage"),
            micros_between("previous_updated_at", "updated_at").alias("wait"),
            "seq",
            *PROFILE_JOB_KEY,
        )
    )
    groups = windows.OrderedGroups(
        wait_times_df, transition_cols, [F.expr("coalesce(wait, 0)"), F.col("seq")]
    )
    ranked_df = groups.measure(
        wait_times_df, place=windows.running_count(), size=windows.group_size()
    )
    hours_expr = f"wait / {MICROS_PER_HOUR}"
    return (
        ranked_df.groupBy(transition_cols)
        .agg(
            F.expr("count(*) AS moves"),
            F.count_distinct(*PROFILE_JOB_KEY).alias("applications"),
            F.expr(f"avg({hours_expr}) AS mean_hours"),
            F.expr(
                f"avg(if(abs(2 * place - size - 1) <= 1, {hours_expr}, NULL)) AS median_hours"
            ),
        )
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_stage")),
        )
    )


def build_tracker_state(
    bookmarks: DataFrame, applications: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return one row per profile and job with a bookmark or application, plus its note count."""
    note_counts_df = notes.groupBy("application_id").agg(
        F.expr("count(*) AS note_count")
    )
    saved_df = bookmarks.selectExpr(
        *PROFILE_JOB_KEY, "notes AS bookmark_notes", "saved_at"
    )
    tracked_df = applications.join(note_counts_df, "application_id", "left")
    return saved_df.join(tracked_df, PROFILE_JOB_KEY, "full").fillna({"note_count": 0})
