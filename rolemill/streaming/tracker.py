"""Streaming queries that process tracker commands.

Applications never expire and commands may arrive days late, so state is stored in warehouse tables
rather than in watermarked streaming state.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolemill import rules
from rolemill.operators.history import idle_periods
from rolemill.operators.skew import join_dimension
from rolemill.plans.track import (
    TRACKER_TABLES,
    accepted_moves,
    apply_commands,
    filter_unseen_commands,
)
from rolemill.schemas import LONG, PROFILE_JOB_KEY, STRING, TIMESTAMP, Table
from rolemill.sources.changes import append, merge
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming.runner import start, utc_now

_TRANSITION_FIELDS = dict(seq=LONG, profile_id=LONG, job_id=STRING, stage=STRING)
STAGE_MOVES = Table("stage_moves", dict(_TRANSITION_FIELDS, ts=TIMESTAMP), key=("seq",))
STALE_ALERTS = Table(
    "stale_alerts",
    dict(_TRANSITION_FIELDS, stale_from=TIMESTAMP, cleared_at=TIMESTAMP),
    key=("seq",),
)

_CHECKED_AT_KEY = "alerts_checked_at"


def track_commands(
    warehouse: Warehouse, commands: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply incoming bookmarks, stage transitions and notes exactly once, in the correct order."""
    warehouse.create_missing(*TRACKER_TABLES)

    def process_batch(batch_df: DataFrame) -> None:
        apply_commands(warehouse, batch_df)

    return start(
        commands, warehouse, "track_commands", process_batch, every=trigger_interval
    )


def start_stale_alerts_stream(
    warehouse: Warehouse,
    commands: DataFrame,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Maintain an alert for every active stage, past or current, that lasted more than a week."""
    warehouse.create_missing(STAGE_MOVES, STALE_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        update_alerts(warehouse, batch_df, clock())

    return start(
        commands, warehouse, "stale_alerts", process_batch, every=trigger_interval
    )


def update_alerts(warehouse: Warehouse, commands: DataFrame, now: datetime) -> None:
    """Re-evaluate applications with new transitions or that may be stale since the last check.

    A late-arriving transition can shorten an earlier idle period, so existing alerts may also be
    updated or deleted.
    """
    warehouse.create_missing(STAGE_MOVES)
    existing_df = warehouse.read(STAGE_MOVES)
    unseen_df = filter_unseen_commands(
        warehouse, commands.filter("action = 'stage'"), STAGE_MOVES
    )
    new_transitions = warehouse.stage(
        append(STAGE_MOVES, accepted_moves(warehouse, unseen_df))
    )

    checked_at = datetime.fromisoformat(
        warehouse.marks.get(_CHECKED_AT_KEY, now.isoformat())
    )
    stale_after = timedelta(days=rules.STALE_DAYS)
    affected_df = new_transitions.rows
    if checked_at < now:
        affected_df = affected_df.union(
            existing_df.filter(
                F.col("ts").between(checked_at - stale_after, now - stale_after)
            )
        )
    history_df = join_dimension(
        existing_df,
        affected_df.select(PROFILE_JOB_KEY).distinct(),
        PROFILE_JOB_KEY,
        "left_semi",
        salt_by="seq",
    )
    timelines_df = history_df.selectExpr("*", "true AS was_checked").unionByName(
        new_transitions.rows.selectExpr("*", "false AS was_checked")
    )
    updates_df = idle_periods(timelines_df, now).filter("went_stale OR was_checked")
    alert_changes = merge(STALE_ALERTS, updates_df, delete_when=~F.col("went_stale"))
    warehouse.commit(
        new_transitions, alert_changes, marks={_CHECKED_AT_KEY: now.isoformat()}
    )
