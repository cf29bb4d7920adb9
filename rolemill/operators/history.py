"""Replay accepted commands in order to build application history, idle periods and audit logs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.channels import IS_AGENT_CHANNEL
from rolemill.functions.json_values import to_json_object
from rolemill.functions.text import or_empty, strip
from rolemill.functions.times import iso_text, add_days
from rolemill.operators import windows
from rolemill.operators.commands import accepted
from rolemill.operators.tracker import SNAPSHOT_COLUMNS, STORED_NOTE
from rolemill.schemas import AGENT_ACTION_LOG, LONG, PROFILE_JOB_KEY

# The action log plus the sequence number of the command that created each action.
TRACKED_ACTIONS = AGENT_ACTION_LOG.widened(seq=LONG)

_MOVE_COLUMNS = [
    "seq",
    "ts",
    "channel",
    *PROFILE_JOB_KEY,
    "stage",
    "follow_up_at",
    "company",
    "title",
]

# Sentinel sort key that orders a stored application before all commands.
_LONG_MIN = -(2**63)


def _order_moves(moves: DataFrame) -> windows.OrderedGroups:
    sort_keys = [
        F.coalesce(key, F.lit(_LONG_MIN)) for key in (F.unix_micros("ts"), F.col("seq"))
    ]
    return windows.OrderedGroups(moves, PROFILE_JOB_KEY, sort_keys)


def application_history(
    applications: DataFrame, moves: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return one row per accepted stage move, with the application's state before and after it.

    `sample_from` is an optional cheaper DataFrame with roughly the same commands, used to detect
    hot keys.
    """
    ordered_groups = _order_moves(moves if sample_from is None else sample_from)
    return _replay_moves(
        applications, moves.selectExpr(*_MOVE_COLUMNS).distinct(), ordered_groups
    )


def _replay_moves(
    applications: DataFrame,
    moves: DataFrame,
    ordered_groups: windows.OrderedGroups,
    *passthrough_columns: str,
) -> DataFrame:
    """Replay moves in a single window, treating each stored application row as the first event."""
    events = moves.selectExpr(
        "*", "ts AS created_at", "ts AS updated_at", "struct(company, title) AS names"
    ).unionByName(
        applications.withColumnsRenamed(SNAPSHOT_COLUMNS).selectExpr(
            "*", "struct(company, title) AS names"
        ),
        allowMissingColumns=True,
    )
    replayed = ordered_groups.measure(
        events,
        move_number=windows.running_count(F.col("seq")),
        opened_at=windows.first_value(F.col("created_at")),
        previous=windows.last_before(F.struct("stage", "updated_at")),
        earlier_follow_up=windows.last_before(F.col("follow_up_at")),
        earlier_names=windows.last_before(
            F.expr(f"if({IS_AGENT_CHANNEL}, NULL, names)")
        ),
    )
    names_sql = f"if({IS_AGENT_CHANNEL}, coalesce(earlier_names, names), names)"
    return replayed.filter("seq IS NOT NULL").selectExpr(
        "seq",
        *PROFILE_JOB_KEY,
        "int(move_number) AS move_number",
        "previous.stage AS previous_stage",
        "previous.updated_at AS previous_updated_at",
        "stage",
        "coalesce(follow_up_at, earlier_follow_up) AS follow_up_at",
        *(
            f"{names_sql}.{name} AS {snapshot}"
            for snapshot, name in SNAPSHOT_COLUMNS.items()
        ),
        "opened_at AS created_at",
        "updated_at",
        *passthrough_columns,
    )


def idle_periods(
    moves: DataFrame, as_of: datetime, days: int = rules.STALE_DAYS
) -> DataFrame:
    """Add `stale_from`, `cleared_at` (the next move's time) and `went_stale` to each stage move."""
    exceeds_threshold = F.coalesce("cleared_at", F.lit(as_of)) > F.col("stale_from")
    return (
        _order_moves(moves)
        .measure(moves, cleared_at=windows.next_value(F.col("ts")))
        .withColumn("stale_from", add_days("ts", days))
        .withColumn(
            "went_stale", F.col("stage").isin(*rules.ACTIVE_STAGES) & exceeds_threshold
        )
    )


def audit_rows(applications: DataFrame, checked_commands: DataFrame) -> DataFrame:
    """Return one audit row per accepted agent command, with its tool, arguments and written row.

    `checked_commands` must be deduplicated, and `applications` must hold the state before any of
    the commands were applied.
    """
    moves = accepted(checked_commands, "stage").selectExpr(*_MOVE_COLUMNS, "new_id")
    save_actions = _to_action_log_rows(
        accepted(checked_commands, "save"),
        "save_job",
        arguments={"notes": or_empty("note")},
        result={"notes": F.expr(STORED_NOTE), "saved_at": iso_text("ts")},
    )
    states = _replay_moves(
        applications, moves, _order_moves(moves), "channel", "new_id"
    )
    move_actions = _to_action_log_rows(
        states.withColumnRenamed("updated_at", "ts"),
        "move_application",
        arguments={"stage": F.col("stage")},
        result={
            "stage": F.col("stage"),
            "follow_up_at": iso_text("follow_up_at"),
            "updated_at": iso_text("ts"),
        },
    )
    note_actions = _to_action_log_rows(
        accepted(checked_commands, "note"),
        "add_interview_note",
        arguments={},
        result={"note_text": strip("note"), "created_at": iso_text("ts")},
    )
    return reduce(DataFrame.union, (save_actions, move_actions, note_actions))


def _to_action_log_rows(
    commands: DataFrame,
    tool: str,
    arguments: dict[str, Column],
    result: dict[str, Column],
) -> DataFrame:
    profile_id, job_id = map(F.col, PROFILE_JOB_KEY)
    return commands.filter(IS_AGENT_CHANNEL).select(
        F.col("new_id").alias("action_id"),
        "seq",
        profile_id,
        F.lit(tool).alias("tool_name"),
        to_json_object(job_id=job_id, **arguments).alias("arguments"),
        to_json_object(profile_id=profile_id, job_id=job_id, **result).alias("result"),
        F.col("ts").alias("created_at"),
    )
