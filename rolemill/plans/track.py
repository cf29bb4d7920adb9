"""Apply batches of tracker commands to the stored bookmarks, applications and notes."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators import commands as checks
from rolemill.operators import history, tracker
from rolemill.operators.history import TRACKED_ACTIONS
from rolemill.operators.ids import IdRange
from rolemill.operators.tracker import (
    TRACKED_APPLICATIONS,
    TRACKED_BOOKMARKS,
    TRACKED_NOTES,
)
from rolemill.schemas import (
    AGENT_ACTION_LOG,
    APPLICATIONS,
    INTERVIEW_NOTES,
    LONG,
    PROFILE_JOB_KEY,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
    TRACKER_COMMANDS,
    Table,
)
from rolemill.sources.changes import TableChange, append, merge
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

REJECTED_COMMANDS = "rejected_commands"
TRACKER_TABLES = (SAVED_JOBS, APPLICATIONS, INTERVIEW_NOTES, AGENT_ACTION_LOG)

# Sequence numbers of all processed commands, whether applied or rejected.
SEEN_COMMANDS = Table("seen_commands", dict(seq=LONG))

_LAST_ID_KEY = "last_tracker_id"


class CommandBatch:
    """State shared by the effects of a command batch. Properties are computed lazily.

    `writes` is the output of `check_write_commands`, which is sufficient for saves and stage
    transitions. It is materialized with an unused `new_id` per command, so that all effects use
    the same IDs for new rows.
    """

    def __init__(
        self, warehouse: Warehouse, commands: DataFrame, writes: DataFrame
    ) -> None:
        self.warehouse = warehouse
        self.commands = commands
        self.writes, self.last_id = _unused_ids(warehouse).number(writes)

    @cached_property
    def checked(self) -> DataFrame:
        """All validated commands, including notes, with their `error` column."""
        notes = materialize(checks.check_note_commands(self.writes, self.applications))
        other_commands = self.writes.filter("NOT action <=> 'note'")
        return other_commands.unionByName(
            notes.filter("action = 'note'"), allowMissingColumns=True
        )

    @cached_property
    def bookmarks(self) -> DataFrame:
        """The stored bookmarks referenced by the commands. May include other rows."""
        return _read_referenced_rows(
            self.commands, self.warehouse, TRACKED_BOOKMARKS, PROFILE_JOB_KEY
        )

    @cached_property
    def applications(self) -> DataFrame:
        """The stored applications referenced by the commands. May include other rows."""
        return _read_referenced_rows(
            self.commands, self.warehouse, TRACKED_APPLICATIONS, PROFILE_JOB_KEY
        )

    def commit(self, *changes: TableChange) -> None:
        """Commit the changes together with the high-water mark of allocated IDs."""
        self.warehouse.commit(*changes, marks={_LAST_ID_KEY: self.last_id})


Effect = Callable[[CommandBatch], TableChange]


def save_bookmarks(batch: CommandBatch) -> TableChange:
    """Upsert bookmarks for accepted save commands."""
    return merge(
        TRACKED_BOOKMARKS, tracker.updated_bookmarks(batch.bookmarks, batch.writes)
    )


def move_applications(batch: CommandBatch) -> TableChange:
    """Upsert applications for accepted stage transitions."""
    updates = tracker.updated_applications(batch.applications, batch.writes)
    return merge(TRACKED_APPLICATIONS, updates)


def append_notes(batch: CommandBatch) -> TableChange:
    """Append accepted notes to their applications."""
    return append(TRACKED_NOTES, tracker.new_notes(batch.checked))


def log_agent_actions(batch: CommandBatch) -> TableChange:
    """Append the agent's accepted commands to its audit log."""
    return append(
        TRACKED_ACTIONS, history.audit_rows(batch.applications, batch.checked)
    )


def report_rejected(batch: CommandBatch) -> TableChange:
    """Append rejected commands with their validation errors."""
    return append(REJECTED_COMMANDS, checks.rejected(batch.checked))


ALL_EFFECTS = (
    save_bookmarks,
    move_applications,
    append_notes,
    log_agent_actions,
    report_rejected,
)


def apply_commands(
    warehouse: Warehouse, commands: DataFrame, effects: Sequence[Effect] = ALL_EFFECTS
) -> DataFrame:
    """Apply unprocessed commands and return them with their validation results.

    All table changes are committed atomically with the processed-command log, so batches can be
    replayed, overlap or arrive late without applying any command twice. To maintain only a subset
    of the tables, pass their `effects`, which must be the same on every run for that warehouse.
    """
    warehouse.create_missing(*TRACKER_TABLES, SEEN_COMMANDS)
    normalized = checks.normalize_commands(TRACKER_COMMANDS.conform(commands))
    batch = CommandBatch(
        warehouse,
        normalized,
        _checked_writes(
            warehouse, filter_unseen_commands(warehouse, normalized), normalized
        ),
    )
    batch.commit(
        append(SEEN_COMMANDS, batch.writes), *(effect(batch) for effect in effects)
    )
    return batch.checked


def filter_unseen_commands(
    tables: Tables, commands: DataFrame, log_table: Table = SEEN_COMMANDS
) -> DataFrame:
    """Deduplicate commands by `seq` and drop those already in the log.

    Only log files that overlap the batch's `seq` range are read, so the cost per batch doesn't
    grow with the log.
    """
    deduplicated = commands.dropDuplicates(["seq"])
    if not tables.is_written(log_table):
        return deduplicated
    min_seq, max_seq = commands.selectExpr("min(seq)", "max(seq)").first()
    seen_in_range = tables.read(log_table).filter(
        F.col("seq").between(min_seq, max_seq)
    )
    return deduplicated.join(seen_in_range, "seq", "left_anti")


def apply_saves(warehouse: Warehouse, commands: DataFrame) -> None:
    """Apply only save commands. They are idempotent, so they aren't logged as processed."""
    _apply_idempotent(warehouse, commands.filter("action = 'save'"), save_bookmarks)


def apply_moves(warehouse: Warehouse, commands: DataFrame) -> None:
    """Apply only stage transitions. They are idempotent, so they aren't logged as processed."""
    _apply_idempotent(warehouse, commands.filter("action = 'stage'"), move_applications)


def accepted_moves(tables: Tables, commands: DataFrame) -> DataFrame:
    """Return stage transitions that are valid against the stored tables, keeping duplicates."""
    normalized = checks.normalize_commands(commands.filter("action = 'stage'"))
    return checks.accepted(_checked_writes(tables, normalized, normalized), "stage")


def _apply_idempotent(
    warehouse: Warehouse, commands: DataFrame, effect: Effect
) -> None:
    warehouse.create_missing(*TRACKER_TABLES)
    normalized = checks.normalize_commands(TRACKER_COMMANDS.conform(commands))
    batch = CommandBatch(
        warehouse, normalized, _checked_writes(warehouse, normalized, normalized)
    )
    batch.commit(effect(batch))


def _unused_ids(warehouse: Warehouse) -> IdRange:
    # An orphaned note may still reference a deleted application, so that ID must not be reused.
    id_columns = [
        *((t, t.id_column) for t in TRACKER_TABLES),
        (INTERVIEW_NOTES, "application_id"),
    ]
    existing_ids = (
        warehouse.read(t).select(name)
        for t, name in id_columns
        if warehouse.is_written(t)
    )
    return IdRange.unused_by(*existing_ids, above=warehouse.marks.get(_LAST_ID_KEY, 0))


def _checked_writes(
    tables: Tables, commands: DataFrame, all_commands: DataFrame
) -> DataFrame:
    jobs = _read_referenced_rows(all_commands, tables, SERVED_JOBS, ["job_id"])
    profiles = _read_referenced_rows(all_commands, tables, PROFILES, ["profile_id"])
    return checks.check_write_commands(
        commands, jobs, profiles, sample_from=all_commands
    )


def _read_referenced_rows(
    commands: DataFrame, tables: Tables, table: Table, key_columns: list[str]
) -> DataFrame:
    return tables.read(table, matching=commands.selectExpr(*key_columns))
