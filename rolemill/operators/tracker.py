"""Turn accepted commands into bookmarks, applications and notes.

Applying commands sequentially is equivalent to taking each field from the latest (or earliest)
command that sets it. A batch is therefore a single aggregation, which Spark combines map-side no
matter how many commands target a row. Stored rows record in `set_by` which command set each field,
so late-arriving or replayed commands are ordered correctly in any later batch. A row without that
metadata is treated as older than every command.

Every command carries an unused `new_id`. A new bookmark or application takes the minimum `new_id`
of its commands, and a note takes that of the command that added it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.functions.channels import IS_AGENT_CHANNEL
from rolemill.functions.text import strip
from rolemill.operators.commands import accepted
from rolemill.schemas import (
    APPLICATIONS,
    INTERVIEW_NOTES,
    LONG,
    PROFILE_JOB_KEY,
    SAVED_JOBS,
    STRING,
    TIMESTAMP,
    Table,
    struct_of,
)

# The agent channel cannot send null, so its empty note is stored as null.
STORED_NOTE = f"if({IS_AGENT_CHANNEL}, nullif(note, ''), note)"


@dataclass(frozen=True)
class _MergeRule:
    """A last-write-wins or first-write-wins rule for a group of stored columns.

    `values` maps each column to the SQL that derives it from a command. Among the commands that
    satisfy `applies`, the latest wins, or the earliest if `latest_wins` is false. Each candidate is
    a struct that begins with the command's (ts, seq), so candidates sort in command order.
    """

    name: str
    values: dict[str, str]
    applies: str = "true"
    latest_wins: bool = True

    def best_of_batch(self) -> Column:
        candidate_sql = self._contender("struct(ts, seq)", self.values)
        agg_fn = "max" if self.latest_wins else "min"
        return F.expr(
            f"{agg_fn}(if({self.applies}, {candidate_sql}, NULL)) AS _new_{self.name}"
        )

    def as_stored(self) -> str:
        stored_values = {column: column for column in self.values}
        return f"{self._contender(f'set_by.{self.name}', stored_values)} AS _old_{self.name}"

    def winner(self) -> str:
        merge_fn = "greatest" if self.latest_wins else "least"
        return f"{merge_fn}(_new_{self.name}, _old_{self.name}) AS {self.name}"

    @staticmethod
    def _contender(sort_key_sql: str, values: dict[str, str]) -> str:
        fields_sql = "".join(
            f", {value} AS {column}" for column, value in values.items()
        )
        return f"struct({sort_key_sql} AS stamp{fields_sql})"


_BOOKMARK_RULES = (
    _MergeRule("saved", {"saved_at": "ts"}),
    _MergeRule(
        "noted",
        {"notes": STORED_NOTE},
        applies=f"{IS_AGENT_CHANNEL} OR note IS NOT NULL",
    ),
)

SNAPSHOT_COLUMNS = {"company_snapshot": "company", "title_snapshot": "title"}
_APPLICATION_RULES = (
    _MergeRule("created", {"created_at": "ts", **SNAPSHOT_COLUMNS}, latest_wins=False),
    _MergeRule("moved", {"stage": "stage", "updated_at": "ts"}),
    _MergeRule(
        "reminded", {"follow_up_at": "follow_up_at"}, applies="follow_up_at IS NOT NULL"
    ),
    _MergeRule("refreshed", SNAPSHOT_COLUMNS, applies=f"NOT {IS_AGENT_CHANNEL}"),
)


def _with_set_by(table: Table, rules: tuple[_MergeRule, ...]) -> Table:
    sort_key_type = struct_of(ts=TIMESTAMP, seq=LONG)
    return table.widened(
        set_by=struct_of(**{rule.name: sort_key_type for rule in rules})
    )


TRACKED_BOOKMARKS = _with_set_by(SAVED_JOBS, _BOOKMARK_RULES)
TRACKED_APPLICATIONS = _with_set_by(APPLICATIONS, _APPLICATION_RULES)

# A note added by a command also stores that command's sequence number, profile and job.
TRACKED_NOTES = INTERVIEW_NOTES.widened(seq=LONG, profile_id=LONG, job_id=STRING)


def updated_bookmarks(existing: DataFrame, validated_commands: DataFrame) -> DataFrame:
    """Return the bookmarks to upsert for accepted save commands.

    A web save without a note keeps the existing note. An agent save always overwrites it.
    """
    merged = _merge_commands(
        existing, accepted(validated_commands, "save"), "saved_job_id", _BOOKMARK_RULES
    )
    return merged.selectExpr(
        "saved_job_id", *PROFILE_JOB_KEY, "noted.notes", "saved.saved_at", "set_by"
    )


def updated_applications(
    existing: DataFrame, validated_commands: DataFrame
) -> DataFrame:
    """Return the applications to upsert for accepted stage commands.

    A command with no follow-up keeps the existing one. Only web commands refresh company and title.
    """
    merged = _merge_commands(
        existing,
        accepted(validated_commands, "stage"),
        "application_id",
        _APPLICATION_RULES,
    )
    return merged.selectExpr(
        "application_id",
        *PROFILE_JOB_KEY,
        *(
            f"if(refreshed.stamp IS NULL, created.{c}, refreshed.{c}) AS {c}"
            for c in SNAPSHOT_COLUMNS
        ),
        "moved.stage",
        "reminded.follow_up_at",
        "created.created_at",
        "moved.updated_at",
        "set_by",
    )


def new_notes(validated_commands: DataFrame) -> DataFrame:
    """Return accepted notes with the id of their application, existing or created in this batch."""
    return accepted(validated_commands, "note").withColumns(
        {
            "note_id": F.col("new_id"),
            "application_id": F.coalesce("application_id", "opened_as"),
            "note_text": strip("note"),
            "created_at": F.col("ts"),
        }
    )


def _merge_commands(
    existing: DataFrame,
    commands: DataFrame,
    id_column: str,
    rules: tuple[_MergeRule, ...],
) -> DataFrame:
    """Return one row per profile and job in `commands`, with its id, merged values and `set_by`."""
    updates = commands.groupBy(PROFILE_JOB_KEY).agg(
        F.expr("min(new_id) AS new_id"), *(rule.best_of_batch() for rule in rules)
    )
    previous_state = existing.selectExpr(
        *PROFILE_JOB_KEY, id_column, *(rule.as_stored() for rule in rules)
    )
    sort_keys_sql = ", ".join(f"{rule.name}.stamp AS {rule.name}" for rule in rules)
    return (
        updates.join(previous_state, PROFILE_JOB_KEY, "left")
        .withColumn(id_column, F.coalesce(id_column, "new_id"))
        .selectExpr(id_column, *PROFILE_JOB_KEY, *(rule.winner() for rule in rules))
        .selectExpr("*", f"struct({sort_keys_sql}) AS set_by")
    )
