"""Tests for batched tracker commands, checked against a sequential reference implementation."""

import json
import random

import pytest

from rolemill.operators.history import TRACKED_ACTIONS
from rolemill.plans import track
from rolemill.rules import STAGES
from rolemill.schemas import (
    APPLICATIONS,
    INTERVIEW_NOTES,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
    TRACKER_COMMANDS,
)
from tests.failures import stopping_at_commit
from tests.odd_tables import make_edge_case_tables
from tests.plans import count, plan_of, written_frames
from tests.rows import (
    EXTREME_LONGS,
    application,
    at_hour,
    command,
    collect_dicts,
    make_df,
    job,
    note,
    profile,
    values,
)

STATE_TABLES = (SAVED_JOBS, APPLICATIONS, INTERVIEW_NOTES)


def index_by_profile_and_job(rows: list[dict]) -> dict:
    """Index rows by (profile_id, job_id), dropping the leading ID and key columns."""
    return {
        (row["profile_id"], row["job_id"]): dict(list(row.items())[3:]) for row in rows
    }


def replay_sequentially(tables: dict) -> tuple[dict, dict, list]:
    """Apply all commands in order and return the bookmarks, applications and new notes."""
    bookmarks = index_by_profile_and_job(tables[SAVED_JOBS])
    applications = index_by_profile_and_job(tables[APPLICATIONS])
    notes = []
    jobs = {row["job_id"]: row for row in tables[SERVED_JOBS]}
    profile_ids = {row["profile_id"] for row in tables[PROFILES]}
    sorted_commands = sorted(
        {(row["ts"], row["seq"]): row for row in tables[TRACKER_COMMANDS]}.items()
    )
    for (ts, _), cmd in sorted_commands:
        is_web = cmd["channel"] != "agent"
        profile_id = cmd["profile_id"]
        key = (
            1 if profile_id is None or (is_web and profile_id < 1) else profile_id,
            cmd["job_id"],
        )
        stage = (cmd["stage"] or "").strip().lower()
        note_text = (cmd["note"] or "").strip()
        is_valid_key = key[0] in profile_ids and key[1] in jobs
        if cmd["action"] == "save" and is_valid_key:
            row = bookmarks.setdefault(key, {"notes": None})
            row["saved_at"] = ts
            if not is_web:
                row["notes"] = cmd["note"] or None
            elif cmd["note"] is not None:
                row["notes"] = cmd["note"]
        elif cmd["action"] == "stage" and is_valid_key and stage in STAGES:
            snapshot = {
                f"{field}_snapshot": jobs[key[1]][field]
                for field in ("company", "title")
            }
            row = applications.setdefault(
                key, {**snapshot, "created_at": ts, "follow_up_at": None}
            )
            row.update(snapshot if is_web else {}, stage=stage, updated_at=ts)
            row["follow_up_at"] = cmd["follow_up_at"] or row["follow_up_at"]
        elif cmd["action"] == "note" and note_text and key in applications:
            notes.append((*key, note_text, ts))
    return bookmarks, applications, sorted(notes)


def apply(warehouse, commands: list[dict]):
    return track.apply_commands(
        warehouse, make_df(warehouse.spark, TRACKER_COMMANDS, commands)
    )


@pytest.mark.parametrize("is_ordered", [True, False], ids=["in order", "shuffled"])
def test_overlapping_batches_match_sequential_replay(stocked, is_ordered):
    tables = make_edge_case_tables(seed=1)
    warehouse = stocked(tables)
    commands = random.Random(0).sample(
        tables[TRACKER_COMMANDS], len(tables[TRACKER_COMMANDS])
    )
    if is_ordered:
        commands.sort(key=lambda cmd: (cmd["ts"], cmd["seq"]))
    for start in range(0, len(commands), 200):
        apply(warehouse, commands[start : start + 250])

    bookmarks, applications, notes = replay_sequentially(tables)
    assert (
        index_by_profile_and_job(collect_dicts(warehouse.read(SAVED_JOBS))) == bookmarks
    )
    assert (
        index_by_profile_and_job(collect_dicts(warehouse.read(APPLICATIONS)))
        == applications
    )
    for table in (*STATE_TABLES, TRACKED_ACTIONS):
        ids = values(warehouse.read(table), table.id_column)
        assert len(set(ids)) == len(ids)
        assert set(ids) > {row[table.id_column] for row in tables.get(table, ())}
    if is_ordered:
        new_notes_df = warehouse.read(INTERVIEW_NOTES).filter(
            f"note_id >= {len(tables[INTERVIEW_NOTES])}"
        )
        joined_df = new_notes_df.join(
            warehouse.read(APPLICATIONS).drop("created_at"), "application_id"
        )
        assert values(joined_df, "profile_id job_id note_text created_at") == notes


@pytest.fixture
def tracker(stocked):
    initial_state = {
        APPLICATIONS: [application(1, 1, "b", follow_up_at=at_hour(50))],
        INTERVIEW_NOTES: [note(1, 1)],
    }
    return stocked(
        {SERVED_JOBS: [job("a"), job("b")], PROFILES: [profile()], **initial_state}
    )


def test_failed_batch_is_applied_exactly_once_on_retry(tracker):
    commands = [
        command(1, "note", note="too early"),
        command(2, "stage", stage=" Applied "),
        command(3, "note", note=" in time ", ts=at_hour(2)),
        command(4, "stage", "gone", stage="ghosted"),
        command(5, "save", "gone", profile_id=9),
        command(6, "save", profile_id=0, channel="agent"),
    ]
    with stopping_at_commit(1):
        apply(tracker, commands)
    assert values(tracker.read(APPLICATIONS), "job_id") == ["b"]

    apply(tracker, commands)
    assert apply(tracker, commands).isEmpty()
    assert values(tracker.read(INTERVIEW_NOTES), "note_text") == ["in time", "note 1"]
    assert values(tracker.read(track.REJECTED_COMMANDS), "seq error") == [
        (1, "no_application"),
        (4, "bad_stage"),
        (5, "unknown_job"),
        (6, "unknown_profile"),
    ]


def test_audit_log_records_point_in_time_row_state(tracker):
    commands = [
        command(1, "save", "b", channel="agent"),
        command(2, "stage", "b", channel="agent", stage="OFFER"),
        command(3, "stage", "b", stage="saved", follow_up_at=at_hour(60)),
        command(4, "note", "b", channel="agent", note=' said "yes" '),
    ]
    apply(tracker, commands)
    audit_rows = values(tracker.read(TRACKED_ACTIONS), "seq arguments result")
    key = {"profile_id": 1, "job_id": "b"}
    timestamps = {hour: at_hour(hour).isoformat() for hour in (1, 2, 4, 50)}
    assert [json.loads(arguments) for _, arguments, _ in audit_rows] == [
        {"job_id": "b", "notes": ""},
        {"job_id": "b", "stage": "offer"},
        {"job_id": "b"},
    ]
    assert [json.loads(result) for _, _, result in audit_rows] == [
        {**key, "notes": None, "saved_at": timestamps[1]},
        {
            **key,
            "stage": "offer",
            "follow_up_at": timestamps[50],
            "updated_at": timestamps[2],
        },
        {**key, "note_text": 'said "yes"', "created_at": timestamps[4]},
    ]


def test_saves_and_stage_changes_are_idempotent_without_command_log(spark, tracker):
    commands = [
        command(1, "save", note="x"),
        command(2, "save"),
        command(3, "stage", stage="offer"),
    ]
    commands_df = make_df(spark, TRACKER_COMMANDS, commands)
    states = []
    for _ in range(2):
        track.apply_saves(tracker, commands_df)
        track.apply_moves(tracker, commands_df)
        states.append(
            [values(tracker.read(t), " ".join(t.columns)) for t in STATE_TABLES]
        )
    assert states[0] == states[1]
    assert values(tracker.read(SAVED_JOBS), "notes saved_at") == [("x", at_hour(2))]


@pytest.mark.parametrize(
    ("action", "table"),
    [("save", SAVED_JOBS), ("stage", APPLICATIONS), ("note", INTERVIEW_NOTES)],
)
def test_new_rows_get_unique_ids_with_extreme_sequence_numbers(stocked, action, table):
    jobs = [job(str(seq)) for seq in EXTREME_LONGS]
    initial_state = {
        SAVED_JOBS: [{"saved_job_id": 1, "profile_id": 1, "job_id": "old"}],
        APPLICATIONS: [application(1, 1, "old")],
        INTERVIEW_NOTES: [note(1, 1)],
    }
    warehouse = stocked({SERVED_JOBS: jobs, PROFILES: [profile()], **initial_state})
    fields = {"stage": "offer", "note": "x", "channel": "agent"}
    commands = [
        command(0, action, "old" if action == "note" else str(seq), **fields)
        | {"seq": seq}
        for seq in EXTREME_LONGS
    ]
    apply(warehouse, commands[:2])
    apply(warehouse, commands)
    assert len(set(values(warehouse.read(table), table.id_column))) == 1 + len(commands)
    assert len(set(values(warehouse.read(TRACKED_ACTIONS), "action_id"))) == len(
        commands
    )


def test_apply_commands_shuffles_once_per_key_and_prunes_dedup_scan_by_seq(
    large_warehouse,
):
    commands_df = large_warehouse.read(TRACKER_COMMANDS)
    track.apply_commands(large_warehouse, commands_df.filter("seq < 100"), [])
    with written_frames() as written_dfs:
        track.apply_commands(large_warehouse, commands_df.filter("seq >= 100"), [])
    plan = plan_of(written_dfs[0])
    # One shuffle for each side of the three joins, on sequence number, job and profile.
    assert count("Exchange", plan) == 6
    assert "LessThanOrEqual(seq" in plan
