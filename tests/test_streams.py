"""Tests that each stream recovers from a failed second micro-batch and matches the batch job."""

from datetime import datetime

import pytest

from rolemill.operators.applications import build_tracker_state
from rolemill.operators.history import TRACKED_ACTIONS
from rolemill.plans.embed import EmbeddingModel
from rolemill.plans.ingest import UNREADABLE_RESPONSES
from rolemill.queries import (
    curation_sql,
    embedding_sql,
    feeds_sql,
    search_sql,
    tracker_sql,
)
from rolemill.queries.common import PERIOD_END, select_flattened
from rolemill.schemas import (
    APPLICATIONS,
    FEED_PAYLOADS,
    GOLD,
    INTERVIEW_NOTES,
    JOB_EMBEDDINGS,
    PROFILES,
    RAW_POSTINGS,
    SAVED_JOBS,
    SEARCH_REQUESTS,
    SERVED_JOBS,
    TRACKER_COMMANDS,
)
from rolemill.streaming import feeds, tracker, vectors
from rolemill.streaming.runner import read_stream, replay
from tests.failures import stopping_at_commit
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    at_hour,
    command,
    make_df,
    job,
    profile,
    values,
    write_file,
    write_tables,
)
from tests.sql import assert_same_rows, run_sql

TABLES = make_edge_case_tables(seed=2)


@pytest.fixture
def warehouse(stocked):
    return stocked(TABLES)


@pytest.fixture
def agrees(tmp_path):
    data_dir = write_tables(tmp_path / "tables", TABLES)
    return lambda df, reference_sql: assert_same_rows(
        df.toArrow(), run_sql(reference_sql, data_dir)
    )


@pytest.fixture
def interrupted(spark, tmp_path):
    """Stream a table in three micro-batches, failing around the second commit and restarting."""

    def run_with_restart(table, start_query, after_commit: bool = True) -> None:
        for n in range(3):
            write_file(tmp_path / f"arrivals/{n}.parquet", table, TABLES[table][n::3])
        stream_df = read_stream(
            spark, table, str(tmp_path / "arrivals"), files_per_batch=1
        )
        with stopping_at_commit(2, after_commit):
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run_with_restart


@pytest.mark.parametrize("after_commit", [False, True])
def test_responses_are_ingested_into_bronze_exactly_once(
    warehouse, interrupted, agrees, after_commit
):
    interrupted(
        FEED_PAYLOADS,
        lambda df: feeds.ingest_responses(warehouse, df, "run"),
        after_commit,
    )
    agrees(warehouse.read(feeds.BRONZE_WITH_LINEAGE), feeds_sql.STREAM_FEED_INGEST)
    failed_sql = f"SELECT payload_id, status FROM ({feeds_sql.READ_FEED_PAYLOADS}) WHERE status != 'ok'"
    agrees(warehouse.read(UNREADABLE_RESPONSES), failed_sql)


@pytest.mark.parametrize("after_commit", [False, True])
def test_late_responses_are_aggregated_by_event_hour(
    warehouse, interrupted, agrees, after_commit
):
    interrupted(
        FEED_PAYLOADS,
        lambda df: feeds.start_feed_health_stream(warehouse, df),
        after_commit,
    )
    agrees(warehouse.read(feeds.FEED_HEALTH), feeds_sql.STREAM_FEED_HEALTH)


def test_streaming_gold_table_matches_batch_result(warehouse, interrupted, agrees):
    interrupted(RAW_POSTINGS, lambda df: feeds.curate_arrivals(warehouse, df, "run-1"))
    agrees(
        select_flattened(warehouse.read(GOLD), " ".join(GOLD.columns)),
        curation_sql.GOLD_POSTINGS,
    )


def test_incoming_jobs_are_embedded_exactly_once(warehouse, interrupted, agrees):
    def start_query(stream_df):
        return vectors.embed_arrivals(
            warehouse, stream_df, EmbeddingModel("enc-v2"), clock=lambda: at_hour(7)
        )

    interrupted(SERVED_JOBS, start_query)
    embeddings_df = warehouse.read(JOB_EMBEDDINGS)
    agrees(
        embeddings_df.filter(embeddings_df.created_at == at_hour(7)),
        embedding_sql.PENDING_CHUNKS,
    )
    assert len(set(values(embeddings_df, "embedding_id"))) == embeddings_df.count()


def test_standing_searches_process_every_micro_batch(warehouse, interrupted, agrees):
    def start_query(stream_df):
        requests_df = warehouse.read(SEARCH_REQUESTS)
        return vectors.start_standing_searches_stream(
            warehouse, stream_df, requests_df, "enc-v2"
        )

    interrupted(JOB_EMBEDDINGS, start_query)
    agrees(
        warehouse.read(vectors.STANDING_MATCHES), search_sql.STREAM_STANDING_SEARCHES
    )


def test_tracker_handles_late_and_duplicate_commands(warehouse, interrupted, agrees):
    interrupted(TRACKER_COMMANDS, lambda df: tracker.track_commands(warehouse, df))
    state_df = build_tracker_state(
        *map(warehouse.read, (SAVED_JOBS, APPLICATIONS, INTERVIEW_NOTES))
    )
    agrees(state_df, tracker_sql.STREAM_TRACKER)
    non_note_filter = "tool_name != 'add_interview_note'"
    audit_sql = f"SELECT seq, tool_name FROM ({tracker_sql.AUDIT_LOG_WITHOUT_JSON}) WHERE {non_note_filter}"
    agrees(warehouse.read(TRACKED_ACTIONS).filter(non_note_filter), audit_sql)


def test_stale_alerts_handle_out_of_order_commands(warehouse, interrupted, agrees):
    def start_query(stream_df):
        return tracker.start_stale_alerts_stream(
            warehouse, stream_df, clock=lambda: PERIOD_END
        )

    interrupted(TRACKER_COMMANDS, start_query)
    agrees(warehouse.read(tracker.STALE_ALERTS), tracker_sql.STREAM_STALE_ALERTS)


def test_stale_alert_fires_on_timeout_and_is_retracted_by_late_stage_change(
    spark, stocked
):
    warehouse = stocked({SERVED_JOBS: [job()], PROFILES: [profile()]})

    def update_and_read_alerts(commands: list, now: datetime) -> list:
        tracker.update_alerts(
            warehouse, make_df(spark, TRACKER_COMMANDS, commands), now
        )
        return values(warehouse.read(tracker.STALE_ALERTS), "seq stale_from cleared_at")

    assert (
        update_and_read_alerts([command(1, "stage", stage="applied")], at_hour(169))
        == []
    )
    assert update_and_read_alerts([], at_hour(170)) == [(1, at_hour(169), None)]
    assert (
        update_and_read_alerts([command(2, "stage", stage="rejected")], at_hour(171))
        == []
    )


def test_backfill_runs_in_batches_and_resumes_after_failure(warehouse, agrees):
    def run_backfill():
        responses_df = replay(warehouse, FEED_PAYLOADS, into=warehouse, batches=4)
        query = feeds.start_feed_health_stream(warehouse, responses_df)
        query.awaitTermination()
        return query

    with stopping_at_commit(3):
        run_backfill()
    assert [progress.numInputRows for progress in run_backfill().recentProgress] == [
        10
    ] * 3
    agrees(warehouse.read(feeds.FEED_HEALTH), feeds_sql.STREAM_FEED_HEALTH)
