"""Streaming subcommands that process new files from an input directory."""

from pyspark.sql import DataFrame

from rolemill import schemas
from rolemill.cli.options import (
    LANDING_OPTION,
    MODEL,
    MODEL_NAME_OPTION,
    RELEVANCE_OPTION,
    RUN_ID_OPTION,
    STREAM_OPTIONS,
    RunContext,
    option,
    subcommand,
)
from rolemill.operators.feeds import to_postings
from rolemill.streaming import feeds as feed_streams
from rolemill.streaming import tracker as tracker_streams
from rolemill.streaming import vectors as vector_streams


@subcommand(STREAM_OPTIONS, LANDING_OPTION, RUN_ID_OPTION)
def stream_responses(run: RunContext) -> None:
    """Append postings from incoming feed responses to bronze."""
    responses = run.arriving_responses()
    options = run.options
    query = feed_streams.ingest_responses(
        run.warehouse, responses, options.run_id, options.every
    )
    query.awaitTermination()


@subcommand(STREAM_OPTIONS, LANDING_OPTION)
def stream_feed_health(run: RunContext) -> None:
    """Maintain hourly counts of incoming feed responses."""
    responses = run.arriving_responses()
    feed_streams.start_feed_health_stream(
        run.warehouse, responses, run.options.every
    ).awaitTermination()


@subcommand(STREAM_OPTIONS, LANDING_OPTION, RUN_ID_OPTION, RELEVANCE_OPTION)
def stream_feed_curation(run: RunContext) -> None:
    """Incrementally update silver and gold from incoming feed responses."""
    _run_curation_stream(run, to_postings(run.arriving_responses()))


@subcommand(STREAM_OPTIONS, RUN_ID_OPTION, RELEVANCE_OPTION)
def stream_curation(run: RunContext) -> None:
    """Incrementally update silver and gold from incoming normalized records."""
    _run_curation_stream(run, run.arrivals(schemas.RAW_POSTINGS))


def _run_curation_stream(run: RunContext, records: DataFrame) -> None:
    options = run.options
    feed_streams.curate_arrivals(
        run.warehouse, records, options.run_id, options.every, options.require_relevance
    ).awaitTermination()


@subcommand(STREAM_OPTIONS, MODEL)
def stream_embeddings(run: RunContext) -> None:
    """Embed served jobs as they arrive."""
    jobs = run.arrivals(schemas.SERVED_JOBS)
    trigger_interval = run.options.every
    vector_streams.embed_arrivals(
        run.warehouse, jobs, run.model(), trigger_interval
    ).awaitTermination()


@subcommand(
    STREAM_OPTIONS,
    MODEL_NAME_OPTION,
    option("--requests", "table of standing searches", required=True),
)
def stream_searches(run: RunContext) -> None:
    """Update the nearest-neighbor job matches of saved searches as vectors arrive."""
    vectors = run.arrivals(schemas.JOB_EMBEDDINGS)
    options = run.options
    requests = schemas.SEARCH_REQUESTS.conform(run.spark.read.parquet(options.requests))
    vector_streams.start_standing_searches_stream(
        run.warehouse, vectors, requests, options.model_name, options.every
    ).awaitTermination()


@subcommand(STREAM_OPTIONS)
def stream_commands(run: RunContext) -> None:
    """Apply tracker commands as they arrive."""
    commands = run.arrivals(schemas.TRACKER_COMMANDS)
    tracker_streams.track_commands(
        run.warehouse, commands, run.options.every
    ).awaitTermination()


@subcommand(STREAM_OPTIONS)
def stream_stale_alerts(run: RunContext) -> None:
    """Raise and clear alerts for stale applications as tracker commands arrive."""
    commands = run.arrivals(schemas.TRACKER_COMMANDS)
    trigger_interval = run.options.every
    query = tracker_streams.start_stale_alerts_stream(
        run.warehouse, commands, trigger_interval
    )
    query.awaitTermination()
