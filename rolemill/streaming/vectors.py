"""Streaming queries that process newly served jobs and newly stored vectors."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rolemill.operators import chunks, search
from rolemill.operators.search import JOB_SEARCH, MAX_RESULTS
from rolemill.plans import embed
from rolemill.rules import WEB
from rolemill.schemas import (
    DOUBLE,
    INT,
    JOB_EMBEDDINGS,
    LONG,
    SERVED_JOBS,
    STRING,
    Table,
)
from rolemill.sources.changes import TableChange, replace
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming.runner import start, utc_now

STANDING_MATCHES = Table(
    "standing_matches",
    dict(
        request_id=LONG,
        match_rank=INT,
        job_id=STRING,
        chunk_index=INT,
        similarity=DOUBLE,
        wanted=INT,
    ),
)


def embed_arrivals(
    warehouse: Warehouse,
    jobs: DataFrame,
    model: embed.EmbeddingModel,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Embed incoming jobs that have no vectors for `model` yet. Jobs must be unique per batch."""
    warehouse.create_missing(JOB_EMBEDDINGS)

    def process_batch(batch_df: DataFrame) -> None:
        embed.embed_pending(warehouse, batch_df, model, clock())

    return start(
        jobs, warehouse, "embed_arrivals", process_batch, every=trigger_interval
    )


def start_standing_searches_stream(
    warehouse: Warehouse,
    vectors: DataFrame,
    requests: DataFrame,
    model_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `k` nearest served jobs for each accepted web request as vectors arrive.

    A job's similarity can only increase, so the current top-k results are the only state needed.
    """
    warehouse.create_missing(STANDING_MATCHES)
    queries_df = search.as_queries(
        search.accepted(search.prepare_requests(requests), WEB), "k"
    )

    def process_batch(batch_df: DataFrame) -> list[TableChange]:
        incoming_df = chunks.get_searchable_vectors(
            batch_df, warehouse.read(SERVED_JOBS), model_name
        )
        existing_df = warehouse.read(STANDING_MATCHES).drop("match_rank")
        candidates_df = JOB_SEARCH.candidates(queries_df, incoming_df).unionByName(
            existing_df
        )
        return [
            replace(
                STANDING_MATCHES,
                JOB_SEARCH.best(candidates_df, MAX_RESULTS, "match_rank"),
            )
        ]

    return start(
        vectors, warehouse, "standing_searches", process_batch, every=trigger_interval
    )
