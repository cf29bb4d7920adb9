"""Queries that build, chunk and embed the text of served jobs and maintain their embeddings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.functions.encoders import Encoder, HashingEncoder
from rolemill.functions.text import is_blank
from rolemill.operators import chunks, search
from rolemill.plans import embed
from rolemill.queries.common import (
    CURRENT_MODEL,
    NEXT_MODEL,
    PERIOD_END,
    select_flattened,
    read_texts,
    report_frame,
)
from rolemill.rules import ChunkingConfig
from rolemill.schemas import JOB_EMBEDDINGS, SEARCH_REQUESTS, SERVED_JOBS
from rolemill.sizing import repartition_if_small
from rolemill.sources.inputs import open_tables, open_target, create_working_copy
from rolemill.sources.tables import Tables
from rolemill.streaming.runner import replay
from rolemill.streaming.vectors import embed_arrivals


def _is_added(before: Tables) -> Column:
    """Return a predicate for inserted rows. New IDs fall in an unused range, avoiding a join."""
    return embed.unused_ids(before).holds("embedding_id")


def _added_vectors(before: Tables, after: Tables) -> DataFrame:
    added = after.read(JOB_EMBEDDINGS).filter(_is_added(before))
    return select_flattened(added, "job_id chunk_index chunk_text model_name embedding")


def _pending_jobs(tables: Tables, model_name: str) -> DataFrame:
    return chunks.pending_jobs(
        tables.read(SERVED_JOBS), tables.read(JOB_EMBEDDINGS), model_name
    )


def semantic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled text used as encoder input for each served job."""
    return chunks.job_texts(read_texts(spark, data_dir, SERVED_JOBS))


def chunk_text(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split each served job's full text into overlapping chunks."""
    return chunks.job_chunks(read_texts(spark, data_dir, SERVED_JOBS), chunking)


def unembedded_postings(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return served jobs that have no embedding for the model and so aren't searchable yet."""
    pending = _pending_jobs(open_tables(spark, data_dir), model_name)
    return select_flattened(
        pending, "job_id source company title published_at ingested_at"
    )


def embedding_backlog(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    limit: int = 500,
) -> DataFrame:
    """Return the next served jobs to embed, with the total number of pending jobs."""
    pending = _pending_jobs(open_tables(spark, data_dir), model_name)
    pending_count = pending.groupBy().count().scalar()
    return chunks.rank_backlog(pending, limit).withColumn("pending_jobs", pending_count)


def embed_pending(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    chunking: ChunkingConfig = ChunkingConfig(),
    limit: int | None = None,
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Embed served jobs with no embeddings for the current model and return the inserted rows."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, target=target)
    model = embed.EmbeddingModel(CURRENT_MODEL, encoder, chunking)
    embed.embed_pending(warehouse, tables.read(SERVED_JOBS), model, as_of, limit)
    return _added_vectors(tables, warehouse)


def embedding_run_summary(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Embed the pending jobs as `embed_pending` does, and return the run's one-row report."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, target=target)
    model = embed.EmbeddingModel(CURRENT_MODEL, encoder)
    report = embed.embed_pending(warehouse, tables.read(SERVED_JOBS), model, as_of)
    return report_frame(spark, report)


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Backfill embeddings for all served jobs with the next model, e.g. after an encoder change."""
    warehouse = open_target(spark, target)
    jobs = open_tables(spark, data_dir).read(SERVED_JOBS.name)
    embed.embed_pending(
        warehouse, jobs, embed.EmbeddingModel(NEXT_MODEL, encoder), as_of
    )
    return select_flattened(
        warehouse.read(JOB_EMBEDDINGS), "job_id chunk_index model_name embedding"
    )


def embed_queries(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Embed each request's query text, skipping blank queries."""
    requests = (
        open_tables(spark, data_dir)
        .read(SEARCH_REQUESTS)
        .filter(~is_blank("query_text"))
    )
    encoded = search.encode_requests(requests, encoder)
    return encoded.selectExpr(
        "request_id", "query_text", "query_embedding AS embedding"
    )


def upsert_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Re-embed outdated jobs and return the embeddings table with each row's upsert outcome."""
    tables = open_tables(spark, data_dir)
    jobs = tables.read(SERVED_JOBS)
    embeddings = tables.read(JOB_EMBEDDINGS)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, target=target)
    embed.embed_outdated(
        warehouse, jobs, embed.EmbeddingModel(CURRENT_MODEL, encoder), as_of
    )

    reembedded_jobs = chunks.find_outdated_jobs(jobs, embeddings, CURRENT_MODEL).select(
        "job_id",
        F.lit(CURRENT_MODEL).alias("model_name"),
        F.lit(True).alias("is_redone"),
    )
    outcome = (
        F.when(_is_added(tables), "inserted")
        .when(F.col("is_redone"), "replaced")
        .otherwise("kept")
    )
    merged = (
        warehouse.read(JOB_EMBEDDINGS)
        .join(reembedded_jobs, ["job_id", "model_name"], "left")
        .withColumn("outcome", outcome)
    )
    return select_flattened(
        merged,
        "job_id chunk_index model_name embedding_id chunk_text created_at outcome",
    )


def stream_embeddings(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = HashingEncoder(),
    target: str | None = None,
) -> DataFrame:
    """Replay all served jobs as a stream and return the inserted embeddings."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, target=target)
    model = embed.EmbeddingModel(CURRENT_MODEL, encoder)
    embed_arrivals(
        warehouse, replay(tables, SERVED_JOBS, warehouse), model
    ).awaitTermination()
    return _added_vectors(tables, warehouse)


def check_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's validation status and, if valid, its norm and export literal."""
    return chunks.describe_vectors(
        repartition_if_small(open_tables(spark, data_dir).read(JOB_EMBEDDINGS))
    )


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report embedding coverage of served jobs and the number of orphaned vectors per model."""
    tables = open_tables(spark, data_dir)
    return chunks.coverage(tables.read(JOB_EMBEDDINGS), tables.read(SERVED_JOBS))


def prune_vectors(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CURRENT_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Delete unsearchable vectors and return the deleted rows with the reason for each."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, JOB_EMBEDDINGS, target=target)
    return embed.prune_vectors(warehouse, tables.read(SERVED_JOBS), model_name)
