"""Generate job embeddings and maintain the vector table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rolemill.functions.encoders import Encoder, HashingEncoder, encode
from rolemill.operators import chunks
from rolemill.operators.ids import IdRange
from rolemill.operators.skew import join_dimension
from rolemill.rules import EMBEDDING_DIM, ChunkingConfig
from rolemill.schemas import JOB_EMBEDDINGS, LONG, Table
from rolemill.sizing import repartition_if_small
from rolemill.sources.changes import TableChange, append, delete, merge, replace
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

PRUNED_VECTORS = "pruned_vectors"

# Vectors written here also store a digest of the job's full text for change detection.
VECTORS_WITH_DIGEST = JOB_EMBEDDINGS.widened(text_digest=LONG)

_CHUNK_KEY = ["job_id", "chunk_index"]


@dataclass(frozen=True)
class EmbeddingModel:
    """An encoder, the model name stored with its vectors, and its chunking configuration."""

    name: str
    encoder: Encoder = HashingEncoder()
    chunking: ChunkingConfig = ChunkingConfig()


@dataclass(frozen=True)
class EmbeddingReport:
    """Output counts and model settings for an embedding run."""

    jobs_processed: int
    chunks_embedded: int
    model_name: str
    dimensions: int
    chunk_size: int
    chunk_overlap: int

    @classmethod
    def of(
        cls, model: EmbeddingModel, jobs: int = 0, written: int = 0
    ) -> "EmbeddingReport":
        """Build the report for a run of `model`. The default counts represent a no-op run."""
        size = model.chunking.size
        overlap = model.chunking.overlap
        return cls(jobs, written, model.name, EMBEDDING_DIM, size, overlap)


def embed_pending(
    warehouse: Warehouse,
    jobs: DataFrame,
    model: EmbeddingModel,
    now: datetime,
    limit: int | None = None,
) -> EmbeddingReport:
    """Embed jobs that have no vectors for `model`, optionally only the top `limit` by priority."""
    warehouse.create_missing(JOB_EMBEDDINGS)
    if warehouse.is_written(JOB_EMBEDDINGS):
        existing = warehouse.read(JOB_EMBEDDINGS, matching=jobs.select("job_id"))
        jobs = chunks.pending_jobs(jobs, existing, model.name)
    if limit is not None:
        jobs = jobs.join(
            materialize(chunks.rank_backlog(jobs, limit)), "job_id", "left_semi"
        )
    if jobs.isEmpty():
        return EmbeddingReport.of(model)
    # None of these chunks is stored yet, so the upsert is a plain append.
    rows = _encode_chunks(_numbered_chunks(warehouse, jobs, model), model, now)
    return _commit_vectors(warehouse, rows, model, append)


def reembed_jobs(
    warehouse: Warehouse, jobs: DataFrame, model: EmbeddingModel, now: datetime
) -> EmbeddingReport:
    """Replace the jobs' vectors for `model`, for example after a change feed reports updates.

    Existing chunks keep their ids. If a text has become shorter, its obsolete chunks are deleted.
    """
    warehouse.create_missing(JOB_EMBEDDINGS)
    if jobs.isEmpty():
        return EmbeddingReport.of(model)
    return _commit_vectors(
        warehouse, _replacement_vectors(warehouse, jobs, model, now), model, _merge
    )


def embed_outdated(
    warehouse: Warehouse, jobs: DataFrame, model: EmbeddingModel, now: datetime
) -> EmbeddingReport:
    """Re-embed jobs whose record is newer than their vectors."""
    warehouse.create_missing(JOB_EMBEDDINGS)
    outdated = chunks.find_outdated_jobs(
        jobs, warehouse.read(JOB_EMBEDDINGS), model.name
    )
    return reembed_jobs(warehouse, outdated, model, now)


def prune_vectors(warehouse: Warehouse, jobs: DataFrame, model_name: str) -> DataFrame:
    """Delete unsearchable vectors and return a list of them with the reason for each."""
    unsearchable = chunks.find_unsearchable_chunks(
        warehouse.read(JOB_EMBEDDINGS), jobs, model_name
    )
    pruned = warehouse.stage(replace(PRUNED_VECTORS, unsearchable))
    warehouse.commit(pruned, delete(JOB_EMBEDDINGS, pruned.rows))
    return pruned.rows


def sync_vectors(
    warehouse: Warehouse,
    jobs: DataFrame,
    model: EmbeddingModel,
    now: datetime,
    *,
    of_any_model: bool = True
) -> None:
    """Embed new and edited jobs, and delete orphaned vectors whose job no longer exists.

    If `of_any_model` is false, vectors from other models are left unchanged.
    """
    if warehouse.is_written(JOB_EMBEDDINGS):
        existing = warehouse.read(VECTORS_WITH_DIGEST)
        served_ids = jobs.select("job_id")
        existing = (
            existing if of_any_model else chunks.filter_by_model(existing, model.name)
        )
        orphans = join_dimension(
            existing, served_ids, "job_id", "left_anti", salt_by="embedding_id"
        )
        edited = chunks.find_edited_jobs(jobs, existing, model.name, model.chunking)
        rows = _replacement_vectors(warehouse, edited, model, now).unionByName(
            orphans.select(*JOB_EMBEDDINGS.key), allowMissingColumns=True
        )
        change = warehouse.stage(_merge(VECTORS_WITH_DIGEST, rows))
        if not change.rows.isEmpty():
            warehouse.commit(change)
    embed_pending(warehouse, jobs, model, now)


def unused_ids(tables: Tables) -> IdRange:
    """Return the id range available for new vectors."""
    if not tables.is_written(JOB_EMBEDDINGS):
        return IdRange.unused_by()
    return IdRange.unused_by(tables.read(JOB_EMBEDDINGS).select("embedding_id"))


def _numbered_chunks(
    warehouse: Warehouse, jobs: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Chunk job texts and assign ids. These steps and the later encoding need no shuffle."""
    texts = chunks.job_texts_with_digest(repartition_if_small(jobs), model.chunking)
    chunks_df = chunks.split_text(texts, "semantic_text", model.chunking)
    return chunks_df.withColumn("embedding_id", unused_ids(warehouse).next_id())


def _replacement_vectors(
    warehouse: Warehouse, jobs: DataFrame, model: EmbeddingModel, now: datetime
) -> DataFrame:
    """Return the jobs' new vectors, plus a tombstone (null text) for each obsolete chunk."""
    new_chunks = materialize(_numbered_chunks(warehouse, jobs, model))
    job_ids = new_chunks.filter("chunk_index = 0").select("job_id")
    existing = chunks.filter_by_model(
        warehouse.read(JOB_EMBEDDINGS, matching=job_ids), model.name
    )
    old_chunks = join_dimension(
        existing, job_ids, "job_id", "left_semi", salt_by="chunk_index"
    )
    old_ids = old_chunks.selectExpr(*_CHUNK_KEY, "embedding_id AS former_id")
    upserts = new_chunks.join(old_ids, _CHUNK_KEY, "left").withColumn(
        "embedding_id", F.coalesce("former_id", "embedding_id")
    )
    tombstones = old_chunks.join(new_chunks, _CHUNK_KEY, "left_anti").select(
        *JOB_EMBEDDINGS.key
    )
    return _encode_chunks(upserts, model, now).unionByName(
        tombstones, allowMissingColumns=True
    )


def _encode_chunks(
    chunks_df: DataFrame, model: EmbeddingModel, now: datetime
) -> DataFrame:
    return chunks_df.withColumns(
        {
            "embedding": encode("chunk_text", model.encoder),
            "model_name": F.lit(model.name),
            "created_at": F.lit(now),
        }
    )


def _merge(table: Table, rows: DataFrame) -> TableChange:
    return merge(table, rows, delete_when=F.isnull("chunk_text"))


def _commit_vectors(
    warehouse: Warehouse,
    rows: DataFrame,
    model: EmbeddingModel,
    write: Callable[[Table, DataFrame], TableChange],
) -> EmbeddingReport:
    """Commit the vectors atomically, so either all of a job's chunks are written or none are."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.expr("count_if(chunk_index = 0 AND chunk_text IS NOT NULL) AS jobs"),
        F.expr("count(chunk_text) AS written"),
    )
    warehouse.commit(write(VECTORS_WITH_DIGEST, observed_df))
    return EmbeddingReport.of(model, **observation.get)
