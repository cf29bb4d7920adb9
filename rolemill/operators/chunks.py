"""Split job text into chunks for the encoder, and reconcile stored chunks with the served jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill.functions.postings import semantic_text
from rolemill.functions.text import strip
from rolemill.functions.vectors import is_sound, norm_and_literal, vector_status
from rolemill.operators.scoring import with_quality, with_skills
from rolemill.operators.skew import join_dimension
from rolemill.rules import ChunkingConfig
from rolemill.sizing import estimated_bytes, fits_broadcast
from rolemill.sources.scratch import materialize

# Broadcasting up to this many bytes of stored ids is far cheaper than shuffling all vectors.
MAX_BROADCAST_ORPHAN_BYTES = 32 << 20

_WINDOWS_PER_SECTION = 64


def job_texts(jobs: DataFrame) -> DataFrame:
    """Return each job's `semantic_text`."""
    return with_skills(jobs).select("job_id", semantic_text().alias("semantic_text"))


def job_texts_with_digest(jobs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return `job_texts` with a `text_digest` of the text and chunking config to detect changes."""
    digest = F.xxhash64("semantic_text", F.lit(chunking.size), F.lit(chunking.overlap))
    return job_texts(jobs).withColumn("text_digest", digest)


def split_text(
    df: DataFrame, text_col: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Replace `text_col` with one row per overlapping window, as `chunk_index` and `chunk_text`.

    Splitting stops at the first window that reaches the end of the text. Windows are stripped of
    surrounding whitespace and blank ones are dropped.
    """
    other_cols = [name for name in df.columns if name != text_col]
    step = chunking.size - chunking.overlap
    overlap = chunking.overlap
    # Spark's substring scans from the start of the string, so split long text into sections first.
    sections = _sliding_windows(F.col(text_col), _WINDOWS_PER_SECTION * step, overlap)
    windows = F.flatten(
        F.transform(sections, lambda section: _sliding_windows(section, step, overlap))
    )
    chunks = F.posexplode(F.array_remove(F.transform(windows, strip), ""))
    stripped_df = df.withColumn(text_col, strip(text_col))
    return stripped_df.select(*other_cols, chunks.alias("chunk_index", "chunk_text"))


def _sliding_windows(text: Column, step: int, overlap: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(text) - overlap, F.lit(1)), F.lit(step)
    )
    return F.transform(starts, lambda start: F.substring(text, start, step + overlap))


def job_chunks(
    jobs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split each job's full `semantic_text` into numbered chunks."""
    return split_text(job_texts(jobs), "semantic_text", chunking)


def filter_by_model(vectors: DataFrame, model: str) -> DataFrame:
    """Return the vectors for `model`. Vectors from different models are not comparable."""
    return vectors.filter(F.col("model_name") == model)


def pending_jobs(jobs: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """Return the jobs that have no vector for `model`."""
    embedded_ids_df = filter_by_model(vectors, model).select("job_id").distinct()
    return _filter_by_ids(jobs, jobs.join(embedded_ids_df, "job_id", "left_anti"))


def find_outdated_jobs(jobs: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """Return the jobs ingested after their earliest vector for `model` was created."""
    first_embedded_df = (
        filter_by_model(vectors, model)
        .groupBy("job_id")
        .agg(F.min("created_at").alias("made_at"))
    )
    return _filter_by_ids(
        jobs, jobs.join(first_embedded_df, "job_id").filter("made_at < ingested_at")
    )


def find_edited_jobs(
    jobs: DataFrame, vectors: DataFrame, model: str, chunking: ChunkingConfig
) -> DataFrame:
    """Return the jobs whose current text digest differs from that of their vectors for `model`."""
    current_df = job_texts_with_digest(jobs, chunking).select("job_id", "text_digest")
    stored_df = (
        filter_by_model(vectors, model)
        .selectExpr("job_id", "text_digest AS stored")
        .distinct()
    )
    return _filter_by_ids(
        jobs, current_df.join(stored_df, "job_id").filter("NOT text_digest <=> stored")
    )


def _filter_by_ids(jobs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join on materialized job ids. They are usually few, which avoids shuffling job text."""
    return jobs.join(materialize(selected_df.select("job_id")), "job_id", "left_semi")


def rank_backlog(pending_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` jobs to embed, by quality then recency, with their `backlog_rank`."""
    sort_keys = [F.desc("quality_score"), F.desc_nulls_last("published_at"), "job_id"]
    scored_df = with_quality(pending_df).select(
        "job_id", "quality_score", "published_at"
    )
    # Each task keeps only its local top rows, so the unpartitioned window sees at most `limit`.
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("backlog_rank")
    return scored_df.orderBy(*sort_keys).limit(limit).select(rank, "*")


def get_searchable_vectors(
    vectors: DataFrame,
    jobs: DataFrame,
    model: str,
    *job_columns: str,
    carried: Sequence[str] = ()
) -> DataFrame:
    """Return the valid vectors for `model` that belong to served jobs.

    `job_columns` and `carried` name extra columns to include from `jobs` and `vectors`.
    """
    model_vectors_df = filter_by_model(vectors, model).select(
        "job_id", "chunk_index", *carried, "embedding"
    )
    valid_df = model_vectors_df.filter(is_sound(F.col("embedding")))
    served_jobs_df = jobs.select("job_id", *job_columns)
    if job_columns or fits_broadcast(served_jobs_df):
        return join_dimension(
            valid_df,
            served_jobs_df,
            "job_id",
            "inner",
            salt_by="chunk_index",
            sample_from=model_vectors_df,
        )
    # The served jobs are too large to broadcast, but a regularly pruned table has few orphans.
    # Finding them shuffles only ids, and broadcasting them, if they fit, avoids shuffling vectors.
    embedded_ids_df = model_vectors_df.select("job_id").distinct()
    flagged_df = embedded_ids_df.join(
        served_jobs_df.withColumn("is_served", F.lit(True)), "job_id", "left"
    )
    orphans_df = materialize(flagged_df.filter("is_served IS NULL").select("job_id"))
    if estimated_bytes(orphans_df) <= MAX_BROADCAST_ORPHAN_BYTES:
        return valid_df.join(F.broadcast(orphans_df), "job_id", "left_anti")
    return join_dimension(
        valid_df,
        orphans_df,
        "job_id",
        "left_anti",
        salt_by="chunk_index",
        sample_from=model_vectors_df,
    )


def find_unsearchable_chunks(
    vectors: DataFrame, jobs: DataFrame, model: str
) -> DataFrame:
    """Return the stored chunks that are excluded from search, each with its `reason`."""
    flagged_df = vectors.withColumn("_is_sound", is_sound(F.col("embedding")))
    served_jobs_df = jobs.selectExpr("job_id", "true AS _is_served")
    reason = (
        F.when(F.col("model_name") != model, "old_model")
        .when(F.isnull("_is_served"), "orphan")
        .when(~F.col("_is_sound"), "bad_vector")
    )
    return (
        join_dimension(flagged_df, served_jobs_df, "job_id", salt_by="embedding_id")
        .select(
            "embedding_id",
            "job_id",
            "chunk_index",
            "model_name",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def describe_vectors(vectors: DataFrame) -> DataFrame:
    """Return each vector's dimensions and status, plus its norm and text literal if it is valid."""
    vector = F.col("embedding")
    return (
        vectors.withColumn("status", vector_status(vector))
        .withColumn(
            "_described", norm_and_literal(F.when(F.col("status") == "ok", vector))
        )
        .selectExpr(
            "embedding_id",
            "array_size(embedding) AS dimensions",
            "status",
            "_described.norm",
            "_described.literal AS vector_literal",
        )
    )


def coverage(vectors: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize embedding coverage of served jobs and orphaned chunk counts per model."""
    return (
        vectors.groupBy("model_name", "job_id")
        .count()
        .join(jobs.selectExpr("job_id", "true AS is_served"), "job_id", "left")
        .groupBy("model_name")
        .agg(
            F.expr("sum(count) AS chunks"),
            F.expr("count(*) AS embedded_jobs"),
            F.expr("count(is_served) AS covered_jobs"),
            F.expr("sum(if(is_served, 0, count)) AS orphan_chunks"),
            F.expr("max(count) AS max_chunks"),
        )
        .withColumn("served", jobs.groupBy().count().scalar())
        .selectExpr(
            "model_name",
            "chunks",
            "embedded_jobs",
            "covered_jobs",
            "served - covered_jobs AS pending_jobs",
            "orphan_chunks",
            "max_chunks",
            "try_divide(covered_jobs, served) AS coverage",
        )
    )
