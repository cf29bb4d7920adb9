"""DuckDB statements for the queries on chunks and stored vectors."""

from rolemill.queries.common_sql import JOBS, PERIOD_END, join_list, strip

CHUNKS = f"""texts AS (
    SELECT job_id, concat('Role: ', title, '. Company: ', company, '. Location: ', location,
        '. Skills: ', {join_list("skills", ", ")}, '. Description: ', description_text)
        AS semantic_text
    FROM jobs),
windows AS (
    SELECT job_id, start, {strip("whole[start + 1:start + 1200]")} AS chunk_text
    FROM (SELECT job_id, {strip("semantic_text")} AS whole,
        unnest(range(0, length(whole), 1050)) AS start FROM texts)
    WHERE start = 0 OR start - 1050 + 1200 < length(whole)),
chunks AS (
    SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY start) - 1)::INT AS chunk_index,
        chunk_text
    FROM windows WHERE chunk_text != '')"""


def vector_status(vector: str) -> str:
    """Build a SQL expression that evaluates to 'ok' or the vector's validation error."""
    return f"""CASE WHEN len({vector}) IS DISTINCT FROM 384 THEN 'wrong_width'
        WHEN len(list_filter({vector}, lambda x: isfinite(x))) < 384 THEN 'not_finite'
        WHEN len(list_filter({vector}, lambda x: x != 0)) = 0 THEN 'zero' ELSE 'ok' END"""


SEMANTIC_TEXT = f"WITH {JOBS}, {CHUNKS} SELECT * FROM texts"

CHUNK_TEXT = f"WITH {JOBS}, {CHUNKS} SELECT * FROM chunks"

_IS_PENDING = (
    "job_id NOT IN (SELECT job_id FROM job_embeddings WHERE model_name = 'enc-v2')"
)

UNEMBEDDED_POSTINGS = f"""
SELECT job_id, source, company, title, published_at, ingested_at
FROM served_jobs WHERE {_IS_PENDING}"""

# The next two queries omit the vectors because they depend on the encoder.
PENDING_CHUNKS = f"""WITH {JOBS}, {CHUNKS}
SELECT *, 'enc-v2' AS model_name FROM chunks WHERE {_IS_PENDING}"""

NEXT_MODEL_CHUNKS = f"""WITH {JOBS}, {CHUNKS}
SELECT job_id, chunk_index, 'enc-v3' AS model_name FROM chunks"""

EMBEDDING_RUN_SUMMARY = f"""
SELECT count(DISTINCT job_id) AS jobs_processed, count(*) AS chunks_embedded,
    'enc-v2' AS model_name, 384::BIGINT AS dimensions, 1200::BIGINT AS chunk_size,
    150::BIGINT AS chunk_overlap
FROM ({PENDING_CHUNKS})"""

# Embedding IDs are omitted because a new chunk can be assigned any unused ID.
UPSERTED_CHUNKS_WITHOUT_IDS = f"""WITH {JOBS}, {CHUNKS},
outdated AS (
    SELECT DISTINCT job_id, model_name FROM job_embeddings JOIN served_jobs USING (job_id)
    WHERE model_name = 'enc-v2' AND created_at < ingested_at)
SELECT job_id, chunk_index, model_name, chunks.chunk_text, {PERIOD_END} AS created_at,
    if(embedding_id IS NULL, 'inserted', 'replaced') AS outcome
FROM chunks JOIN outdated USING (job_id)
LEFT JOIN job_embeddings USING (job_id, chunk_index, model_name)
UNION ALL
SELECT job_id, chunk_index, model_name, chunk_text, created_at, 'kept'
FROM job_embeddings ANTI JOIN outdated USING (job_id, model_name)"""

EMBEDDING_BACKLOG = f"""WITH {JOBS}
SELECT (row_number() OVER (ORDER BY quality_score DESC, published_at DESC NULLS LAST, job_id))::INT
        AS backlog_rank,
    job_id, quality_score, published_at, count(*) OVER () AS pending_jobs
FROM jobs WHERE {_IS_PENDING}
QUALIFY backlog_rank <= 500"""

CHECK_VECTORS = f"""
SELECT embedding_id, len(embedding)::INT AS dimensions, {vector_status("embedding")} AS status,
    if(status = 'ok', sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))), NULL)
        AS norm,
    if(status = 'ok', '[' || array_to_string(
        list_transform(embedding, lambda x: printf('%.9f', x::DOUBLE)), ',') || ']', NULL)
        AS vector_literal
FROM job_embeddings"""

EMBEDDING_COVERAGE = """WITH per_job AS (
    SELECT model_name, job_id, count(*) AS n,
        job_id IN (SELECT job_id FROM served_jobs) AS is_served
    FROM job_embeddings GROUP BY model_name, job_id)
SELECT model_name, sum(n)::BIGINT AS chunks, count(*) AS embedded_jobs,
    count(*) FILTER (is_served) AS covered_jobs,
    (SELECT count(*) FROM served_jobs) - covered_jobs AS pending_jobs,
    sum(if(is_served, 0, n))::BIGINT AS orphan_chunks, max(n) AS max_chunks,
    covered_jobs / nullif((SELECT count(*) FROM served_jobs), 0) AS coverage
FROM per_job GROUP BY model_name"""

PRUNE_VECTORS = f"""SELECT * FROM (
    SELECT embedding_id, job_id, chunk_index, model_name,
        CASE WHEN model_name != 'enc-v2' THEN 'old_model'
            WHEN job_id NOT IN (SELECT job_id FROM served_jobs) THEN 'orphan'
            WHEN {vector_status("embedding")} != 'ok' THEN 'bad_vector' END AS reason
    FROM job_embeddings)
WHERE reason IS NOT NULL"""
