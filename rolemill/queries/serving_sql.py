"""DuckDB SQL for the serving table queries."""

from rolemill.queries.common_sql import JOBS, LAYERS, RECORDS
from rolemill.queries.curation_sql import FEED_LAYERS
from rolemill.queries.embedding_sql import CHUNKS

_COMPARED_COLUMNS = (
    "source source_native_id source_url apply_url company title location salary_min salary_max tags"
    " description_text published_at"
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS.split()
)

_CHANGES = f"""{RECORDS}, {LAYERS},
keyed AS (
    SELECT DISTINCT ON (job_id) *, count(*) OVER (PARTITION BY job_id) AS gold_rows FROM gold),
changes AS (
    SELECT job_id,
        CASE WHEN gold_rows > 1 THEN 'conflict' WHEN o.job_id IS NULL THEN 'insert'
            WHEN n.job_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        if(change_type = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '') AS changed_columns,
        o.title AS old_title, if(gold_rows = 1, n.title, NULL) AS new_title
    FROM served_jobs o FULL JOIN keyed n USING (job_id)
    WHERE change_type != 'update' OR changed_columns != '')"""

_SERVING_COLUMNS = """company, title, location, salary_min, salary_max, description_text, published_at,
    ingested_at"""

INIT_TABLES = """
SELECT table_name, table_name != 'profiles' AS created, column_count,
    if(created, 0, (SELECT count(*) FROM candidate_profiles)) AS row_count, true AS source_available
FROM (VALUES ('profiles', 10), ('skills', 5), ('job_embeddings', 7), ('saved_jobs', 5),
    ('applications', 9), ('interview_notes', 4), ('contacts', 9), ('agent_action_log', 6))
    AS declared(table_name, column_count)"""

PUBLISH_SNAPSHOT = f"""WITH {_CHANGES}
SELECT job_id, if(gold_rows = 1, 'published', 'refused') AS status, gold_rows,
    job_id IN (SELECT job_id FROM served_jobs) AS was_served,
    if(gold_rows = 1, company, NULL) AS company, if(gold_rows = 1, title, NULL) AS title,
    if(gold_rows = 1, quality_score, NULL) AS quality_score,
    if(gold_rows = 1, dedup_key, NULL) AS dedup_key
FROM keyed"""

CHANGE_FEED = f"WITH {_CHANGES} SELECT * FROM changes"

TRACKED_JOB_NOTICES = f"""WITH {_CHANGES}, {JOBS},
followed AS (
    SELECT profile_id, job_id, bool_or(saved) AS bookmarked,
        bool_or(NOT saved) AS active_application
    FROM (SELECT profile_id, job_id, true AS saved FROM saved_jobs
        UNION ALL SELECT profile_id, job_id, false FROM job_applications
        WHERE stage IN ('saved', 'applied', 'interviewing'))
    GROUP BY ALL)
SELECT f.*, changed_columns, old_title, if(change_type = 'delete', k.job_id, NULL) AS new_job_id,
    CASE change_type WHEN 'update' THEN 'edited' WHEN 'insert' THEN 'listed'
        WHEN 'conflict' THEN 'withheld'
        ELSE if(k.job_id IS NULL, 'closed', 'reposted') END AS notice
FROM followed f JOIN changes c ON c.job_id = f.job_id LEFT JOIN jobs j ON j.job_id = f.job_id
LEFT JOIN keyed k ON k.dedup_key = j.dedup_key AND k.gold_rows = 1"""

MERGE_SERVING_TABLE = f"""WITH {_CHANGES}
SELECT job_id, 'kept' AS outcome, {_SERVING_COLUMNS} FROM served_jobs
WHERE job_id NOT IN (SELECT job_id FROM changes WHERE change_type != 'conflict')
UNION ALL
SELECT job_id, if(change_type = 'insert', 'inserted', 'updated'), {_SERVING_COLUMNS}
FROM gold JOIN changes USING (job_id) WHERE change_type IN ('insert', 'update')"""

REFRESH_SERVING = f"""WITH {FEED_LAYERS},
jobs AS (FROM gold QUALIFY count(*) OVER (PARTITION BY job_id) = 1), {CHUNKS}
SELECT job_id, company, title, quality_score,
    coalesce(array_to_string(skills, ','), '') AS extracted_skills, count(*) AS chunks,
    sum(length(chunk_text))::BIGINT AS chunk_characters
FROM jobs JOIN chunks USING (job_id) GROUP BY ALL"""

CORPUS_STATS = f"""WITH {JOBS}
SELECT count(*) AS jobs, count(*) FILTER (quality_score >= 80) AS high_quality_jobs,
    ((20 * sum(quality_score) + count(*)) // (2 * count(*))) / 10 AS avg_quality,
    max(ingested_at) AS last_ingested_at
FROM jobs"""
