"""DuckDB SQL for the exact (brute-force) searches, which compare every request with every chunk."""

from rolemill.queries.common_sql import GAP_COLUMNS, JOBS, OWN_SKILLS, strip
from rolemill.queries.embedding_sql import vector_status

_REQUESTS = rf"""checked AS (
    SELECT *, if(channel = 'agent', 'agent', 'web') AS variant,
        TRY_CAST({strip("top_k")} AS DOUBLE) AS asked,
        CASE WHEN variant = 'web' AND coalesce({strip("query_text")}, '') = '' THEN 'blank_query'
            WHEN NOT regexp_full_match({strip("top_k")}, '[+-]?\d+') THEN 'bad_top_k'
            WHEN {vector_status("query_embedding")} != 'ok' THEN 'bad_vector' END AS error
    FROM search_requests),
requests AS (
    SELECT request_id, variant, error,
        CASE WHEN error IS NOT NULL THEN NULL
            WHEN variant = 'web' THEN least(greatest(coalesce(asked, 8), 1), 20)
            ELSE least(greatest(coalesce(asked, 5), 1), 10) END::INT AS k,
        CASE WHEN error IS NOT NULL THEN NULL WHEN variant = 'web' THEN 4 * k
            ELSE least(greatest(5 * coalesce(asked, 5), 10), 60) END::INT AS pool_size,
        CASE WHEN error IS NOT NULL THEN NULL WHEN variant = 'web' THEN greatest(profile_id, 1)
            ELSE coalesce(profile_id, 1) END AS profile_id,
        query_embedding
    FROM checked)"""


def _similarity_ctes(variant: str) -> str:
    return f"""{_REQUESTS},
searchable AS MATERIALIZED (
    SELECT job_id, chunk_index, chunk_text, embedding::DOUBLE[] AS vector
    FROM job_embeddings SEMI JOIN served_jobs USING (job_id)
    WHERE model_name = 'enc-v2' AND {vector_status("embedding")} = 'ok'),
accepted AS MATERIALIZED (
    SELECT *, query_embedding::DOUBLE[] AS query FROM requests
    WHERE variant = '{variant}' AND error IS NULL),
cosines AS MATERIALIZED (
    SELECT request_id, k, pool_size, profile_id, job_id, chunk_index,
        list_cosine_similarity(query, vector) AS cosine
    FROM accepted, searchable),
pairs AS (
    SELECT *,
        (row_number() OVER (PARTITION BY request_id ORDER BY cosine DESC, job_id, chunk_index))::INT
            AS pool_rank
    FROM cosines),
best_chunks AS (
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY request_id, job_id ORDER BY pool_rank) = 1)"""


def _ranking_ctes(weights: str, order_by: str) -> str:
    return f"""{JOBS},
hits AS (
    SELECT *, {GAP_COLUMNS}, {weights} AS weights, least(greatest(cosine, 0), 1) AS closeness
    FROM best_chunks JOIN jobs USING (job_id) LEFT JOIN own USING (profile_id)
    WHERE pool_rank <= pool_size),
scored AS (
    SELECT *, round(weights[1] * closeness + weights[2] * skill_overlap
            + weights[3] * quality_score / 100, 1) AS match_score,
        round(closeness, 4) AS similarity,
        (row_number() OVER (PARTITION BY request_id ORDER BY {order_by}, pool_rank))::INT AS match_rank
    FROM hits),
ranked AS (FROM scored WHERE match_rank <= k)"""


_WEB_WEIGHTS = "if(own_skills IS NULL, [85, 0, 15], [65, 25, 10])"
_WEB_MATCHES = f"""{_similarity_ctes("web")}, {OWN_SKILLS},
{_ranking_ctes(_WEB_WEIGHTS, "match_score DESC, quality_score DESC")}"""

_AGENT_MATCHES = f"""{_similarity_ctes("agent")},
own AS (SELECT profile_id, list(normalized_skill) AS own_skills FROM candidate_skills GROUP BY ALL),
{_ranking_ctes("[65, 25, 10]", "match_score DESC")}"""

_SCORED_HITS = """
SELECT request_id, job_id, pool_rank, match_score, similarity,
    round(skill_overlap, 4) AS skill_overlap, quality_score
FROM scored"""

_SIMILARITY_RANK = "(row_number() OVER (PARTITION BY request_id ORDER BY pool_rank))::INT AS match_rank"

PREPARE_QUERIES = f"WITH {_REQUESTS} SELECT * EXCLUDE (query_embedding) FROM requests"

VECTOR_SEARCH = f"""WITH {_similarity_ctes("web")}
SELECT request_id, pool_rank, job_id, chunk_index, cosine AS similarity
FROM pairs WHERE pool_rank <= pool_size"""

BEST_CHUNK_PER_JOB = f"""WITH {_similarity_ctes("web")}
SELECT request_id, pool_rank, job_id, chunk_index, cosine AS similarity
FROM best_chunks WHERE pool_rank <= pool_size"""

MATCH_SCORE = f"WITH {_WEB_MATCHES} {_SCORED_HITS}"

MATCH_SCORE_AGENT = f"WITH {_AGENT_MATCHES} {_SCORED_HITS}"

SEARCH_JOBS = f"""WITH {_WEB_MATCHES}
SELECT request_id, match_rank, job_id, chunk_index, company, title, match_score, similarity,
    round(skill_overlap, 4) AS skill_overlap, quality_score, matched_skills, missing_skills,
    weights[1] AS semantic_weight, weights[2] AS skills_weight, weights[3] AS quality_weight
FROM ranked"""

SEARCH_JOBS_AGENT = f"""WITH {_AGENT_MATCHES}
SELECT request_id, match_rank, job_id, match_score, similarity, quality_score, matched_skills,
    missing_skills, coalesce(description_text[1:700], '') AS description_preview
FROM ranked"""

RESULT_CARDS = f"""WITH {_WEB_MATCHES}
SELECT request_id, match_rank, job_id,
    coalesce(nullif(company, ''), 'Unknown company') AS company_label,
    coalesce(nullif(title, ''), 'Untitled role') AS title_label,
    coalesce(nullif(location, ''), 'Remote / unspecified') AS location_label,
    CASE WHEN coalesce(salary_min, 0) = 0 THEN NULL
        WHEN coalesce(salary_max, 0) = 0 THEN format('${{:,}}+', salary_min)
        ELSE format('${{:,}}\N{EN DASH}${{:,}}', salary_min, salary_max) END AS salary_label,
    coalesce(nullif(source_url, ''), nullif(apply_url, ''), '#') AS link,
    left(coalesce(nullif(chunk_text, ''), description_text, ''), 650) AS preview
FROM ranked JOIN searchable USING (job_id, chunk_index)"""

SEARCH_WITH_PREFERENCES = f"""WITH {_similarity_ctes("web")},
paid AS (
    SELECT *, greatest(coalesce(salary_min, 0), coalesce(salary_max, 0)) AS pay FROM served_jobs)
SELECT request_id, {_SIMILARITY_RANK}, job_id, cosine AS similarity
FROM best_chunks JOIN paid USING (job_id) LEFT JOIN candidate_profiles USING (profile_id)
WHERE (remote_only IS NOT TRUE OR location ILIKE '%remote%')
    AND (min_salary IS NULL OR pay <= 0 OR pay >= min_salary)
QUALIFY match_rank <= k"""

STREAM_STANDING_SEARCHES = f"""WITH {_similarity_ctes("web")}
SELECT request_id, {_SIMILARITY_RANK}, job_id, chunk_index, cosine AS similarity
FROM best_chunks QUALIFY match_rank <= k"""
