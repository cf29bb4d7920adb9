"""DuckDB statements for the scoring and curation queries."""

from rolemill.queries.common_sql import (
    LAYERS,
    RECORDS,
    parse_timestamp,
    join_list,
    scored,
    utc_day,
)
from rolemill.queries.feeds_sql import POSTINGS

FEED_LAYERS = f"""{POSTINGS},
records AS (
    SELECT * REPLACE ({parse_timestamp("published_at")} AS published_at) FROM {scored("postings")}),
{LAYERS}"""

_GOLD_ROWS = f"""
SELECT dedup_key, job_id, source, source_native_id, source_url, apply_url, company, title, location,
    salary_min, salary_max, {join_list("tags", "|")} AS tags, description_text, published_at,
    ingested_at, quality_score, relevance_score, relevance_score >= 55 AS is_data_ai_role,
    {join_list("flags")} AS quality_flags, {join_list("skills")} AS extracted_skills, 'run-1' AS run_id
FROM gold"""

BRONZE_POSTINGS = f"""WITH {RECORDS}
SELECT job_id, source, company, title, published_at, ingested_at, 'run-1' AS run_id FROM records"""

QUALITY_SCORE = f"""
SELECT job_id, ingested_at, quality_score, {join_list("flags")} AS quality_flags
FROM {scored("raw_postings")}"""

RELEVANCE_SCORE = f"""
SELECT job_id, ingested_at, relevance_score, relevance_score >= 55 AS is_data_ai_role
FROM {scored("raw_postings")}"""

EXTRACT_SKILLS = f"""
SELECT job_id, ingested_at, {join_list("skills")} AS extracted_skills FROM {scored("raw_postings")}"""

POSTING_IDENTITIES = f"""WITH {RECORDS}
SELECT dedup_key, count(*) AS records, count(DISTINCT job_id) AS job_ids,
    count(DISTINCT source) AS sources, min(job_id) AS first_job_id
FROM records GROUP BY ALL"""

SILVER_POSTINGS = f"""WITH {RECORDS}, {LAYERS}
SELECT dedup_key, job_id, source, company, title, location, description_text, published_at,
    ingested_at, quality_score, relevance_score, {join_list("flags")} AS quality_flags,
    {join_list("skills")} AS extracted_skills, quality_score >= 65 AS is_high_quality,
    relevance_score >= 55 AS is_data_ai_role
FROM silver"""

GOLD_POSTINGS = f"WITH {RECORDS}, {LAYERS} {_GOLD_ROWS}"

STREAM_CURATION = GOLD_POSTINGS

CURATE_FEEDS = f"WITH {FEED_LAYERS} {_GOLD_ROWS}"

# The gold output path is omitted because it varies between runs.
CURATION_COUNTS = f"""WITH {RECORDS}, {LAYERS}
SELECT 'run-1' AS run_id, (SELECT count(*) FROM raw_postings) AS bronze_rows,
    count(*) AS silver_rows, (SELECT count(*) FROM gold) AS gold_rows,
    count(*) FILTER (quality_score < 65) AS low_quality_rows,
    count(*) FILTER (relevance_score >= 55) AS data_ai_rows
FROM silver"""

REJECTED_POSTINGS = f"""WITH {RECORDS}, {LAYERS}
SELECT r.job_id, if(count(gold.job_id) > 0, 'duplicate', 'low_quality') AS reason,
    min(gold.job_id) AS replaced_by, count(*) AS records, max(r.quality_score) AS best_quality
FROM records r LEFT JOIN gold USING (dedup_key)
WHERE r.job_id NOT IN (SELECT job_id FROM gold) GROUP BY r.job_id"""

INCREMENTAL_CURATION = f"""WITH {RECORDS},
placed AS (
    SELECT dedup_key, quality_score,
        coalesce(strftime({utc_day("ingested_at")}, '%Y-%m'), '') AS month,
        rank() OVER (PARTITION BY dedup_key ORDER BY quality_score DESC,
            published_at DESC NULLS LAST, job_id, ingested_at DESC NULLS LAST) AS place
    FROM records),
runs AS (
    SELECT month, count(*) AS seen, min(place) AS best, max(quality_score) AS quality,
        min(min(place)) OVER earlier AS held, max(max(quality_score)) OVER earlier AS held_quality
    FROM placed GROUP BY dedup_key, month
    WINDOW earlier AS (PARTITION BY dedup_key ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT if(month = '', 'unknown', month) AS period, sum(seen)::BIGINT AS records,
    count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (best < held) AS replaced,
    (sum(count(*) FILTER (held IS NULL)) OVER (ORDER BY month))::BIGINT AS silver_rows,
    (sum(count(*) FILTER (quality >= 65 AND coalesce(held_quality, 0) < 65))
        OVER (ORDER BY month))::BIGINT AS gold_rows
FROM runs GROUP BY month"""
