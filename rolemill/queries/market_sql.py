"""DuckDB statements for the feed monitoring reports."""

from rolemill.queries.common_sql import RECORDS, normalize_name, utc_day

FEED_QUALITY_DAILY = f"""WITH {RECORDS},
dated AS (
    SELECT *, {utc_day("ingested_at")} AS day, min(day) OVER (PARTITION BY dedup_key) AS first_day
    FROM records)
SELECT source, coalesce(day::VARCHAR, 'unknown') AS ingest_day, count(*) AS records,
    count(DISTINCT dedup_key) AS identities,
    count(DISTINCT dedup_key) FILTER (day = first_day) AS new_identities,
    count(*) FILTER (quality_score < 65) AS low_quality,
    count(*) FILTER (is_short) AS short_descriptions, count(*) FILTER (bad_url) AS missing_urls,
    count(*) FILTER (bad_title OR bad_text) AS placeholders,
    count(*) FILTER (relevance_score >= 55) AS data_ai_roles, avg(quality_score) AS avg_quality
FROM dated GROUP BY ALL"""

COMPANY_REPOSTS = f"""WITH {RECORDS},
keyed AS (
    SELECT coalesce({normalize_name("company")}, '') AS company_key, dedup_key, job_id,
        count(DISTINCT job_id) OVER (PARTITION BY company_key, dedup_key) AS ids,
        count(DISTINCT source) OVER (PARTITION BY company_key, dedup_key) AS sources
    FROM records)
SELECT company_key, count(*) AS records, count(DISTINCT job_id) AS job_ids,
    count(DISTINCT dedup_key) AS identities,
    count(DISTINCT dedup_key) FILTER (ids > 1) AS reposted_identities,
    count(DISTINCT dedup_key) FILTER (sources > 1) AS cross_source_identities,
    max(ids) AS max_job_ids, 1 - identities / count(*) AS duplicate_share
FROM keyed GROUP BY company_key"""

POSTING_VERSIONS = f"""WITH {RECORDS},
fetches AS (
    SELECT *, json_array(company, title, location, salary_min, salary_max,
        description_text)::VARCHAR AS content
    FROM records WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, ingested_at ORDER BY company DESC NULLS LAST,
        title DESC NULLS LAST, location DESC NULLS LAST, salary_min DESC NULLS LAST,
        salary_max DESC NULLS LAST, description_text DESC NULLS LAST) = 1),
numbered AS (
    SELECT *, (count(*) FILTER (is_edit) OVER (PARTITION BY job_id ORDER BY ingested_at))::INT
        AS version
    FROM (SELECT *, content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY job_id ORDER BY ingested_at) AS is_edit FROM fetches))
SELECT job_id, version, title, salary_min, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY job_id ORDER BY version) AS valid_to,
    count(*) AS fetches
FROM numbered GROUP BY job_id, version, title, salary_min"""

POSTING_FAMILIES = f"""WITH RECURSIVE {RECORDS},
spokes AS (SELECT DISTINCT job_id, min(job_id) OVER (PARTITION BY dedup_key) AS hub FROM records),
links AS (SELECT job_id AS here, hub AS there FROM spokes UNION SELECT hub, job_id FROM spokes),
reached(job_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) >= here
    UNION SELECT there, origin FROM reached JOIN links ON here = job_id WHERE there > origin),
members AS (SELECT job_id, min(origin) AS family_id FROM reached GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT family_id, count(DISTINCT job_id) AS family_jobs,
        count(DISTINCT dedup_key) AS family_identities
    FROM members JOIN records USING (job_id) GROUP BY ALL) USING (family_id)"""

EXACT_ACTIVE_POSTINGS = f"""WITH {RECORDS},
dated AS (SELECT source, job_id, dedup_key, {utc_day("ingested_at")} AS day FROM records)
SELECT days.source, ingest_day, count(*) AS records, count(DISTINCT job_id) AS job_ids,
    count(DISTINCT dedup_key) AS identities
FROM (SELECT DISTINCT source, day AS ingest_day FROM dated) days
JOIN dated ON dated.source = days.source AND day BETWEEN ingest_day - 6 AND ingest_day
GROUP BY ALL"""
