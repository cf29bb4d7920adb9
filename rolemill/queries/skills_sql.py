"""DuckDB SQL for the skill queries."""

from rolemill.queries.common_sql import GAP_COLUMNS, JOBS, OWN_SKILLS, SKILL_NAMES, term

SKILL_GAP = f"""WITH {JOBS}, {OWN_SKILLS}
SELECT application_id, profile_id, job_id, {GAP_COLUMNS}
FROM job_applications JOIN jobs USING (job_id) LEFT JOIN own USING (profile_id)"""

TOP_JOBS_BY_SKILLS = f"""WITH {JOBS}, {OWN_SKILLS},
shared AS (
    SELECT profile_id, job_id, count(*) AS skills_shared
    FROM (SELECT profile_id, unnest(own_skills) AS skill FROM own)
    JOIN (SELECT job_id, unnest(skills) AS skill FROM jobs) USING (skill) GROUP BY ALL),
ranked AS (
    SELECT profile_id, job_id, skills,
        round(25 * skills_shared / len(skills) + quality_score / 10, 4) AS fit_score,
        (row_number() OVER (PARTITION BY profile_id ORDER BY fit_score DESC, quality_score DESC,
            published_at DESC NULLS LAST, job_id))::INT AS match_rank
    FROM shared JOIN jobs USING (job_id) QUALIFY match_rank <= 8)
SELECT profile_id, match_rank, job_id, fit_score, missing_skills
FROM (SELECT *, {GAP_COLUMNS} FROM ranked JOIN own USING (profile_id))"""

TOP_MISSING_SKILLS = f"""WITH {JOBS}, {OWN_SKILLS},
tracked AS (
    SELECT profile_id, skills, own_skills, count(*) OVER (PARTITION BY profile_id) AS tracked_jobs
    FROM (SELECT profile_id, job_id FROM saved_jobs
        UNION SELECT profile_id, job_id FROM job_applications)
    JOIN jobs USING (job_id) JOIN candidate_profiles USING (profile_id)
    LEFT JOIN own USING (profile_id))
SELECT profile_id,
    (row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, skill))::INT AS gap_rank,
    skill, count(*) AS jobs_missing, tracked_jobs
FROM (SELECT *, unnest(skills) AS skill FROM tracked)
WHERE list_contains(own_skills, skill) IS NOT TRUE
GROUP BY profile_id, skill, tracked_jobs QUALIFY gap_rank <= 3"""

SKILL_DEMAND_SUPPLY = f"""WITH {JOBS}, {OWN_SKILLS},
asked AS (SELECT job_id, relevance_score, unnest(skills) AS skill FROM jobs),
companions AS (
    SELECT a.skill, b.skill AS top_companion, count(*) AS together
    FROM asked a JOIN asked b ON a.job_id = b.job_id AND a.skill != b.skill
    GROUP BY a.skill, b.skill
    QUALIFY row_number() OVER (PARTITION BY a.skill ORDER BY count(*) DESC, b.skill) = 1),
counted AS (
    SELECT skill, count(job_id) AS jobs, count(*) FILTER (relevance_score >= 55) AS data_ai_jobs,
        (SELECT count(*) FROM own WHERE list_contains(own_skills, skill)) AS candidates
    FROM unnest({SKILL_NAMES}) AS known(skill) LEFT JOIN asked USING (skill) GROUP BY skill)
SELECT counted.*, candidates / nullif(jobs, 0) AS candidates_per_job, top_companion,
    coalesce(together, 0) AS companion_jobs
FROM counted LEFT JOIN companions USING (skill)"""

UNLISTED_SKILLS = f"""
SELECT {term("typed")} AS term,
    count(DISTINCT job_id) AS jobs, count(DISTINCT profile_id) AS profiles
FROM (SELECT job_id, unnest(tags) AS typed FROM served_jobs
    UNION ALL BY NAME SELECT profile_id, skill_name AS typed FROM candidate_skills)
WHERE term != '' AND NOT list_contains({SKILL_NAMES}, term) GROUP BY ALL"""
