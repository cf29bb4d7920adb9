"""DuckDB reference queries for profiles, bookmarks and applications."""

from rolemill.queries.common_sql import PERIOD_START, join_list, strip, whole_days
from rolemill.queries.embedding_sql import vector_status
from rolemill.queries.serving_sql import CORPUS_STATS

_IS_ACTIVE = "stage IN ('saved', 'applied', 'interviewing')"


def _typed_json_field(key: str, *types: str) -> str:
    return f"if(list_contains({list(types)}, json_type(doc, '$.{key}')), doc ->> '$.{key}', NULL)"


def _json_list_field(key: str) -> str:
    return f"if(json_type(doc, '$.{key}') = 'ARRAY', doc ->> '$.{key}[*]', [])"


_BODIES = f"""bodies AS (
    SELECT request_id, ts, action, profile_id,
        coalesce(nullif({_typed_json_field("display_name", "VARCHAR")}, ''), 'Candidate') AS display_name,
        {_typed_json_field("headline", "VARCHAR")} AS headline, {_json_list_field("target_roles")} AS target_roles,
        {_json_list_field("preferred_locations")} AS preferred_locations,
        json_type(doc, '$.remote_only') IS NULL
            OR ({_typed_json_field("remote_only", "BOOLEAN")} = 'true') IS TRUE AS remote_only,
        TRY_CAST({_typed_json_field("min_salary", "BIGINT", "UBIGINT")} AS INT) AS min_salary,
        {_typed_json_field("resume_text", "VARCHAR")} AS resume_text, {_json_list_field("skills")} AS skills
    FROM (SELECT DISTINCT *, if(json_valid(body), body, '{{}}')::JSON AS doc
        FROM profile_requests))"""

_SAVES = f"""{_BODIES},
saves AS (
    SELECT bodies.*, stored.created_at IS NULL AS is_new,
        if(is_new, request_id, profile_id) AS ref_id,
        coalesce(stored.created_at, ts) AS created_at, ts AS updated_at
    FROM bodies LEFT JOIN candidate_profiles stored USING (profile_id) WHERE action = 'save'
    QUALIFY row_number()
        OVER (PARTITION BY is_new, ref_id ORDER BY ts DESC, request_id DESC) = 1)"""

PROFILES_WITH_SKILLS = """
SELECT profile_id, display_name, headline, remote_only, min_salary,
    coalesce(string_agg(skill_name, '|' ORDER BY skill_name), '') AS skills,
    coalesce(string_agg(normalized_skill, '|' ORDER BY normalized_skill), '') AS normalized_skills,
    count(skill_id) AS skill_count
FROM candidate_profiles LEFT JOIN candidate_skills USING (profile_id) GROUP BY ALL"""

# IDs are excluded because a new profile may be assigned any unused ID.
SAVED_PROFILES_WITHOUT_IDS = f"""WITH {_SAVES}
SELECT is_new, ref_id, display_name, headline, {join_list("target_roles", "|")} AS target_roles,
    {join_list("preferred_locations", "|")} AS preferred_locations, remote_only, min_salary,
    resume_text, created_at, updated_at
FROM (FROM saves UNION ALL BY NAME
    SELECT *, false AS is_new, profile_id AS ref_id FROM candidate_profiles
    WHERE profile_id NOT IN (SELECT ref_id FROM saves WHERE NOT is_new))"""

REPLACE_SKILLS = f"""WITH {_SAVES},
named AS (
    SELECT is_new, ref_id, place, {strip("typed")} AS name
    FROM (SELECT *, unnest(skills) AS typed, generate_subscripts(skills, 1) AS place FROM saves))
SELECT is_new, ref_id, lower(name) AS normalized_skill, arg_min(name, place) AS skill_name
FROM named WHERE name != '' GROUP BY ALL
UNION ALL
SELECT false, profile_id, normalized_skill, skill_name FROM candidate_skills
WHERE profile_id NOT IN (SELECT ref_id FROM saves WHERE NOT is_new)"""

ENSURE_PROFILES = f"""WITH {_BODIES}
SELECT request_id, display_name, lowest IS NULL AS is_new,
    coalesce(lowest, first(request_id) OVER (PARTITION BY display_name ORDER BY ts, request_id))
        AS ref_id,
    is_new AND ref_id = request_id AS created
FROM bodies
LEFT JOIN (SELECT display_name, min(profile_id) AS lowest FROM candidate_profiles GROUP BY ALL)
    USING (display_name)
WHERE action = 'ensure'"""

CASCADE_DELETE = """WITH doomed AS (
    SELECT profile_id FROM candidate_profiles
    INTERSECT SELECT profile_id FROM profile_requests WHERE action = 'delete')
SELECT * FROM (
    SELECT 'candidate_profiles' AS table_name, profile_id AS row_id, profile_id
    FROM candidate_profiles
    UNION ALL SELECT 'candidate_skills', skill_id, profile_id FROM candidate_skills
    UNION ALL SELECT 'saved_jobs', saved_job_id, profile_id FROM saved_jobs
    UNION ALL SELECT 'job_applications', application_id, profile_id FROM job_applications
    UNION ALL SELECT 'interview_notes', note_id, profile_id
    FROM interview_notes JOIN job_applications USING (application_id))
WHERE profile_id IN (FROM doomed)"""


def _any_null(columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns.split())


def _is_duplicate(columns: str) -> str:
    has_duplicate_key = f"count(*) OVER (PARTITION BY {', '.join(columns.split())}) > 1"
    return f"{has_duplicate_key} AND NOT ({_any_null(columns)})"


def _is_orphaned(parent: str, column: str) -> str:
    parent_exists = (
        f"EXISTS (FROM {parent} parent WHERE parent.{column} = audited.{column})"
    )
    return f"{column} IS NOT NULL AND NOT {parent_exists}"


_NO_PROFILE = _is_orphaned("candidate_profiles", "profile_id")
_VIOLATION_CONDITIONS = {
    "candidate_profiles": {
        "not_null": _any_null(
            "profile_id display_name target_roles preferred_locations remote_only created_at"
            " updated_at"
        ),
        "primary_key": _is_duplicate("profile_id"),
    },
    "candidate_skills": {
        "not_null": _any_null(
            "skill_id profile_id skill_name normalized_skill created_at"
        ),
        "primary_key": _is_duplicate("skill_id"),
        "unique": _is_duplicate("profile_id normalized_skill"),
        "foreign_key": _NO_PROFILE,
    },
    "job_embeddings": {
        "not_null": _any_null(
            "embedding_id job_id chunk_index chunk_text embedding model_name created_at"
        ),
        "primary_key": _is_duplicate("embedding_id"),
        "unique": _is_duplicate("job_id chunk_index model_name"),
        "check": "chunk_index < 0 OR embedding IS NOT NULL"
        f" AND {vector_status('embedding')} NOT IN ('ok', 'zero')",
    },
    "saved_jobs": {
        "not_null": _any_null("saved_job_id profile_id job_id saved_at"),
        "primary_key": _is_duplicate("saved_job_id"),
        "unique": _is_duplicate("profile_id job_id"),
        "foreign_key": _NO_PROFILE,
    },
    "job_applications": {
        "not_null": _any_null(
            "application_id profile_id job_id stage created_at updated_at"
        ),
        "primary_key": _is_duplicate("application_id"),
        "unique": _is_duplicate("profile_id job_id"),
        "foreign_key": _NO_PROFILE,
        "check": f"NOT ({_IS_ACTIVE} OR stage IN ('rejected', 'offer', 'withdrawn'))",
    },
    "interview_notes": {
        "not_null": _any_null("note_id application_id note_text created_at"),
        "primary_key": _is_duplicate("note_id"),
        "foreign_key": _is_orphaned("job_applications", "application_id"),
    },
}

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (is_broken) AS violations,
        count(*) AS checked_rows FROM (SELECT {condition} AS is_broken FROM {table} audited)"""
    for table, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)

LOOKUP_POSTINGS = """
SELECT saved_job_id, profile_id, job_id, served_jobs.job_id IS NOT NULL AS found, company, title,
    location, salary_min, salary_max, source_url, apply_url, description_text, published_at
FROM saved_jobs LEFT JOIN served_jobs USING (job_id)"""

LIST_APPLICATIONS = """
SELECT application_id, profile_id,
    (row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, application_id))::INT
        AS list_rank,
    job_id, company_snapshot AS company, title_snapshot AS title, stage, follow_up_at, created_at,
    updated_at
FROM job_applications"""

STALE_APPLICATIONS = f"""
SELECT application_id, profile_id, job_id, company_snapshot AS company, title_snapshot AS title,
    stage, updated_at, {whole_days("updated_at", PERIOD_START)} AS days_stale,
    (row_number() OVER (PARTITION BY profile_id ORDER BY updated_at, application_id))::INT
        AS stale_rank
FROM job_applications WHERE {_IS_ACTIVE} AND updated_at < {PERIOD_START} - INTERVAL 168 HOURS"""

STAGE_BOARD = """
SELECT profile_id, stage,
    (count(application_id) OVER (lane ORDER BY updated_at DESC, application_id))::INT AS slot,
    stage_order, count(application_id) OVER lane AS stage_count, application_id,
    if(application_id IS NULL, NULL, coalesce(company_snapshot, '')) AS company,
    coalesce(nullif(title_snapshot, ''), job_id) AS title
FROM (SELECT profile_id, unnest(['saved', 'applied', 'interviewing', 'offer']) AS stage,
    unnest([1, 2, 3, 4]) AS stage_order FROM candidate_profiles)
LEFT JOIN job_applications USING (profile_id, stage)
WINDOW lane AS (PARTITION BY profile_id, stage)"""

FOLLOW_UPS_DUE = f"""
SELECT application_id, profile_id, job_id, stage, follow_up_at,
    {whole_days("follow_up_at", PERIOD_START)} AS days_overdue,
    job_id IN (SELECT job_id FROM served_jobs) AS job_served,
    coalesce(n, 0) AS note_count, last_note
FROM job_applications LEFT JOIN (
    SELECT application_id, count(*) AS n, last(note_text ORDER BY created_at, note_id) AS last_note
    FROM interview_notes GROUP BY ALL) USING (application_id)
WHERE {_IS_ACTIVE} AND follow_up_at <= {PERIOD_START}"""

PROFILE_ACTIVITY = """
SELECT profile_id,
    (SELECT count(*) FROM saved_jobs s WHERE s.profile_id = p.profile_id) AS saved,
    (SELECT count(*) FROM job_applications a WHERE a.profile_id = p.profile_id) AS applications
FROM candidate_profiles p"""

DASHBOARD_STATS = f"""
SELECT *, (SELECT count(*) FROM job_embeddings) AS embedding_chunks,
    (SELECT count(DISTINCT job_id) FROM job_embeddings) AS embedded_jobs, true AS source_available
FROM ({PROFILE_ACTIVITY}), ({CORPUS_STATS})"""
