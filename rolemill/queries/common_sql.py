"""Shared SQL fragments for the DuckDB reference queries used in tests.

Business rules are deliberately reimplemented without the library's constants, so that a bug in
either implementation shows up as a mismatch.
"""

SPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PERIOD_START = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
PERIOD_END = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

# Each skill's canonical name, followed by its aliases.
_SKILLS = (
    "python, sql, spark|pyspark, databricks, airflow, dbt, kafka, aws|amazon web services, azure,"
    " gcp|google cloud, snowflake, postgres|postgresql, docker, kubernetes|k8s, terraform, mlflow,"
    " delta lake"
).split(", ")
SKILL_NAMES = [pattern.partition("|")[0] for pattern in _SKILLS]

_PLACEHOLDER = (
    "your job description here|lorem ipsum|career at|sorry, no results|classic get a job"
    r"|(job title|how apply)(\r\n|[\n\r\x85\x{2028}\x{2029}])?$"
)
_DATA_TITLE = (
    "data engineer|analytics engineer|data platform|data scientist|machine learning|ml engineer"
    "|ai engineer|artificial intelligence|business intelligence|bi engineer|etl engineer"
    "|database engineer|data architect|data analyst|analytics developer"
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def term(text: str) -> str:
    """Normalize a raw skill or tag: lowercase, trim and collapse whitespace."""
    return f"regexp_replace({strip(f'lower({text})')}, '{SPACE}+', ' ', 'g')"


def collapse_whitespace(text: str) -> str:
    """Replace each run of ASCII whitespace with a single space."""
    return rf"regexp_replace({text}, '[\t-\r ]+', ' ', 'g')"


def join_list(items: str, separator: str = ",") -> str:
    """Join a list's non-null items into a string: '' for an empty list, null for a null list."""
    joined = f"coalesce(list_aggregate({items}, 'string_agg', '{separator}'), '')"
    return f"CASE WHEN {items} IS NOT NULL THEN {joined} END"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, yielding null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN {text} || ' 00:00:00Z'
        WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {text}
        END AS TIMESTAMPTZ)"""


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def whole_days(start: str, end: str) -> str:
    """Count the complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)::INT"


def normalize_name(text: str) -> str:
    """Normalize a company, title or location for the deduplication key."""
    return f"""lower({collapse_whitespace(f"trim({text}, ' ')")})"""


def _has_word(pattern: str) -> str:
    boundary = r"[^\pL\p{Nd}_]"
    return f"regexp_matches(' ' || searched || ' ', '{boundary}({pattern}){boundary}')"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def scored(postings: str) -> str:
    """Add quality and relevance scores, `flags`, `skills`, `tidy_text` and `dedup_key` to postings."""
    skill_exprs = (
        f"if({_has_word(pattern)}, '{name}', '')"
        for name, pattern in zip(SKILL_NAMES, _SKILLS)
    )
    return f"""(
    SELECT *,
        greatest(0, 100 - if(is_short, 40, 0) - if(bad_title, 35, 0) - if(bad_text, 25, 0)
            - if(length(trim(title, ' ')) < 4, 20, 0) - if(length(trim(company, ' ')) < 2, 20, 0)
            - if(bad_url, 10, 0)) AS quality_score,
        list_filter([if(is_short, 'short_description', ''), if(bad_title, 'placeholder_title', ''),
            if(bad_text, 'placeholder_description', ''), if(bad_url, 'missing_source_url', '')],
            lambda flag: flag != '') AS flags,
        if(regexp_matches({_ascii_lower("title")}, '{_DATA_TITLE}'), 55, 0)
            + if({_has_word("python")}, 10, 0) + if({_has_word("sql")}, 10, 0)
            + if({_has_word("spark|databricks")}, 15, 0)
            + if({_has_word("data pipeline|etl|elt|lakehouse")}, 10, 0) AS relevance_score,
        list_filter([{", ".join(skill_exprs)}], lambda skill: skill != '') AS skills,
        sha256(concat_ws('||', {normalize_name("company")}, {normalize_name("title")},
            {normalize_name("location")})) AS dedup_key
    FROM (
        SELECT *,
            length(trim(tidy_text, ' ')) < 180 AS is_short,
            regexp_matches({_ascii_lower("title")}, '{_PLACEHOLDER}') AS bad_title,
            regexp_matches({_ascii_lower("tidy_text")}, '{_PLACEHOLDER}') AS bad_text,
            NOT regexp_matches({_ascii_lower("source_url")}, '^https?://') AS bad_url,
            lower(concat(title, ' ', company, ' ', location, ' ', tidy_text, ' ',
                {join_list("tags", " ")})) AS searched
        FROM (SELECT *, {collapse_whitespace("description_text")} AS tidy_text FROM {postings})))"""


RECORDS = f"""records AS (
    SELECT * REPLACE ({parse_timestamp("published_at")} AS published_at,
        {parse_timestamp("ingested_at")} AS ingested_at)
    FROM {scored("raw_postings")})"""

LAYERS = """silver AS (
    SELECT * REPLACE (tidy_text AS description_text) FROM records
    QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY quality_score DESC,
        published_at DESC NULLS LAST, job_id, ingested_at DESC NULLS LAST) = 1),
gold AS (FROM silver WHERE quality_score >= 65)"""

JOBS = f"jobs AS {scored('served_jobs')}"

OWN_SKILLS = f"""own AS (
    SELECT profile_id, list(DISTINCT {term("skill_name")}) AS own_skills
    FROM candidate_skills SEMI JOIN candidate_profiles USING (profile_id)
    WHERE {term("skill_name")} != '' GROUP BY profile_id)"""

_MATCHED = "list_sort(list_filter(skills, lambda s: list_contains(own_skills, s)))"
_MISSING = (
    "list_sort(list_filter(skills, lambda s: list_contains(own_skills, s) IS NOT TRUE))"
)
GAP_COLUMNS = f"""{join_list(_MATCHED)} AS matched_skills, {join_list(_MISSING)} AS missing_skills,
    if(len(skills) = 0, 0.5, len({_MATCHED}) / len(skills)) AS skill_overlap"""
