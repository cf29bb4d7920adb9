"""DuckDB SQL for the tracker queries, which replay commands in order per (profile, job) pair."""

from rolemill.queries.common_sql import PERIOD_END, strip, utc_day

_VALIDATED_COMMANDS = f"""commands AS (
    SELECT DISTINCT * REPLACE (
        if(channel = 'agent', coalesce(profile_id, 1), greatest(profile_id, 1)) AS profile_id,
        lower({strip("stage")}) AS stage)
    FROM tracker_commands),
screened AS (
    SELECT commands.*, company, title, CASE
        WHEN coalesce(action, '') NOT IN ('save', 'stage', 'note') THEN 'unknown_action'
        WHEN action = 'note' THEN if(coalesce({strip("note")}, '') = '', 'blank_note', NULL)
        WHEN action = 'stage' AND coalesce(stage, '') NOT IN
            ('saved', 'applied', 'interviewing', 'rejected', 'offer', 'withdrawn') THEN 'bad_stage'
        WHEN served_jobs.job_id IS NULL THEN 'unknown_job'
        WHEN profile_id NOT IN (SELECT profile_id FROM candidate_profiles) THEN 'unknown_profile'
        END AS fault
    FROM commands LEFT JOIN served_jobs USING (job_id)),
verdicts AS (
    SELECT screened.*, coalesce(fault, if(action = 'note' AND application_id IS NULL
        AND count(*) FILTER (action = 'stage' AND fault IS NULL)
            OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq) = 0,
        'no_application', NULL)) AS error
    FROM screened LEFT JOIN job_applications USING (profile_id, job_id)),
accepted AS (FROM verdicts WHERE error IS NULL)"""

_EVENT_ORDER_WINDOW = "PARTITION BY profile_id, job_id ORDER BY ts NULLS FIRST, seq"
_IS_LATEST = """row_number()
    OVER (PARTITION BY profile_id, job_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1"""

_REPLAY = f"""{_VALIDATED_COMMANDS},
saves AS (
    SELECT profile_id, job_id, ts, seq, coalesce(ts, saved_at) AS saved_at,
        last(written IGNORE NULLS) OVER ({_EVENT_ORDER_WINDOW}) AS kept
    FROM (SELECT profile_id, job_id, saved_at, [notes] AS written FROM saved_jobs
        UNION ALL BY NAME
        SELECT profile_id, job_id, ts, seq, CASE WHEN channel = 'agent' THEN [nullif(note, '')]
            WHEN note IS NOT NULL THEN [note] END AS written
        FROM accepted WHERE action = 'save')),
bookmarks AS (SELECT profile_id, job_id, kept[1] AS notes, saved_at FROM saves QUALIFY {_IS_LATEST}),
states AS (
    SELECT seq, profile_id, job_id, (count(seq) OVER turns)::INT AS move_number,
        lag(stage) OVER turns AS previous_stage, lag(updated_at) OVER turns AS previous_updated_at,
        stage, last(follow_up_at IGNORE NULLS) OVER turns AS follow_up_at,
        coalesce(last(if(channel = 'agent', NULL, names) IGNORE NULLS) OVER turns, names)[1]
            AS company_snapshot,
        coalesce(last(if(channel = 'agent', NULL, names) IGNORE NULLS) OVER turns, names)[2]
            AS title_snapshot,
        first(created_at) OVER turns AS created_at, updated_at, ts
    FROM (SELECT profile_id, job_id, stage, follow_up_at, created_at, updated_at,
            [company_snapshot, title_snapshot] AS names FROM job_applications
        UNION ALL BY NAME
        SELECT profile_id, job_id, stage, follow_up_at, ts AS created_at, ts AS updated_at,
            [company, title] AS names, ts, seq, channel
        FROM accepted WHERE action = 'stage')
    WINDOW turns AS ({_EVENT_ORDER_WINDOW})),
history AS (SELECT * EXCLUDE (ts) FROM states WHERE seq IS NOT NULL),
applications AS (FROM states QUALIFY {_IS_LATEST}),
notes AS (
    SELECT false AS is_new, note_id AS ref_id, profile_id, job_id, note_text, n.created_at
    FROM interview_notes n LEFT JOIN job_applications USING (application_id)
    UNION ALL
    SELECT true, seq, profile_id, job_id, {strip("note")}, ts
    FROM accepted WHERE action = 'note')"""

VALIDATE_COMMANDS = f"""WITH {_VALIDATED_COMMANDS}
SELECT seq, profile_id, error IS NULL AS accepted, error,
    if(error IS NULL AND action = 'stage', stage, NULL) AS stage
FROM verdicts"""

# New rows may be assigned any unused ID, so these three queries omit the generated ID columns.
BOOKMARKS_WITHOUT_IDS = f"WITH {_REPLAY} SELECT * FROM bookmarks"

APPLICATIONS_WITHOUT_IDS = f"""WITH {_REPLAY}
SELECT profile_id, job_id, company_snapshot, title_snapshot, stage, follow_up_at, created_at,
    updated_at
FROM applications"""

NOTES_WITHOUT_IDS = f"WITH {_REPLAY} SELECT * FROM notes"

AUDIT_LOG_WITHOUT_JSON = f"""WITH {_REPLAY}
SELECT seq, a.profile_id,
    CASE action WHEN 'save' THEN 'save_job' WHEN 'stage' THEN 'move_application'
        ELSE 'add_interview_note' END AS tool_name,
    a.job_id AS arg_job_id, if(action = 'save', coalesce(note, ''), NULL) AS arg_notes,
    history.stage AS arg_stage, history.follow_up_at AS result_follow_up_at, ts AS created_at
FROM accepted a LEFT JOIN history USING (seq) WHERE channel = 'agent'"""

APPLY_TRACKER_COMMANDS = f"""WITH {_REPLAY}
SELECT profile_id, job_id, notes AS bookmark_notes, saved_at, stage, follow_up_at, updated_at,
    coalesce(n, 0) AS note_count
FROM (FROM bookmarks FULL JOIN applications USING (profile_id, job_id))
LEFT JOIN (SELECT profile_id, job_id, count(*) AS n FROM notes GROUP BY ALL)
    USING (profile_id, job_id)"""

STREAM_TRACKER = f"""WITH {_REPLAY}
SELECT profile_id, job_id, notes AS bookmark_notes, saved_at, company_snapshot, title_snapshot,
    stage, follow_up_at, created_at, updated_at
FROM bookmarks FULL JOIN applications USING (profile_id, job_id)"""

APPLICATION_HISTORY = f"WITH {_REPLAY} SELECT * FROM history"

APPLICATION_FUNNEL = f"""WITH {_REPLAY},
held AS (SELECT profile_id, job_id, list(stage) AS stages FROM states GROUP BY ALL)
SELECT date_trunc('week', {utc_day("created_at")})::DATE AS cohort_week, count(*) AS tracked,
    count(*) FILTER (list_has_any(stages, ['applied', 'interviewing', 'offer'])) AS applied,
    count(*) FILTER (list_has_any(stages, ['interviewing', 'offer'])) AS interviewed,
    count(*) FILTER (list_contains(stages, 'offer')) AS offered,
    count(*) FILTER (stage = 'rejected') AS rejected,
    count(*) FILTER (stage = 'withdrawn') AS withdrawn, offered / nullif(applied, 0) AS offer_rate
FROM applications JOIN held USING (profile_id, job_id) GROUP BY cohort_week"""

STAGE_TRANSITIONS = f"""WITH {_REPLAY}
SELECT from_stage, stage AS to_stage, count(*) AS moves,
    count(DISTINCT (profile_id, job_id)) AS applications,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM (SELECT *, coalesce(previous_stage, 'none') AS from_stage,
    (epoch_us(updated_at) - epoch_us(previous_updated_at)) / 3600000000 AS hours FROM history)
GROUP BY from_stage, stage"""

STREAM_STALE_ALERTS = f"""WITH {_VALIDATED_COMMANDS}
SELECT seq, profile_id, job_id, stage, ts + INTERVAL 168 HOURS AS stale_from,
    lead(ts) OVER ({_EVENT_ORDER_WINDOW}) AS cleared_at
FROM accepted WHERE action = 'stage'
QUALIFY stage IN ('saved', 'applied', 'interviewing')
    AND coalesce(cleared_at, {PERIOD_END}) > stale_from"""
