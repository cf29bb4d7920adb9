"""DuckDB statements for the queries on feed responses."""

import html.entities

from rolemill.queries.common_sql import SPACE, parse_timestamp, join_list, strip

_ITEMS = f"""documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM feed_payloads),
responses AS (
    SELECT *, CASE
        WHEN source NOT IN ('arrayfeed', 'pagedfeed') THEN 'unknown_source'
        WHEN document IS NULL THEN 'bad_json'
        WHEN source = 'arrayfeed' THEN if(json_type(document) = 'ARRAY', 'ok', 'bad_shape')
        WHEN json_type(document) != 'OBJECT' THEN 'bad_shape'
        WHEN json_type(document, '$.results') != 'ARRAY' THEN 'bad_shape'
        ELSE 'ok' END AS status,
        if(source = 'arrayfeed', json_extract(document, '$[*]'),
            json_extract(document, '$.results[*]')) AS entries
    FROM documents),
items AS (
    SELECT *, {strip("(item ->> 'id')")} AS native_id, CASE
        WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN source = 'arrayfeed' AND list_contains(json_keys(item), 'legal') THEN 'notice'
        WHEN coalesce(native_id, '') = '' THEN 'no_id'
        WHEN (item -> 'id')::VARCHAR IN ('false', '0', '0.0') THEN 'no_id'
        ELSE 'kept' END AS fate
    FROM (SELECT payload_id, source, fetched_at, unnest(entries) AS item,
            (generate_subscripts(entries, 1) - 1)::INT AS item_index
        FROM responses WHERE status = 'ok'))"""


def _json_text(path: str) -> str:
    falsy_values = """('null', 'false', '0', '0.0', '""')"""
    return f"CASE WHEN (item -> '$.{path}')::VARCHAR NOT IN {falsy_values} THEN item ->> '$.{path}' END"


def _text_by_source(array_path: str, paged_path: str) -> str:
    return f"coalesce(if(source = 'arrayfeed', {_json_text(array_path)}, {_json_text(paged_path)}), '')"


def _salary(key: str) -> str:
    digits = r"\d+(_\d+)*"
    text = strip(f"(item ->> '{key}')")
    number_pattern = rf"[+-]?({digits}(\.({digits})?)?|\.{digits})([eE][+-]?{digits})?"
    return f"""coalesce(CASE WHEN (item -> '{key}')::VARCHAR = 'true' THEN 1
        WHEN regexp_full_match({text}, '{number_pattern}')
        THEN TRY_CAST(trunc(TRY_CAST(replace({text}, '_', '') AS DOUBLE)) AS BIGINT) END, 0)"""


_FIELDS = f"""{_ITEMS},
fields AS (
    SELECT payload_id, item_index, source || ':' || native_id AS job_id, source,
        native_id AS source_native_id,
        coalesce(nullif({_text_by_source("url", "redirect_url")}, ''),
            {_text_by_source("apply_url", "redirect_url")}) AS source_url,
        coalesce(nullif({_text_by_source("apply_url", "redirect_url")}, ''), source_url) AS apply_url,
        {strip(_text_by_source("company", "company.display_name"))} AS company,
        {strip(_text_by_source("position", "title"))} AS title,
        if(source = 'arrayfeed' AND {_json_text("location")} IS NULL, 'Remote',
            {strip(_text_by_source("location", "location.display_name"))}) AS location,
        {_salary("salary_min")} AS salary_min, {_salary("salary_max")} AS salary_max,
        if(source = 'arrayfeed' AND json_type(item, '$.tags') = 'ARRAY', list_filter(
            list_transform(item ->> '$.tags[*]', lambda tag: {strip("tag")}),
            lambda tag: tag != ''), []) AS tags,
        if(source = 'arrayfeed', {_text_by_source("description", "description")},
            {strip(_text_by_source("description", "description"))}) AS description_html,
        description_html AS description_text,
        {_text_by_source("date", "created")} AS published_at, fetched_at AS ingested_at
    FROM items WHERE fate = 'kept')"""

# HTML5 named entities and the low numeric references it remaps, with hex-encoded replacement text.
_NAMED_ENTITIES = " ".join(
    f"&{name}={text.encode().hex()}" for name, text in html.entities.html5.items()
)
_LOW_NUMERIC_ENTITIES = [
    html.unescape(f"&#{codepoint};").encode().hex() for codepoint in range(160)
]

_PLAIN_TEXT = rf"""(coalesce(decoded, ''))
    .regexp_replace('(?i)<br{SPACE}*/?>', chr(10), 'g').regexp_replace('<[^>]+>', ' ', 'g')
    .regexp_replace('[ \t\x0b\f\r]+', ' ', 'g').regexp_replace('\n{SPACE}*\n', chr(10), 'g')"""

POSTINGS = f"""{_FIELDS},
entities AS (
    SELECT split_part(pair, '=', 1) AS name, decode(unhex(split_part(pair, '=', 2))) AS meaning
    FROM unnest(string_split('{_NAMED_ENTITIES}', ' ')) AS pairs(pair)),
pieces AS (
    SELECT payload_id, item_index, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(description_html,
            '&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z0-9]+;?|[^&]+|&') AS parts
        FROM fields WHERE source = 'arrayfeed')),
meanings AS (
    SELECT piece, arg_max(meaning || piece[length(name) + 1:], length(name)) AS meaning
    FROM (SELECT DISTINCT piece FROM pieces WHERE piece LIKE '&%')
    JOIN entities ON starts_with(piece, name) GROUP BY piece
    UNION ALL
    SELECT piece, CASE WHEN number < 160 THEN decode(unhex({_LOW_NUMERIC_ENTITIES}[number + 1]))
        WHEN number < 55296 OR number BETWEEN 57344 AND 1114111 THEN chr(number)
        ELSE chr(65533) END
    FROM (SELECT DISTINCT piece, TRY_CAST('0' || lower(trim(piece, '&#;')) AS INT) AS number
        FROM pieces WHERE piece LIKE '&#%')),
unescaped AS (
    SELECT payload_id, item_index,
        string_agg(coalesce(meaning, piece), '' ORDER BY place) AS decoded
    FROM pieces LEFT JOIN meanings USING (piece) GROUP BY ALL),
postings AS (
    SELECT fields.* REPLACE (
        if(source = 'arrayfeed', {strip(_PLAIN_TEXT)}, description_text) AS description_text)
    FROM fields LEFT JOIN unescaped USING (payload_id, item_index))"""

_RESPONSE_COUNTS = f"""{_ITEMS},
counted AS (
    SELECT payload_id, responses.source, responses.fetched_at, status,
        count(fate)::INT AS elements, count(*) FILTER (fate = 'kept')::INT AS records
    FROM responses LEFT JOIN items USING (payload_id) GROUP BY ALL)"""

READ_FEED_PAYLOADS = (
    f"WITH {_RESPONSE_COUNTS} SELECT * EXCLUDE (fetched_at) FROM counted"
)

READ_FEED_ITEMS = f"""WITH {_ITEMS}
SELECT payload_id, item_index, fate, if(fate = 'kept', native_id, NULL) AS source_native_id
FROM items"""

_FLAT_TAGS = f"* REPLACE ({join_list('tags', '|')} AS tags)"

UNION_SOURCES = f"WITH {POSTINGS} SELECT {_FLAT_TAGS} FROM postings"

NORMALIZE_ARRAY_FEED = f"{UNION_SOURCES} WHERE source = 'arrayfeed'"

NORMALIZE_PAGED_FEED = (
    f"WITH {_FIELDS} SELECT {_FLAT_TAGS} FROM fields WHERE source = 'pagedfeed'"
)

CLEAN_HTML = f"""WITH {POSTINGS}
SELECT payload_id, item_index, description_text FROM postings WHERE source = 'arrayfeed'"""

COERCE_SALARY = (
    f"WITH {_FIELDS} SELECT payload_id, item_index, salary_min, salary_max FROM fields"
)

CLEAN_TAGS = f"""WITH {_FIELDS}
SELECT payload_id, item_index, {join_list("tags", "|")} AS tags, len(tags)::INT AS tag_count
FROM fields WHERE source = 'arrayfeed'"""

STREAM_FEED_INGEST = f"""WITH {POSTINGS}
SELECT payload_id, item_index, job_id, company, title, location, salary_min, salary_max,
    description_text, {parse_timestamp("published_at")} AS published_at, ingested_at
FROM postings"""

STREAM_FEED_HEALTH = f"""WITH {_RESPONSE_COUNTS}
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    count(*) AS responses, count(*) FILTER (status != 'ok') AS failed,
    count(*) FILTER (status = 'ok' AND records = 0) AS empty, sum(records)::BIGINT AS records
FROM counted GROUP BY ALL"""
