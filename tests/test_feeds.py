"""Tests for parsing feed responses into postings, using synthetic and often deliberately malformed data."""

import json
import re

import pytest

from rolemill.feeds import Feed
from rolemill.operators import feeds
from rolemill.operators.curation import to_bronze
from rolemill.plans import ingest
from rolemill.plans.curate import curate_responses
from rolemill.queries.feeds import ingest_feed_files
from rolemill.schemas import BRONZE, FEED_PAYLOADS
from tests.odd_tables import make_edge_case_tables
from tests.plans import plan_of, written_frames
from tests.rows import collect_dicts, make_df, item, response, values


def postings(spark, body, source="arrayfeed"):
    return feeds.to_postings(make_df(spark, FEED_PAYLOADS, [response(1, body, source)]))


def test_unreadable_responses_are_quarantined_with_raw_body(spark, warehouse):
    responses = [
        response(1, [{"legal": None, "id": 1}, 3, item(7), item(7)]),
        response(2, '[{"id": 1}, {"id"'),
        response(3, {"results": []}),
        response(4, {"count": 0}, "pagedfeed"),
        response(5, {"results": None}, "pagedfeed"),
        response(6, [], "otherfeed"),
    ]
    status_df = ingest.check_responses(
        warehouse, make_df(spark, FEED_PAYLOADS, responses)
    )
    assert values(status_df, "payload_id status elements records") == [
        (1, "ok", 4, 2),
        (2, "bad_json", 0, 0),
        (3, "bad_shape", 0, 0),
        (4, "ok", 0, 0),
        (5, "bad_shape", 0, 0),
        (6, "unknown_source", 0, 0),
    ]
    quarantined_rows = values(
        warehouse.read(ingest.UNREADABLE_RESPONSES), "payload_id body"
    )
    assert quarantined_rows == [(n, responses[n - 1]["body"]) for n in (2, 3, 5, 6)]


def test_split_items_classifies_each_entry(spark):
    entries = [
        None,
        '{"id": 1}',
        {"legal": None},
        {"ID": 1},
        item(0),
        item(" "),
        item("0"),
        item(7),
    ]
    items_df = feeds.split_items(make_df(spark, FEED_PAYLOADS, [response(1, entries)]))
    assert [
        row[1:] for row in values(items_df, "item_index fate source_native_id")
    ] == [
        *[("not_object", None)] * 2,
        ("notice", None),
        *[("no_id", None)] * 3,
        ("kept", "0"),
        ("kept", "7"),
    ]


def test_missing_and_mistyped_fields_are_defaulted_or_coerced(spark):
    entries = [
        {
            "id": 1,
            "apply_url": " u ",
            "location": "",
            "tags": [" SQL ", None, 7],
            "company": 0,
        },
        {
            "id": 2,
            "url": "v",
            "location": " ",
            "tags": '["sql"]',
            "company": 40,
            "salary_min": {},
        },
    ]
    postings_df = postings(spark, entries)
    assert values(postings_df, "job_id source_url apply_url location company tags") == [
        ("arrayfeed:1", " u ", " u ", "Remote", "", ["SQL", "7"]),
        ("arrayfeed:2", "v", "v", "", "40", []),
    ]


def test_paged_feed_is_flattened_without_stripping_html(spark):
    entry = {
        "id": 1,
        "company": {"display_name": " Acme "},
        "description": " <b>a</b> ",
        "tags": ["x"],
    }
    [posting] = collect_dicts(postings(spark, {"results": [entry]}, "pagedfeed"))
    assert (posting["company"], posting["location"], posting["tags"]) == (
        "Acme",
        "",
        [],
    )
    assert posting["description_text"] == posting["description_html"] == "<b>a</b>"


def test_duplicate_json_key_uses_last_value(spark):
    assert values(postings(spark, '[{"id": 1, "id": 2}]'), "job_id") == ["arrayfeed:2"]


@pytest.mark.parametrize(
    "extreme",
    [
        '"' + "x" * 20_000_001 + '"',
        "9" * 1001,
        "0." + "9" * 1001,
        "[" * 50_000 + "]" * 50_000,
    ],
    ids=["long string", "long integer", "long fraction", "deep nesting"],
)
def test_extreme_value_does_not_drop_items_from_valid_response(spark, extreme):
    body = (
        '[{"id": 1, "company": "A[\\"", "x": %s}, {"id": 2, "salary_min": 7.5}]'
        % extreme
    )
    assert values(postings(spark, body), "job_id company salary_min") == [
        ("arrayfeed:1", 'A["', 0),
        ("arrayfeed:2", "", 7),
    ]
    malformed_responses = [
        response(1, text)
        for text in (body[:-1], body + "x", body.replace("7.5", "NaN"))
    ]
    status_df = feeds.check_responses(
        make_df(spark, FEED_PAYLOADS, malformed_responses)
    )
    assert values(status_df, "status") == ["bad_json"] * 3


def test_response_with_deeply_nested_syntax_error_is_rejected(spark):
    assert postings(
        spark, '[{"id": 1, "x": %s}]' % ("[" * 2000 + "1 2" + "]" * 2000)
    ).isEmpty()


def test_forty_digit_ids_do_not_lose_precision(spark):
    ids = [10**39 + 1, 10**39 + 2]
    postings_df = postings(spark, [{"id": n} for n in ids])
    assert values(postings_df, "source_native_id") == list(map(str, ids))


def test_curation_reads_and_parses_each_body_once(large_warehouse):
    with written_frames() as captured_dfs:
        curate_responses(large_warehouse, large_warehouse.read(FEED_PAYLOADS), "run")
    plans = "".join(map(plan_of, captured_dfs))
    assert len(re.findall(r"ReadSchema: .*\bbody:", plans)) == 1
    assert plans.count("parseJson(concat") == 1


def test_new_feed_requires_only_configuration(spark):
    feed = Feed("board", {"id": "$.ref", "title": "$.role.name"}, items_key="openings")
    responses = [
        response(1, {"openings": [{"ref": 5, "role": {"name": "Picker"}}]}, "board")
    ]
    postings_df = feeds.to_postings(make_df(spark, FEED_PAYLOADS, responses), [feed])
    assert BRONZE.conform(to_bronze(postings_df, "run")).count() == 1
    assert values(postings_df, "job_id title company salary_min tags") == [
        ("board:5", "Picker", "", 0, [])
    ]


def write_landing_files(landing_dir, responses) -> str:
    for payload in responses:
        if payload["body"] is not None:
            (landing_dir / payload["source"]).mkdir(parents=True, exist_ok=True)
            path = landing_dir / payload["source"] / f"{payload['payload_id']}.json"
            path.write_bytes(payload["body"].encode())
    return str(landing_dir)


def test_file_ingestion_matches_table_ingestion(spark, tmp_path):
    responses = make_edge_case_tables()[FEED_PAYLOADS]
    from_files_df = ingest_feed_files(spark, write_landing_files(tmp_path, responses))
    from_table_df = feeds.to_postings(make_df(spark, FEED_PAYLOADS, responses))
    columns = " ".join(from_files_df.columns)
    assert values(from_files_df, columns) == values(from_table_df, columns) != []


def test_unreadable_files_are_reported_by_name(warehouse, tmp_path):
    bodies = [json.dumps([item(1)], indent=2), "", "[{"]
    landing_dir = write_landing_files(
        tmp_path / "día 1%", [response(n, body) for n, body in enumerate(bodies)]
    )
    (tmp_path / "día 1%/arrayfeed/latin.json").write_bytes('["é"]'.encode("latin-1"))
    assert values(ingest.ingest_files(warehouse, landing_dir), "job_id") == [
        "arrayfeed:1"
    ]
    reported_paths = values(warehouse.read(ingest.UNREADABLE_RESPONSES), "file")
    assert [path.rpartition("/")[2] for path in reported_paths] == [
        "1.json",
        "2.json",
        "latin.json",
    ]
