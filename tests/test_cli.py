"""End-to-end CLI tests covering file ingestion, search, application tracking and reports."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest

from rolemill import cli
from rolemill.plans.search import REJECTED_REQUESTS, SEARCH_MATCHES
from rolemill.schemas import (
    GOLD,
    PROFILE_REQUESTS,
    RAW_POSTINGS,
    SEARCH_REQUESTS,
    SERVED_JOBS,
    TRACKER_COMMANDS,
)
from rolemill.sources.inputs import open_tables
from rolemill.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    at_hour,
    command,
    item,
    job,
    profile_request,
    raw_posting,
    request,
    values,
    write_file,
    write_tables,
)


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Run a CLI job on the test warehouse, with an optional input table, and return its report."""

    def run_job(command_line: str, table=None, rows=()):
        args = [*command_line.split(), "--target", str(tmp_path / "warehouse")]
        if table:
            input_dir = tmp_path / args[0]
            write_file(input_dir / "input.parquet", table, rows)
            args += ["--input", str(input_dir)]
        cli.main(args)
        warehouse.refresh()
        return json.loads(capsys.readouterr().out or "null")

    return run_job


def test_end_to_end_from_ingestion_to_search_and_stale_report(
    spark, run, warehouse, tmp_path
):
    (tmp_path / "landing/arrayfeed").mkdir(parents=True)
    items = [item(1), item(2, position="Beekeeper", tags=["sql"])]
    (tmp_path / "landing/arrayfeed/1.json").write_text(json.dumps(items))
    refresh_report = run(
        f"refresh-serving --landing --input {tmp_path}/landing --run-id r --model-name m"
    )
    assert refresh_report == {"stages_run": ["curate", "publish", "embed"]}

    seed_request = profile_request(
        1, "ensure", {"display_name": "Demo", "skills": ["SQL"]}
    )
    assert run("ensure-profiles", PROFILE_REQUESTS, [seed_request]) == {"created": 1}
    [demo_id] = values(warehouse.read("profiles"), "profile_id")

    assert run("build-index --model-name m")["cells"] == 2
    requests = [
        request(
            profile_id=demo_id, query_text="beekeeper", top_k="1", query_embedding=None
        )
    ]
    run("search-jobs --model-name m --encode --indexed", SEARCH_REQUESTS, requests)
    matches_df = warehouse.read(SEARCH_MATCHES)
    assert values(matches_df, "title matched_skills") == [("Beekeeper", ["sql"])]
    with pytest.raises(SystemExit, match="index is of model m"):
        run(
            "search-jobs --model-name other --encode --indexed",
            SEARCH_REQUESTS,
            requests,
        )
    assert run("update-index --model-name m")["chunks"] == 2

    commands = [
        command(1, "stage", "arrayfeed:2", profile_id=demo_id, stage="applied"),
        command(2, "undo"),
    ]
    assert run("apply-commands", TRACKER_COMMANDS, commands) == {
        "accepted": 1,
        "unknown_action": 1,
    }
    as_of_args = (
        f"--tables {warehouse.folder.path} --output {tmp_path}/stale --as-of 2025-03-20"
    )
    cli.main(f"query stale_applications {as_of_args}".split())
    stale_df = spark.read.parquet(f"{tmp_path}/stale")
    assert values(stale_df, "title days_stale") == [("Beekeeper", 18)]
    today_args = f"--tables {warehouse.folder.path} --output {tmp_path}/today"
    cli.main(f"query stale_applications {today_args}".split())
    [days] = values(spark.read.parquet(f"{tmp_path}/today"), "days_stale")
    assert days == pytest.approx((datetime.now(timezone.utc) - at_hour(1)).days, abs=1)


def test_named_query_writes_rejected_rows_to_target(run, warehouse, tmp_path):
    overrides = {SEARCH_REQUESTS: [request(1), request(2, query_text=" ")]}
    tables_dir = write_tables(tmp_path / "tables", make_edge_case_tables() | overrides)
    run(f"query search_jobs --tables {tables_dir} --output {tmp_path}/matches")
    assert values(warehouse.read(REJECTED_REQUESTS), "request_id") == [2]


def test_adopted_tables_are_curated_merged_and_exported(
    spark, run, warehouse, tmp_path
):
    exports_dir = write_tables(tmp_path / "exports", {SERVED_JOBS: [job("gone")]})
    assert all(
        table["source_available"] for table in run(f"init --adopt {exports_dir}")
    )
    embed_report = run(
        "embed-pending --model-name m --chunk-size 200 --chunk-overlap 0"
    )
    assert embed_report["chunks_embedded"] == 2

    assert (
        run("curate-postings --run-id r", RAW_POSTINGS, [raw_posting("a")])["gold_rows"]
        == 1
    )
    run("stream-curation --run-id s", RAW_POSTINGS, [raw_posting("b")])
    assert values(warehouse.read(GOLD), "job_id run_id") == [("a", "r"), ("b", "s")]
    assert run("publish-gold --changes-only") == {"refused_ids": 0}
    assert run("prune-vectors --model-name m") == {"orphan": 2}
    folder = run(f"export-json --output {tmp_path}/export")["folder"]
    assert values(spark.read.json(folder), "job_id") == ["a", "b"]


def test_stream_processes_files_landed_since_last_run(run, warehouse, tmp_path):
    posting = {"company": "Acme", "location": "Remote"}
    nested = {name: {"display_name": value} for name, value in posting.items()}
    preferred = item(
        2, **nested, title="Fruit Picker", redirect_url="https://jobs.example/2"
    )
    bodies = {
        "arrayfeed": [item(1, url="", **posting)],
        "pagedfeed": {"results": [preferred]},
    }
    for number, (feed, body) in enumerate(bodies.items(), 1):
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / f"{number}.json").write_text(json.dumps(body))
        run(f"stream-feed-curation --landing --input {tmp_path}/landing --run-id r")
        assert values(warehouse.read(GOLD), "job_id") == [f"{feed}:{number}"]


def test_missing_table_or_empty_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no table named gold_postings"):
        run("publish-gold")
    with pytest.raises(SystemExit, match="no job records"):
        run("curate-postings --run-id r", RAW_POSTINGS, [])


def test_remaining_jobs_write_their_output_tables(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", make_edge_case_tables())
    postings_path, requests_path = (
        f"{tables_dir}/{name}.parquet" for name in ("raw_postings", "profile_requests")
    )
    backfill_args = f"--input {tables_dir} --backfill 1"
    search_args = f"--model-name enc-v2 --requests {tables_dir}/search_requests.parquet"
    output_table_by_command = {
        f"curate-feeds --run-id r --input {tables_dir}/feed_payloads.parquet": "gold_postings",
        f"curate-by-month --run-id r --input {postings_path}": "curation_runs",
        f"curate-to-catalog --run-id r --database lines --input {postings_path}": "silver_postings",
        "embed-outdated --model-name enc-v2": "job_embeddings",
        f"save-profiles --input {requests_path}": "skills",
        f"delete-profiles --input {requests_path}": "applications",
        f"summarize-days --run-id r --input {postings_path}": "daily_sketches",
        "fit-match-weights": "fitted_match_weights",
        "estimate-salaries": "salary_model",
        f"stream-responses --run-id r {backfill_args}": "bronze_postings",
        f"stream-feed-health {backfill_args}": "feed_health",
        f"stream-embeddings --model-name m {backfill_args}": "job_embeddings",
        f"stream-searches {search_args} {backfill_args}": "standing_matches",
        f"stream-commands {backfill_args}": "agent_action_log",
        f"stream-stale-alerts {backfill_args}": "stale_alerts",
        "compact --table skills": "skills",
    }

    def run_and_check_output(command_line: str) -> bool:
        target = tmp_path / command_line.split()[0]
        source = open_tables(spark, tables_dir)
        Warehouse(spark, str(target)).copy_from(source, *source.names())
        cli.main([*command_line.split(), "--target", str(target)])
        parts = Warehouse(spark, str(target)).parts(
            output_table_by_command[command_line]
        )
        return any(str(target) in folder for folder in parts.folders())

    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(run_and_check_output, output_table_by_command))
