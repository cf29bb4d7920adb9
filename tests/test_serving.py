"""Tests for serving table setup, publishing, export and refresh, and for the dashboard."""

import json
from datetime import datetime

import pytest

from rolemill.operators import curation
from rolemill.plans import index, publish, setup
from rolemill.plans.dashboard import dashboard
from rolemill.plans.embed import EmbeddingModel
from rolemill.plans.refresh import refresh_serving
from rolemill.queries.serving import export_jobs_json, tracked_job_notices
from rolemill.schemas import (
    APPLICATIONS,
    FEED_PAYLOADS,
    JOB_EMBEDDINGS,
    OPERATIONAL_TABLES,
    PROFILES,
    RAW_POSTINGS,
    SAVED_JOBS,
    SERVED_JOBS,
)
from rolemill.sources import exports
from rolemill.sources.inputs import open_tables
from tests.failures import stopping_at_commit
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    PLAIN_TEXT,
    application,
    at_hour,
    bookmark,
    collect_dicts,
    make_df,
    item,
    job,
    profile,
    raw_posting,
    response,
    values,
    write_tables,
)


@pytest.fixture
def gold(spark):
    same_date = {"published_at": job()["published_at"].isoformat()}
    records = [
        raw_posting("same", **same_date),
        raw_posting("edited", salary_min=None, tags=["x"], **same_date),
        raw_posting("new"),
        raw_posting("twice", title="First title"),
        raw_posting("twice", title="Second title"),
    ]
    bronze_df = curation.to_bronze(make_df(spark, RAW_POSTINGS, records), "run")
    return curation.to_gold(curation.to_silver(bronze_df))


@pytest.fixture
def served(stocked):
    return stocked(
        {SERVED_JOBS: [job(job_id) for job_id in ("same", "edited", "gone", "twice")]}
    )


def test_publish_snapshot_overwrites_atomically_and_rejects_duplicate_ids(served, gold):
    with stopping_at_commit(1):
        publish.publish_snapshot(served, gold)
    assert values(served.read(SERVED_JOBS), "job_id") == [
        "edited",
        "gone",
        "same",
        "twice",
    ]

    publish.publish_snapshot(served, gold)
    assert values(served.read(SERVED_JOBS), "job_id") == ["edited", "new", "same"]
    assert set(served.read(SERVED_JOBS.name).columns) == set(gold.columns)
    assert values(served.read(publish.REJECTED_IDS), "job_id gold_rows") == [
        ("twice", 2)
    ]


def test_publish_changes_applies_all_changes_except_conflicts(served, gold):
    assert values(
        publish.publish_changes(served, gold), "job_id change_type changed_columns"
    ) == [
        ("edited", "update", ["salary_min", "tags"]),
        ("gone", "delete", []),
        ("new", "insert", []),
        ("twice", "conflict", []),
    ]
    merged = dict(values(served.read(SERVED_JOBS), "job_id ingested_at"))
    assert list(merged) == ["edited", "new", "same", "twice"]
    assert merged["same"] == merged["twice"] == job()["ingested_at"] != merged["edited"]

    assert values(publish.publish_changes(served, gold), "change_type") == ["conflict"]
    assert dict(values(served.read(SERVED_JOBS), "job_id ingested_at")) == merged


def test_publish_changes_after_snapshot_includes_quality_scores(served, gold):
    publish.publish_snapshot(served, gold.filter("job_id = 'same'"))
    publish.publish_changes(served, gold)
    assert values(served.read(SERVED_JOBS.name), "quality_score") == [100] * 3


def test_setup_creates_readable_tables_and_is_idempotent(spark, stocked):
    warehouse = stocked({PROFILES: [profile()]})
    first_run_df = setup.create_operational_tables(warehouse)
    assert values(first_run_df.filter("NOT created"), "table_name row_count") == [
        ("profiles", 1)
    ]
    second_run_df = setup.create_operational_tables(warehouse)
    assert values(second_run_df, "created source_available") == [(False, False)] * 8
    for table in OPERATIONAL_TABLES:
        assert (
            spark.read.parquet(*warehouse.parts(table).folders()).schema == table.schema
        )


def test_json_export_round_trips(cluster_like, tmp_path):
    jobs = [
        *make_edge_case_tables()[SERVED_JOBS],
        job("breaks", title='"a"\\\r\n\x00\x85 😀'),
    ]
    lines = collect_dicts(
        export_jobs_json(cluster_like, write_tables(tmp_path, {SERVED_JOBS: jobs}))
    )
    assert all(len(line["document"].splitlines()) == 1 for line in lines)
    assert {line["job_id"]: json.loads(line["document"]) for line in lines} == {
        row["job_id"]: json.loads(json.dumps(row, default=datetime.isoformat))
        for row in jobs
    }


def test_exports_and_views_reflect_table_changes(spark, served, gold, tmp_path):
    export_dir = str(tmp_path / "export")
    exports.export_json(served.read(SERVED_JOBS), export_dir)
    served.register_views("serving", jobs=SERVED_JOBS)
    publish.publish_changes(served, gold)
    exports.export_json(served.read(SERVED_JOBS), export_dir)
    for df in (spark.read.json(export_dir), spark.table("serving.jobs")):
        assert values(df, "job_id") == ["edited", "new", "same", "twice"]


def test_export_does_not_overwrite_unrelated_files(served, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(exports.NotAnExportError):
        exports.export_json(served.read(SERVED_JOBS), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_notices_report_changes_to_tracked_jobs(spark, tmp_path):
    same_date = {"published_at": job()["published_at"].isoformat()}
    tables = {
        SERVED_JOBS: [
            job(job_id) for job_id in ("same", "edited", "closed", "moved", "twice")
        ],
        RAW_POSTINGS: [
            raw_posting("same", **same_date),
            raw_posting("edited", salary_min=5, **same_date),
            raw_posting("successor", company="Orchard moved"),
            *(
                raw_posting("twice", title=title)
                for title in ("First title", "Second title")
            ),
        ],
        SAVED_JOBS: [
            bookmark(n, 1, job_id)
            for n, job_id in enumerate(
                ("same", "edited", "moved", "successor", "twice", "unknown")
            )
        ],
        APPLICATIONS: [
            application(1, 1, "edited"),
            application(2, 2, "closed"),
            application(3, 2, "moved", stage="rejected"),
        ],
    }
    notices_df = tracked_job_notices(spark, write_tables(tmp_path, tables))
    columns = "profile_id job_id notice new_job_id changed_columns bookmarked active_application"
    assert values(notices_df, columns) == [
        (1, "edited", "edited", None, "salary_min", True, True),
        (1, "moved", "reposted", "successor", "", True, False),
        (1, "successor", "listed", None, "", True, False),
        (1, "twice", "withheld", None, "", True, False),
        (2, "closed", "closed", None, "", False, True),
    ]


@pytest.mark.parametrize(
    ("serving", "expected"),
    [
        ("three jobs", (3, 2, 81.7, True)),
        ("empty", (0, 0, None, True)),
        ("absent", (0, 0, 0.0, False)),
        ("damaged", (0, 0, 0.0, False)),
    ],
)
def test_dashboard_handles_populated_empty_missing_or_corrupt_serving_table(
    spark, tmp_path, serving, expected
):
    tables = dict.fromkeys(OPERATIONAL_TABLES, ()) | {PROFILES: [profile()]}
    if serving != "absent":
        jobs = [job("a", title="Job Title"), job("b", title="QA"), job("c")]
        tables[SERVED_JOBS] = jobs if serving == "three jobs" else []
    data_dir = write_tables(tmp_path, tables)
    if serving == "damaged":
        (tmp_path / "served_jobs.parquet").write_text(
            "made up for the test: not Parquet at all"
        )
    metrics_df = dashboard(open_tables(spark, data_dir))
    assert values(
        metrics_df, "jobs high_quality_jobs avg_quality source_available"
    ) == [expected]


def refresh(warehouse, run_id: str, items: list, hour: int) -> list[str]:
    responses_df = make_df(
        warehouse.spark, FEED_PAYLOADS, [response(1, items, hour=hour)]
    )
    return refresh_serving(
        warehouse, responses_df, run_id, EmbeddingModel("words"), at_hour(hour)
    )


def test_refresh_resumes_after_failure_and_keeps_embeddings_in_sync(warehouse):
    def read_embedding_timestamps() -> list:
        rows = values(warehouse.read(JOB_EMBEDDINGS), "job_id created_at")
        return [
            (job_id.removeprefix("arrayfeed:"), created_at)
            for job_id, created_at in rows
        ]

    initial_items = [
        item("edited", description=PLAIN_TEXT * 6),
        item("gone"),
        item("same"),
    ]
    with stopping_at_commit(3):
        refresh(warehouse, "monday", initial_items, hour=0)
    assert refresh(warehouse, "monday", initial_items, hour=0) == ["publish", "embed"]
    assert refresh(warehouse, "monday", initial_items, hour=0) == []
    assert read_embedding_timestamps() == [
        (job_id, at_hour(0)) for job_id in ("edited", "edited", "gone", "same")
    ]

    index.build_index(warehouse, "words")
    refresh(warehouse, "tuesday", [item("edited"), item("new"), item("same")], hour=24)
    assert read_embedding_timestamps() == [
        ("edited", at_hour(24)),
        ("new", at_hour(24)),
        ("same", at_hour(0)),
    ]
    indexed_job_ids = values(warehouse.read(index.INDEX_VECTORS), "job_id")
    assert indexed_job_ids == values(warehouse.read(SERVED_JOBS), "job_id")
