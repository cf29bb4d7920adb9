"""Tests for scoring, deduplication, and the bronze/silver/gold curation pipeline."""

import hashlib

import pytest

from rolemill.operators import curation
from rolemill.operators.scoring import with_scores
from rolemill.plans import curate, increments
from rolemill.plans.ingest import UNREADABLE_RESPONSES
from rolemill.schemas import (
    BRONZE,
    FEED_PAYLOADS,
    GOLD,
    RAW_POSTINGS,
    SILVER,
    SchemaMismatchError,
)
from tests.failures import stopping_at_commit
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    PLAIN_TEXT,
    collect_dicts,
    make_df,
    item,
    raw_posting,
    response,
    values,
)

SILVER_COLUMNS = " ".join(SILVER.columns)


def compute_scores(spark, column: str, *cases: dict) -> list:
    raw_df = make_df(spark, RAW_POSTINGS, [raw_posting(**fields) for fields in cases])
    return [row[column] for row in collect_dicts(with_scores(raw_df))]


def silver(spark, records):
    return curation.to_silver(
        curation.to_bronze(make_df(spark, RAW_POSTINGS, records), "run")
    )


def test_quality_score_applies_penalty_per_defect(spark):
    scored_columns = ("description_text", "title", "company", "source_url")
    cases = [
        ({"description_text": "x" * 180}, 100),
        ({"description_text": "😀" * 179}, 60),
        ({"description_text": f"x{' \n' * 300}{'x' * 177}\n"}, 60),
        ({"description_text": f"x{' \n' * 300}{'x' * 178}"}, 100),
        ({"description_text": PLAIN_TEXT * 200 + "LOREM\n\nipsum" + PLAIN_TEXT}, 75),
        ({"description_text": PLAIN_TEXT + "how apply"}, 75),
        ({"description_text": PLAIN_TEXT + "how apply\n"}, 100),
        ({"title": "Job Title\n"}, 65),
        ({"title": "Job Title Writer"}, 100),
        ({"title": " QA  "}, 80),
        ({"company": "X"}, 80),
        ({"source_url": "www.jobs.example"}, 90),
        (dict.fromkeys(scored_columns, ""), 10),
        (dict.fromkeys(scored_columns), 100),
        (dict.fromkeys(scored_columns, "job title"), 0),
    ]
    fields, expected = zip(*cases)
    assert compute_scores(spark, "quality_score", *fields) == list(expected)


def test_only_some_defects_are_flagged(spark):
    all_flags_case = dict.fromkeys(
        ("description_text", "title", "source_url"), "job title"
    )
    assert compute_scores(
        spark, "quality_flags", {"title": "QA", "company": ""}, all_flags_case
    ) == [
        [],
        [
            "short_description",
            "placeholder_title",
            "placeholder_description",
            "missing_source_url",
        ],
    ]


def test_relevance_score(spark):
    max_score_case = {
        "title": "Data Engineer",
        "tags": ["python", "sql", "spark", "databricks", "elt"],
    }
    cases = (
        {"title": "HTML Engineer"},
        {"title": "Data  Engineer"},
        {"tags": ["PySpark"]},
    )
    assert compute_scores(spark, "relevance_score", *cases, max_score_case) == [
        55,
        0,
        0,
        100,
    ]


def test_skills_match_whole_words_and_allow_extra_whitespace_only_in_description(spark):
    cases = [
        (
            {"description_text": "k8s, PostgreSQL and PySpark"},
            ["spark", "postgres", "kubernetes"],
        ),
        ({"description_text": PLAIN_TEXT * 200 + "NoSQL, Spark-based"}, ["spark"]),
        ({"description_text": "Delta \n Lake"}, ["delta lake"]),
        ({"title": "Delta  Lake", "tags": ["dbt"]}, ["dbt"]),
        ({"description_text": "delta", "tags": [None, "lake"]}, ["delta lake"]),
        ({"description_text": "delta\n", "tags": ["lake"]}, []),
    ]
    fields, expected = zip(*cases)
    assert compute_scores(spark, "extracted_skills", *fields) == list(expected)


def test_dedup_key_hashes_normalized_company_title_and_location(spark):
    records = [
        raw_posting(
            "a", company="Acme  Inc", title=" Data Engineer", location="REMOTE"
        ),
        raw_posting(
            "b", company="acme inc ", title="data\nengineer", source="pagedfeed"
        ),
        raw_posting("c", company=None, title="\tX", location=""),
    ]
    identities_df = curation.identities(make_df(spark, RAW_POSTINGS, records))
    assert values(identities_df, "first_job_id job_ids sources dedup_key") == [
        ("a", 2, 2, hashlib.sha256(b"acme inc||data engineer||remote").hexdigest()),
        ("c", 1, 1, hashlib.sha256(b" x||").hexdigest()),
    ]


def test_deduplication_ranks_by_quality_then_date_then_id(spark):
    records = [
        raw_posting(
            "new but flawed", company="One", source_url="", published_at="2025-03-01"
        ),
        raw_posting("old and sound", company="One"),
        raw_posting("dateless", company="Two", published_at=""),
        raw_posting("newest", company="Two", published_at="2025-03-01"),
        raw_posting("first", company="Three"),
        raw_posting("second", company="Three", ingested_at="2025-03-01"),
    ]
    assert values(silver(spark, records), "job_id") == [
        "first",
        "newest",
        "old and sound",
    ]


def test_tie_breaking_is_independent_of_input_order_and_duplicates(spark):
    tied_records = [
        raw_posting(salary_min=low, salary_max=high)
        for low, high in ((None, 5), (5, None), (1, 2))
    ]
    expected = values(silver(spark, tied_records), SILVER_COLUMNS)
    assert values(silver(spark, tied_records[::-1] * 3), SILVER_COLUMNS) == expected


def test_curation_writes_three_layers_and_rerun_overwrites_them(spark, warehouse):
    records = [
        raw_posting(),
        raw_posting(),
        raw_posting("b", title="Data Analyst"),
        raw_posting("c", description_text=""),
    ]
    raw_df = make_df(spark, RAW_POSTINGS, records)
    report = curate.curate_records(warehouse, raw_df, "first")
    assert report == curate.CurationReport("first", 4, 3, 2, 1, 1, report.gold_table)
    assert values(spark.read.parquet(report.gold_table), "job_id") == ["a", "b"]

    curate.curate_records(warehouse, raw_df, "second", require_relevance=True)
    for table, row_count in ((BRONZE, 4), (SILVER, 3), (GOLD, 1)):
        assert values(warehouse.read(table), "run_id") == ["second"] * row_count


def test_invalid_input_fails_before_any_write(spark, warehouse):
    with pytest.raises(curate.EmptyInputError):
        curate.curate_records(warehouse, make_df(spark, RAW_POSTINGS, []), "run")
    with pytest.raises(curate.EmptyInputError):
        curate.curate_responses(
            warehouse, make_df(spark, FEED_PAYLOADS, [response(1, "[{")]), "run"
        )
    with pytest.raises(SchemaMismatchError, match="tags"):
        curate.curate_records(
            warehouse, make_df(spark, RAW_POSTINGS, [raw_posting()]).drop("tags"), "run"
        )
    assert not warehouse.folder.exists()


def test_curation_handles_malformed_and_duplicate_responses(spark, warehouse):
    responses = [response(1, [item(1)]), response(2, [item(1)]), response(3, "<html>")]
    report = curate.curate_responses(
        warehouse, make_df(spark, FEED_PAYLOADS, responses), "run"
    )
    assert (report.bronze_rows, report.gold_rows) == (2, 1)
    assert values(warehouse.read(UNREADABLE_RESPONSES), "payload_id status") == [
        (3, "bad_json")
    ]


def test_incremental_curation_resumes_after_failure_and_matches_full_refresh(
    spark, warehouse
):
    records = make_edge_case_tables()[RAW_POSTINGS]
    raw_df = make_df(spark, RAW_POSTINGS, records)
    with stopping_at_commit(3):
        increments.curate_by_month(warehouse, raw_df, "run")
    assert values(warehouse.read(increments.CURATION_RUNS), "period") == [
        "2025-01",
        "unknown",
    ]

    runs_df = increments.curate_by_month(warehouse, raw_df, "run")
    assert values(runs_df, "period") == ["2025-01", "2025-02", "2025-03", "unknown"]
    full_refresh_df = silver(spark, records)
    assert values(warehouse.read(SILVER), SILVER_COLUMNS) == values(
        full_refresh_df, SILVER_COLUMNS
    )
    gold_columns = "dedup_key job_id ingested_at"
    assert values(warehouse.read(GOLD), gold_columns) == values(
        curation.to_gold(full_refresh_df), gold_columns
    )

    version = warehouse.version
    increments.curate_by_month(warehouse, raw_df, "run")
    assert warehouse.version == version


def test_late_arriving_record_triggers_reprocessing_of_its_month(spark, warehouse):
    low_quality = raw_posting("a", company="One", source_url="")
    late = raw_posting("b", company="One")
    increments.curate_by_month(
        warehouse, make_df(spark, RAW_POSTINGS, [low_quality]), "run"
    )
    runs_df = increments.curate_by_month(
        warehouse, make_df(spark, RAW_POSTINGS, [low_quality, late]), "run"
    )
    assert values(runs_df, "records inserted replaced gold_rows") == [(2, 1, 1, 1)]
    assert values(warehouse.read(GOLD), "job_id") == ["b"]


@pytest.mark.parametrize(("stored_pay", "late_pay"), [(1, 2), (2, 1)])
def test_incremental_curation_keeps_existing_record_on_tie(
    spark, warehouse, stored_pay, late_pay
):
    existing = raw_posting(salary_min=stored_pay)
    late = raw_posting(salary_min=late_pay)
    for records in ([existing], [existing, late]):
        increments.curate_by_month(
            warehouse, make_df(spark, RAW_POSTINGS, records), "run"
        )
    assert values(warehouse.read(SILVER), "salary_min") == [stored_pay]


def test_catalog_reflects_latest_non_empty_run(spark, warehouse):
    curate.curate_to_catalog(
        warehouse, make_df(spark, RAW_POSTINGS, [raw_posting("a")]), "lake", "first"
    )
    spark.sql("CREATE VIEW lake.own AS SELECT job_id, run_id FROM lake.gold_jobs")
    with pytest.raises(curate.EmptyInputError):
        curate.curate_to_catalog(
            warehouse, make_df(spark, RAW_POSTINGS, []), "lake", "empty"
        )
    assert values(spark.table("lake.own"), "job_id run_id") == [("a", "first")]
    curate.curate_records(
        warehouse, make_df(spark, RAW_POSTINGS, [raw_posting("b")]), "second"
    )
    assert values(spark.table("lake.own"), "job_id run_id") == [("b", "second")]
