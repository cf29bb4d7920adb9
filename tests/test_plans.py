"""Test physical plan properties that affect query scalability."""

import re

import pytest

from rolemill.queries.catalog import named_queries
from tests.plans import count


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Explain a named query as if no table were small enough to broadcast or repartition."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.fileCompressionFactor", "1e9")

    def explain_query(name: str) -> str:
        named_queries()[name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("bronze_postings", 0, 0),
        ("quality_score", 0, 0),
        ("extract_skills", 0, 0),
        ("chunk_text", 0, 0),
        # One UDF handles payloads that Spark's parser rejects; another decodes HTML entities.
        ("coerce_salary", 0, 1),
        ("normalize_paged_feed", 0, 1),
        ("union_sources", 0, 2),
        ("check_vectors", 0, 1),
        ("gold_postings", 1, 0),
        ("list_applications", 1, 0),
    ],
)
def test_plan_has_expected_shuffle_and_udf_counts(
    plan_of, name, shuffles, python_steps
):
    plan = plan_of(name)
    assert (count("Exchange", plan), count("ArrowEvalPython", plan)) == (
        shuffles,
        python_steps,
    )


@pytest.mark.parametrize(
    "name",
    [
        "vector_search",
        "top_jobs_by_skills",
        "skill_demand_supply",
        "stage_board",
        "dashboard_stats",
    ],
)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(plan_of, name):
    assert (
        count(
            "(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)", plan_of(name)
        )
        == 0
    )


@pytest.mark.parametrize("name", ["gold_postings", "vector_search"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["skill_gap", "lookup_postings", "application_history"]
)
def test_large_tables_are_never_broadcast(plan_of, name):
    assert count("BroadcastExchange", plan_of(name)) == 0


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("gold_postings", "description_html"),
        ("company_reposts", "description_text"),
        ("embedding_coverage", "embedding"),
        ("vector_search", "chunk_text"),
    ],
)
def test_unused_wide_columns_are_pruned(plan_of, name, column):
    assert not re.search(rf"ReadSchema: .*\b{column}:", plan_of(name))


def test_filters_are_pushed_down_to_file_scans(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(stage.*LessThan\(updated_at",
        plan_of("stale_applications"),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(model_name,enc-v2\)", plan_of("vector_search")
    )
