"""Queries that report feed trends and train models on the tables."""

from pyspark.sql import DataFrame, SparkSession

from rolemill.learning import activity, match_weights, salary
from rolemill.operators import families, monitoring, versions
from rolemill.plans.summaries import summarize_days
from rolemill.queries.common import (
    RUN_ID,
    select_flattened,
    jobs_and_own_skills,
    saved_or_applied_jobs,
    read_texts,
)
from rolemill.schemas import APPLICATIONS, PROFILES, RAW_POSTINGS, SERVED_JOBS
from rolemill.sources.inputs import open_tables, open_target


def _read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(RAW_POSTINGS)


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, new postings, quality issues and relevance per feed."""
    return select_flattened(
        monitoring.daily_quality(read_texts(spark, data_dir, RAW_POSTINGS)),
        "source ingest_day records identities new_identities low_quality short_descriptions"
        " missing_urls placeholders data_ai_roles avg_quality",
    )


def company_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate postings per company, within and across sources."""
    return monitoring.company_reposts(_read_raw_postings(spark, data_dir))


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each posting's version history (SCD Type 2) from its repeated fetches."""
    return versions.posting_versions(_read_raw_postings(spark, data_dir))


def posting_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings into families: connected components linked by reposts and edits."""
    return families.posting_families(_read_raw_postings(spark, data_dir))


def approx_active_postings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate rolling 7-day distinct job ID and dedup key counts from stored daily sketches."""
    sketches = summarize_days(
        open_target(spark, target), _read_raw_postings(spark, data_dir), RUN_ID
    )
    return monitoring.trailing_activity(sketches)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of advertised salaries per skill."""
    return monitoring.salary_quantiles(read_texts(spark, data_dir, SERVED_JOBS))


def fit_match_weights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit skill overlap and quality weights to outcomes, to validate the configured weights."""
    tables = open_tables(spark, data_dir)
    return match_weights.fit_match_weights(
        open_target(spark, target),
        tables.read(APPLICATIONS),
        *jobs_and_own_skills(tables)
    )


def estimate_missing_salary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each served job's salary using a model trained on other jobs that list one."""
    jobs = read_texts(spark, data_dir, SERVED_JOBS)
    return salary.estimate_salaries(open_target(spark, target), jobs)


def recommend_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight untracked served jobs per candidate using collaborative filtering."""
    tables = open_tables(spark, data_dir)
    jobs = tables.read(SERVED_JOBS)
    profiles = tables.read(PROFILES)
    return activity.recommend_from_activity(
        saved_or_applied_jobs(tables), jobs, profiles
    )
