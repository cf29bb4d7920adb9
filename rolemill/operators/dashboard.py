"""Metrics for the candidate dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators.scoring import with_quality
from rolemill.rules import DASHBOARD_QUALITY_THRESHOLD


def corpus_stats(jobs: DataFrame) -> DataFrame:
    """Return one row of count, quality and freshness metrics for the served jobs."""
    return with_quality(jobs).selectExpr(
        "count(*) AS jobs",
        f"count_if(quality_score >= {DASHBOARD_QUALITY_THRESHOLD}) AS high_quality_jobs",
        "double(round(avg(CAST(quality_score AS decimal(20, 14))), 1)) AS avg_quality",
        "max(ingested_at) AS last_ingested_at",
    )


def vector_stats(vectors: DataFrame) -> DataFrame:
    """Return one row counting the stored chunks and embedded jobs across all models."""
    return vectors.selectExpr(
        "count(*) AS embedding_chunks", "count(DISTINCT job_id) AS embedded_jobs"
    )


def profile_activity(
    profiles: DataFrame, bookmarks: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count `saved` jobs and `applications` per profile in a single shuffle."""
    return (
        profiles.selectExpr(
            "profile_id", "1 AS profiles", "0 AS saved", "0 AS applications"
        )
        .union(bookmarks.selectExpr("profile_id", "0", "1", "0"))
        .union(applications.selectExpr("profile_id", "0", "0", "1"))
        .groupBy("profile_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("profiles", "saved", "applications"))
        )
        .filter("profiles > 0")
        .drop("profiles")
    )
