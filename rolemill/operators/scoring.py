"""Add quality, relevance and skill columns to postings using only narrow transformations.

DataFrames that already have a score, such as a published gold table, keep it. Spark prunes the
computation of any score that the caller doesn't select.
"""

from pyspark.sql import DataFrame

from rolemill import rules
from rolemill.functions import postings as posting


def with_quality(postings: DataFrame) -> DataFrame:
    """Add `quality_score` and `quality_flags`."""
    if "quality_score" in postings.columns:
        return postings
    scores = {
        "quality_score": posting.quality_score(),
        "quality_flags": posting.quality_flags(),
    }
    return (
        postings.withColumns(posting.defects())
        .withColumns(scores)
        .selectExpr(*postings.columns, *scores)
    )


def with_skills(postings: DataFrame) -> DataFrame:
    """Add `extracted_skills`, `relevance_score` and `is_data_ai_role` in a single text scan."""
    if "extracted_skills" in postings.columns:
        return postings
    scores = {
        "extracted_skills": posting.skills("_keywords"),
        "relevance_score": posting.relevance_score("_keywords"),
    }
    return (
        postings.withColumn("_candidates", posting.keyword_candidates())
        .withColumn("_keywords", posting.keywords("_candidates"))
        .withColumns(scores)
        .selectExpr(
            *postings.columns,
            *scores,
            f"relevance_score >= {rules.DATA_ROLE_RELEVANCE_THRESHOLD} AS is_data_ai_role",
        )
    )


def with_scores(postings: DataFrame) -> DataFrame:
    """Add the columns from both `with_quality` and `with_skills`."""
    return with_skills(with_quality(postings))
