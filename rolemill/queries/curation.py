"""Queries that score and deduplicate records and run the curation pipeline."""

from pyspark.sql import DataFrame, SparkSession

from rolemill.operators import curation
from rolemill.operators.scoring import with_quality, with_skills
from rolemill.plans import curate
from rolemill.plans.increments import curate_by_month
from rolemill.queries.common import (
    RUN_ID,
    curated_silver,
    select_flattened,
    read_texts,
    report_frame,
)
from rolemill.schemas import FEED_PAYLOADS, GOLD, RAW_POSTINGS
from rolemill.sources.inputs import open_tables, open_target
from rolemill.streaming.feeds import curate_arrivals
from rolemill.streaming.runner import replay

_GOLD_COLUMNS = " ".join(GOLD.columns)


def bronze_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with the run ID and parsed timestamps. Raise if the input is empty."""
    records = curate.require_records(open_tables(spark, data_dir).read(RAW_POSTINGS))
    bronze = curation.to_bronze(records, RUN_ID)
    return select_flattened(
        bronze, "job_id source company title published_at ingested_at run_id"
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's quality score (0 to 100) and quality flags."""
    scored = with_quality(read_texts(spark, data_dir, RAW_POSTINGS))
    return select_flattened(scored, "job_id ingested_at quality_score quality_flags")


def relevance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's relevance to data and AI roles, from 0 to 100."""
    scored = with_skills(read_texts(spark, data_dir, RAW_POSTINGS))
    return select_flattened(
        scored, "job_id ingested_at relevance_score is_data_ai_role"
    )


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the known skills mentioned in each record."""
    scored = with_skills(read_texts(spark, data_dir, RAW_POSTINGS))
    return select_flattened(scored, "job_id ingested_at extracted_skills")


def posting_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records, IDs and sources that share each stable deduplication key."""
    return curation.identities(open_tables(spark, data_dir).read(RAW_POSTINGS))


def silver_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best record per deduplication key with its scores, including low-quality ones."""
    return select_flattened(
        curated_silver(spark, data_dir),
        "dedup_key job_id source company title location description_text published_at ingested_at"
        " quality_score relevance_score quality_flags extracted_skills is_high_quality"
        " is_data_ai_role",
    )


def gold_postings(
    spark: SparkSession, data_dir: str, require_relevance: bool = False
) -> DataFrame:
    """Return high-quality, deduplicated postings, optionally limited to data and AI roles."""
    return select_flattened(
        curation.to_gold(curated_silver(spark, data_dir), require_relevance),
        _GOLD_COLUMNS,
    )


def rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings excluded from gold, with the reason and any listing that superseded them."""
    return curation.rejection_reasons(read_texts(spark, data_dir, RAW_POSTINGS))


def curate_postings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write bronze, silver and gold from normalized records, and report the run's counts."""
    records = open_tables(spark, data_dir).read_as_stored(RAW_POSTINGS)
    report = curate.curate_records(open_target(spark, target), records, RUN_ID)
    return report_frame(spark, report)


def curate_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write bronze, silver and gold from feed responses, and return gold."""
    warehouse = open_target(spark, target)
    curate.curate_responses(
        warehouse, open_tables(spark, data_dir).read(FEED_PAYLOADS), RUN_ID
    )
    return select_flattened(warehouse.read(GOLD), _GOLD_COLUMNS)


def incremental_curation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the records into silver and gold month by month, and report what each run changed."""
    records = read_texts(spark, data_dir, RAW_POSTINGS)
    return curate_by_month(open_target(spark, target), records, RUN_ID)


def stream_curation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay all records as a stream and return the resulting gold table."""
    warehouse = open_target(spark, target)
    records = replay(open_tables(spark, data_dir), RAW_POSTINGS, warehouse)
    curate_arrivals(warehouse, records, RUN_ID).awaitTermination()
    return select_flattened(warehouse.read(GOLD), _GOLD_COLUMNS)
