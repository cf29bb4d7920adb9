"""Queries that set up, publish and export the serving table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.operators import dashboard, notices
from rolemill.operators.curation import to_gold
from rolemill.plans import embed, publish, refresh, setup
from rolemill.queries.common import (
    NEXT_MODEL,
    PERIOD_END,
    RUN_ID,
    curated_silver,
    select_flattened,
    read_texts,
)
from rolemill.schemas import (
    APPLICATIONS,
    FEED_PAYLOADS,
    GOLD,
    JOB_EMBEDDINGS,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
)
from rolemill.sources.changes import replace
from rolemill.sources.exports import export_json
from rolemill.sources.inputs import open_tables, open_target, create_working_copy
from rolemill.sources.scratch import materialize, scratch_path


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_gold(curated_silver(spark, data_dir))


def init_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the missing operational tables in a warehouse seeded with profiles and served jobs."""
    warehouse = create_working_copy(
        open_tables(spark, data_dir), PROFILES, SERVED_JOBS, target=target
    )
    return setup.create_operational_tables(warehouse)


def publish_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the serving table with gold and report each job ID as published or refused."""
    tables = open_tables(spark, data_dir)
    warehouse = create_working_copy(tables, SERVED_JOBS, target=target)
    warehouse.commit(replace(GOLD, _build_gold(spark, data_dir)))
    publish.publish_snapshot(warehouse, warehouse.read(GOLD))

    snapshot = warehouse.read(SERVED_JOBS.name)
    rejected = warehouse.read(publish.REJECTED_IDS).selectExpr(
        "*", "'refused' AS status"
    )
    outcomes = (
        snapshot.selectExpr("*", "'published' AS status", "1L AS gold_rows")
        .unionByName(rejected, allowMissingColumns=True)
        .join(
            tables.read(SERVED_JOBS).selectExpr("job_id", "true AS was_served"),
            "job_id",
            "left",
        )
        .fillna({"was_served": False})
    )
    return select_flattened(
        outcomes,
        "job_id status gold_rows was_served company title quality_score dedup_key",
    )


def change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the inserts, updates, deletes and conflicts between served jobs and rebuilt gold."""
    served_jobs = open_tables(spark, data_dir).read(SERVED_JOBS)
    changes = publish.record_changes(
        open_target(spark, target), served_jobs, _build_gold(spark, data_dir)
    )
    with_titles = changes.selectExpr(
        "*", "old_row.title AS old_title", "new_row.title AS new_title"
    )
    return select_flattened(
        with_titles, "job_id change_type changed_columns old_title new_title"
    )


def tracked_job_notices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each candidate's notices for tracked jobs edited, listed, withheld or removed in gold."""
    tables = open_tables(spark, data_dir)
    gold = materialize(_build_gold(spark, data_dir))
    changes = publish.record_changes(
        open_target(spark, target), tables.read(SERVED_JOBS), gold
    )
    follower_notices = notices.notices_to_followers(
        notices.job_notices(changes, gold),
        tables.read(SAVED_JOBS),
        tables.read(APPLICATIONS),
    )
    return select_flattened(follower_notices, " ".join(follower_notices.columns))


def merge_serving_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally merge gold into the serving table and return each row with its merge outcome."""
    warehouse = create_working_copy(
        open_tables(spark, data_dir), SERVED_JOBS, target=target
    )
    changes = publish.publish_changes(warehouse, _build_gold(spark, data_dir))
    outcome = F.expr(
        "decode(change_type, 'insert', 'inserted', 'update', 'updated', 'kept')"
    )
    return select_flattened(
        warehouse.read(SERVED_JOBS)
        .join(changes, "job_id", "left")
        .withColumn("outcome", outcome),
        "job_id outcome company title location salary_min salary_max description_text"
        " published_at ingested_at",
    )


def refresh_serving(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    target: str | None = None,
) -> DataFrame:
    """Curate, publish and embed the feed responses, and return served jobs with chunk statistics."""
    warehouse = open_target(spark, target)
    responses = open_tables(spark, data_dir).read(FEED_PAYLOADS)
    refresh.refresh_serving(
        warehouse, responses, RUN_ID, embed.EmbeddingModel(NEXT_MODEL), as_of
    )
    embeddings_by_job = warehouse.read(JOB_EMBEDDINGS).groupBy("job_id")
    chunk_stats = embeddings_by_job.agg(
        F.expr("count(*) AS chunks"),
        F.expr("sum(length(chunk_text)) AS chunk_characters"),
    )
    return select_flattened(
        warehouse.read(SERVED_JOBS.name).join(chunk_stats, "job_id", "left"),
        "job_id company title quality_score extracted_skills chunks chunk_characters",
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of size, quality and freshness metrics for the serving table."""
    return dashboard.corpus_stats(read_texts(spark, data_dir, SERVED_JOBS))


def export_jobs_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the served jobs as JSON Lines and read back the exported records."""
    output_dir = target or scratch_path(spark, "export")
    export_json(open_tables(spark, data_dir).read(SERVED_JOBS), output_dir)
    fields = F.json_tuple("document", "job_id", "published_at", "ingested_at")
    lines = spark.read.text(output_dir).toDF("document")
    parsed = lines.select(
        "document", fields.alias("job_id", "published_text", "ingested_text")
    )
    return select_flattened(parsed, "job_id document published_text ingested_text")
