"""Build the dashboard report, even when the serving table is missing or unreadable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators.dashboard import corpus_stats, profile_activity, vector_stats
from rolemill.schemas import (
    APPLICATIONS,
    JOB_EMBEDDINGS,
    PROFILES,
    SAVED_JOBS,
    SERVED_JOBS,
)
from rolemill.sizing import repartition_if_small
from rolemill.sources.inputs import try_read
from rolemill.sources.tables import Tables

_EMPTY_CORPUS_STATS = (
    "struct(0L AS jobs, 0L AS high_quality_jobs, 0D AS avg_quality,"
    " CAST(NULL AS timestamp_ltz) AS last_ingested_at)"
)


def dashboard(tables: Tables) -> DataFrame:
    """Return one row per profile, with its activity counts and global corpus and vector stats."""
    # Collect the stats row eagerly so that a corrupt file fails here rather than in the caller.
    stats = try_read(
        lambda: corpus_stats(
            repartition_if_small(tables.read(SERVED_JOBS.name))
        ).toArrow()
    )
    if stats is None:
        corpus = F.expr(_EMPTY_CORPUS_STATS)
    else:
        corpus = tables.spark.createDataFrame(stats).selectExpr("struct(*)").scalar()
    vectors = vector_stats(tables.read(JOB_EMBEDDINGS)).selectExpr("struct(*)").scalar()
    activity = profile_activity(*map(tables.read, (PROFILES, SAVED_JOBS, APPLICATIONS)))
    return activity.withColumns({"corpus": corpus, "vectors": vectors}).selectExpr(
        *activity.columns,
        "corpus.*",
        "vectors.*",
        f"{stats is not None} AS source_available",
    )
