"""Shared helpers for named queries: default parameters, common inputs and result flattening."""

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rolemill.operators.curation import to_bronze, to_silver
from rolemill.operators.skills import skills_from_raw_names
from rolemill.plans.curate import CurationReport
from rolemill.plans.embed import EmbeddingReport
from rolemill.schemas import (
    APPLICATIONS,
    LONG,
    PROFILE_JOB_KEY,
    PROFILES,
    RAW_POSTINGS,
    SAVED_JOBS,
    SERVED_JOBS,
    SKILLS,
    STRING,
    Table,
    struct_of,
)
from rolemill.session import create_local_df
from rolemill.sizing import repartition_if_small
from rolemill.sources.inputs import open_tables
from rolemill.sources.tables import Tables

RUN_ID = "run-1"
CURRENT_MODEL = "enc-v2"
NEXT_MODEL = "enc-v3"

# The period covered by the write logs. The stored tables are snapshots as of its start.
PERIOD_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2025, 4, 1, tzinfo=timezone.utc)

# Free-text values may contain commas, so these arrays are pipe-delimited.
_FREE_TEXT_LIST_COLUMNS = {
    "tags",
    "target_roles",
    "preferred_locations",
    "skills",
    "normalized_skills",
}


def select_flattened(df: DataFrame, columns: str) -> DataFrame:
    """Select the space-separated `columns` in order, joining string arrays into delimited strings."""
    dtypes = dict(df.dtypes)

    def to_select_expr(name: str) -> str:
        if dtypes[name] != "array<string>":
            return name
        return f"array_join({name}, '{'|' if name in _FREE_TEXT_LIST_COLUMNS else ','}') AS {name}"

    return df.selectExpr(*map(to_select_expr, columns.split()))


def report_frame(
    spark: SparkSession, report: CurationReport | EmbeddingReport
) -> DataFrame:
    """Convert a run report to a single-row DataFrame."""
    fields = asdict(report)
    dtypes = {
        name: STRING if isinstance(value, str) else LONG
        for name, value in fields.items()
    }
    return create_local_df(spark, [fields.values()], struct_of(**dtypes))


def read_texts(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with any stored scores, repartitioning it if small to parallelize text scans."""
    return repartition_if_small(open_tables(spark, data_dir).read(table.name))


def curated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from the normalized records without writing it."""
    return to_silver(to_bronze(read_texts(spark, data_dir, RAW_POSTINGS), RUN_ID))


def jobs_and_own_skills(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the served jobs and each profile's skills, normalized for matching against jobs."""
    profile_skills = skills_from_raw_names(tables.read(PROFILES), tables.read(SKILLS))
    return repartition_if_small(tables.read(SERVED_JOBS.name)), profile_skills


def saved_or_applied_jobs(tables: Tables) -> DataFrame:
    """Return the profile and job IDs of every bookmark and application."""
    return (
        tables.read(SAVED_JOBS)
        .select(PROFILE_JOB_KEY)
        .union(tables.read(APPLICATIONS).select(PROFILE_JOB_KEY))
    )
