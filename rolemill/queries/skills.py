"""Queries that compare candidates' skills with the skills that jobs require."""

from pyspark.sql import DataFrame, SparkSession

from rolemill.operators import skills
from rolemill.queries.common import (
    select_flattened,
    jobs_and_own_skills,
    saved_or_applied_jobs,
)
from rolemill.schemas import APPLICATIONS, PROFILES, SERVED_JOBS, SKILLS
from rolemill.sources.inputs import open_tables


def skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched and missing skills for each application to a served job."""
    tables = open_tables(spark, data_dir)
    gaps = skills.with_skill_gap(
        tables.read(APPLICATIONS), *jobs_and_own_skills(tables)
    )
    return select_flattened(
        gaps,
        "application_id profile_id job_id matched_skills missing_skills skill_overlap",
    )


def top_jobs_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top eight served jobs, scored only on skill overlap and quality."""
    top_jobs = skills.best_jobs_by_skills(
        *jobs_and_own_skills(open_tables(spark, data_dir))
    )
    return select_flattened(
        top_jobs, "profile_id match_rank job_id fit_score missing_skills"
    )


def top_missing_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top three missing skills across their saved jobs and applications."""
    tables = open_tables(spark, data_dir)
    jobs, candidate_skills = jobs_and_own_skills(tables)
    return skills.top_skill_gaps(
        saved_or_applied_jobs(tables), jobs, candidate_skills, tables.read(PROFILES)
    )


def skill_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each known skill, count the served jobs that require it and the candidates who have it."""
    return skills.demand_and_supply(*jobs_and_own_skills(open_tables(spark, data_dir)))


def unlisted_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job tags and candidate skills that are not in the skill dictionary and so never match."""
    tables = open_tables(spark, data_dir)
    return skills.unlisted_terms(tables.read(SERVED_JOBS), tables.read(SKILLS))
