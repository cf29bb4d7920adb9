"""Build notices for candidates whose followed jobs changed in a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.postings import dedup_key
from rolemill.operators.skew import join_dimension
from rolemill.rules import ACTIVE_STAGES
from rolemill.schemas import PROFILE_JOB_KEY
from rolemill.sources.scratch import materialize

_NOTICE_TYPE_SQL = """CASE change_type
    WHEN 'update' THEN 'edited'
    WHEN 'insert' THEN 'listed'
    WHEN 'conflict' THEN 'withheld'
    ELSE if(new_job_id IS NULL, 'closed', 'reposted')
END AS notice"""


def job_notices(changes: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the `notice` for each changed job, with a `new_job_id` if it was reposted."""
    conflicts = changes.filter("change_type = 'conflict'")
    published = gold.select("job_id", "dedup_key").join(
        conflicts, "job_id", "left_anti"
    )
    deleted_jobs = (
        changes.filter("change_type = 'delete'")
        .select("old_row.*")
        .select("job_id", dedup_key().alias("dedup_key"))
    )
    replacements = published.withColumnRenamed("job_id", "new_job_id")
    reposts = join_dimension(
        deleted_jobs, replacements, "dedup_key", "inner", salt_by="job_id"
    )
    return changes.join(reposts, "job_id", "left").selectExpr(
        "job_id",
        _NOTICE_TYPE_SQL,
        "new_job_id",
        "changed_columns",
        "old_row.title AS old_title",
    )


def notices_to_followers(
    notices: DataFrame, bookmarks: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return one notice per profile and changed job with a bookmark or an active application."""
    active_applications = applications.filter(F.col("stage").isin(*ACTIVE_STAGES))
    followed_jobs = bookmarks.selectExpr(*PROFILE_JOB_KEY, "true AS is_bookmark").union(
        active_applications.selectExpr(*PROFILE_JOB_KEY, "false")
    )
    profile_notices = join_dimension(
        followed_jobs, materialize(notices), "job_id", "inner", salt_by="profile_id"
    )
    return profile_notices.groupBy("profile_id", *notices.columns).agg(
        F.expr("any(is_bookmark) AS bookmarked"),
        F.expr("any(NOT is_bookmark) AS active_application"),
    )
