"""Group reposts and edits of a job opening using connected components of job ids and dedup keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.postings import dedup_key
from rolemill.operators.components import connected_components
from rolemill.operators.skew import join_dimension
from rolemill.sources.scratch import materialize


def posting_families(records: DataFrame) -> DataFrame:
    """Assign each `job_id` to a family of all ids transitively linked by shared dedup keys.

    Dedup keys are the nodes, and only edited listings create edges between them. The most common
    large family, one posting repeatedly reposted under new ids, is therefore a single node.
    """
    job_nodes_df = materialize(
        records.select("job_id", F.unhex(dedup_key()).alias("node")).distinct()
    )
    edited_jobs_df = (
        job_nodes_df.groupBy("job_id")
        .agg(F.min("node").alias("other"), F.expr("count(*) AS adverts"))
        .filter("adverts > 1")
    )
    edges_df = join_dimension(
        job_nodes_df, edited_jobs_df, "job_id", "inner", salt_by="node"
    ).select("node", "other")
    labelled_df = join_dimension(
        job_nodes_df, connected_components(edges_df), "node", salt_by="job_id"
    )
    members_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "node"))
    )
    families_df = members_df.groupBy("label").agg(
        F.expr("min(job_id) AS family_id"),
        F.expr("count(DISTINCT job_id) AS family_jobs"),
        F.expr("count(DISTINCT node) AS family_identities"),
    )
    job_labels_df = members_df.select("job_id", "label").distinct()
    return join_dimension(
        job_labels_df, families_df, "label", salt_by="job_id", sample_from=members_df
    ).drop("label")
