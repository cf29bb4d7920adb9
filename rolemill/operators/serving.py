"""Reconcile gold with the serving table, which is keyed by `job_id` rather than by advert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators.skew import join_dimension
from rolemill.schemas import SERVED_JOBS

# Exclude the ingestion timestamp so that refetching an unchanged listing isn't an update.
COMPARED_COLUMNS = tuple(
    c for c in SERVED_JOBS.columns if c not in ("job_id", "ingested_at")
)


def duplicate_ids(gold: DataFrame) -> DataFrame:
    """Find duplicate serving keys, e.g. a listing that survives deduplication under two titles."""
    return (
        gold.groupBy("job_id")
        .agg(F.expr("count(*) AS gold_rows"))
        .filter("gold_rows > 1")
    )


def diff_snapshots(served_jobs: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row per changed job: `change_type`, `changed_columns`, `old_row` and `new_row`.

    The type is 'insert', 'update', 'delete', or 'conflict' for an id with multiple `gold_rows`,
    in which case `new_row` is null. Both row structs have the columns of `served_jobs`.
    """
    row_sql = f"struct({', '.join(served_jobs.columns)})"
    old_snapshot = served_jobs.selectExpr("job_id", f"{row_sql} AS old_row")
    new_snapshot = gold.groupBy("job_id").agg(
        F.expr("count(*) AS gold_rows"), F.expr(f"first({row_sql}) AS new_row")
    )
    diff_sql = ", ".join(
        f"if(old_row.{c} <=> new_row.{c}, '', '{c}')" for c in COMPARED_COLUMNS
    )
    change_type = (
        F.when(F.col("gold_rows") > 1, "conflict")
        .when(F.isnull("old_row"), "insert")
        .when(F.isnull("new_row"), "delete")
        .otherwise("update")
    )
    return (
        old_snapshot.join(new_snapshot, "job_id", "full")
        .withColumn("change_type", change_type)
        .selectExpr(
            "job_id",
            "change_type",
            f"if(change_type = 'update', array_remove(array({diff_sql}), ''), array())"
            " AS changed_columns",
            "coalesce(gold_rows, 0) AS gold_rows",
            "old_row",
            "if(gold_rows = 1, new_row, NULL) AS new_row",
        )
        .filter("change_type != 'update' OR size(changed_columns) > 0")
    )


def with_served_job(df: DataFrame, jobs: DataFrame, id_column: str) -> DataFrame:
    """Left join served jobs on `job_id` and add a `found` flag."""
    joined = join_dimension(
        df, jobs.selectExpr("*", "true AS found"), "job_id", salt_by=id_column
    )
    return joined.fillna({"found": False})
