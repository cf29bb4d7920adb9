"""Publish gold to the serving table, as a full snapshot or incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators import serving
from rolemill.operators.skew import join_dimension
from rolemill.schemas import SERVED_JOBS, Table
from rolemill.sources.changes import merge, replace
from rolemill.sources.warehouse import Warehouse

REJECTED_IDS = "refused_job_ids"
SERVING_CHANGES = "serving_changes"


def publish_snapshot(warehouse: Warehouse, gold: DataFrame) -> None:
    """Overwrite the serving table with gold, excluding and reporting duplicated job ids."""
    # Stage the rejected ids so their size is known: if there are few, gold needs no shuffle.
    rejected = warehouse.stage(replace(REJECTED_IDS, serving.duplicate_ids(gold)))
    snapshot = join_dimension(
        gold, rejected.rows, "job_id", "left_anti", salt_by="dedup_key"
    )
    warehouse.commit(rejected, replace(SERVED_JOBS.name, snapshot))


def record_changes(
    warehouse: Warehouse, served: DataFrame, gold: DataFrame
) -> DataFrame:
    """Store and return the diff between a served snapshot and gold, with the old and new rows."""
    warehouse.commit(replace(SERVING_CHANGES, serving.diff_snapshots(served, gold)))
    return warehouse.read(SERVING_CHANGES)


def publish_changes(warehouse: Warehouse, gold: DataFrame) -> DataFrame:
    """Merge only the changed rows into the serving table, and return the changes.

    Conflicting ids are reported and skipped, whether or not they are already in the serving table.
    """
    warehouse.create_missing(SERVED_JOBS)
    served = warehouse.read(SERVED_JOBS.name)
    changes = warehouse.stage(
        replace(SERVING_CHANGES, serving.diff_snapshots(served, gold))
    )
    # Use the existing schema to preserve the score columns of a table created from a gold snapshot.
    table = Table(
        SERVED_JOBS.name, {f.name: f.dataType for f in served.schema}, SERVED_JOBS.key
    )
    merge_source = changes.rows.filter("change_type != 'conflict'").selectExpr(
        "job_id",
        "change_type",
        *(f"new_row.{name}" for name in table.columns if name != "job_id"),
    )
    warehouse.commit(
        changes,
        merge(table, merge_source, delete_when=F.col("change_type") == "delete"),
        replace(
            REJECTED_IDS,
            changes.rows.filter("gold_rows > 1").select("job_id", "gold_rows"),
        ),
    )
    return changes.rows
