"""Compact daily feed sketches that can be merged to estimate counts over any date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from rolemill.operators.monitoring import combine_sketches, daily_sketches
from rolemill.schemas import LONG, STRING, Table
from rolemill.sources.changes import append
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

DAILY_SKETCHES = Table(
    "daily_sketches",
    dict(
        source=STRING,
        ingest_day=DateType(),
        records=LONG,
        job_sketch=BinaryType(),
        identity_sketch=BinaryType(),
        run_id=STRING,
    ),
)


def summarize_days(warehouse: Warehouse, records: DataFrame, run_id: str) -> DataFrame:
    """Append daily sketches for a batch of records and return all stored sketches.

    Each batch writes its own rows, which are merged on read, so late-arriving records count
    toward their ingest days. Nothing is appended if `run_id` has already been summarized.
    """
    warehouse.create_missing(DAILY_SKETCHES)
    if warehouse.read(DAILY_SKETCHES).filter(F.col("run_id") == run_id).isEmpty():
        sketches = daily_sketches(records).withColumn("run_id", F.lit(run_id))
        warehouse.commit(append(DAILY_SKETCHES, sketches))
    return warehouse.read(DAILY_SKETCHES)


def activity_between(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Count records and estimate distinct listings and adverts per source (dates inclusive)."""
    sketches = tables.read(DAILY_SKETCHES).filter(
        F.col("ingest_day").between(start_date, end_date)
    )
    return combine_sketches(sketches, "source")
