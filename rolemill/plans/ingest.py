"""Ingest landed feed responses and quarantine unreadable ones for manual review."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.feeds import FEEDS, Feed
from rolemill.operators import feeds as parse
from rolemill.schemas import INT, LONG, RAW_POSTINGS, STRING, TIMESTAMP, Table
from rolemill.sources.changes import TableChange, replace
from rolemill.sources.landing import read_landing_folder
from rolemill.sources.warehouse import Warehouse

CHECKED_RESPONSES = "checked_responses"
UNREADABLE_RESPONSES = "unreadable_responses"
LANDED_POSTINGS = Table(
    "landed_postings",
    dict(
        RAW_POSTINGS.columns,
        ingested_at=TIMESTAMP,
        payload_id=LONG,
        item_index=INT,
        file=STRING,
    ),
)


def check_responses(
    warehouse: Warehouse, responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Store and return each response's status and counts, quarantining unreadable responses."""
    results = parse.check_responses(responses, feeds)
    without_valid_bodies = results.withColumn(
        "body", F.expr("if(status = 'ok', NULL, body)")
    )
    checked = warehouse.stage(replace(CHECKED_RESPONSES, without_valid_bodies))
    failed = checked.rows.filter("status != 'ok'").drop("elements", "records")
    warehouse.commit(checked, replace(UNREADABLE_RESPONSES, failed))
    return checked.rows.drop("body")


def stage_postings(
    warehouse: Warehouse,
    responses: DataFrame,
    parsed: DataFrame,
    table: Table,
    write: Callable[[Table | str, DataFrame], TableChange] = replace,
) -> list[TableChange]:
    """Stage `postings_and_failures` output: postings to `table`, then failures to quarantine."""
    destination = F.when(F.col("status") == "ok", table.name).otherwise(
        UNREADABLE_RESPONSES
    )
    return warehouse.stage_together(
        parsed.withColumn("table", destination),
        write(table, parsed),
        write(UNREADABLE_RESPONSES, parsed.selectExpr(*responses.columns, "status")),
    )


def ingest_files(
    warehouse: Warehouse, path: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Store and return the postings from a landing folder, quarantining unreadable files."""
    responses = read_landing_folder(warehouse.spark, path, feeds)
    parsed = parse.postings_and_failures(responses, feeds)
    warehouse.commit(*stage_postings(warehouse, responses, parsed, LANDED_POSTINGS))
    return warehouse.read(LANDED_POSTINGS)
