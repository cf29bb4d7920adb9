"""Streaming jobs for feed responses and normalized records.

These streams don't use watermarks, so late-arriving responses and records are always processed.
"""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rolemill.operators import curation, feeds
from rolemill.plans.increments import merge_records
from rolemill.plans.ingest import stage_postings
from rolemill.schemas import BRONZE, GOLD, INT, LONG, SILVER, STRING, TIMESTAMP, Table
from rolemill.session import session_setting
from rolemill.sources.changes import TableChange, append, merge
from rolemill.sources.warehouse import Warehouse
from rolemill.streaming.runner import start

# Streamed bronze rows include lineage columns: the source response and the item's index in it.
BRONZE_WITH_LINEAGE = BRONZE.widened(payload_id=LONG, item_index=INT)
FEED_HEALTH = Table(
    "feed_health",
    dict(
        source=STRING,
        window_start=TIMESTAMP,
        responses=LONG,
        failed=LONG,
        empty=LONG,
        records=LONG,
    ),
    key=("source", "window_start"),
)

_HEALTH_PARTITIONS = "2"

# Prevents queries that start concurrently from restoring each other's temporary setting.
_QUERY_START_LOCK = threading.Lock()


def ingest_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run_id: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append postings from landing responses to bronze, and quarantine unreadable responses."""
    warehouse.create_missing(BRONZE_WITH_LINEAGE)

    def process_batch(batch_df: DataFrame) -> list[TableChange]:
        parsed_df = curation.to_bronze(feeds.postings_and_failures(batch_df), run_id)
        return stage_postings(
            warehouse, batch_df, parsed_df, BRONZE_WITH_LINEAGE, append
        )

    return start(
        responses_df,
        warehouse,
        "ingest_responses",
        process_batch,
        every=trigger_interval,
    )


def start_feed_health_stream(
    warehouse: Warehouse, responses_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts per feed. The state store holds one small row per feed and hour."""
    warehouse.create_missing(FEED_HEALTH)
    # The number of state partitions is fixed when a query first starts, and each adds overhead to
    # every micro-batch. Parsing runs before the shuffle, so it still uses all cores.
    spark = responses_df.sparkSession
    with _QUERY_START_LOCK, session_setting(
        spark, "spark.sql.shuffle.partitions", _HEALTH_PARTITIONS
    ):
        return start(
            feeds.hourly_health(responses_df),
            warehouse,
            "feed_health",
            lambda updated_counts_df: [merge(FEED_HEALTH, updated_counts_df)],
            every=trigger_interval,
            output_mode="update",
        )


def curate_arrivals(
    warehouse: Warehouse,
    records_df: DataFrame,
    run_id: str,
    trigger_interval: str | None = None,
    require_relevance: bool = False,
) -> StreamingQuery:
    """Upsert into silver and gold, replacing a posting's record only with a higher-ranked one."""
    warehouse.create_missing(SILVER, GOLD)

    def process_batch(batch_df: DataFrame) -> list[TableChange]:
        return merge_records(
            warehouse, curation.to_bronze(batch_df, run_id), require_relevance
        )

    return start(
        records_df, warehouse, "curate_arrivals", process_batch, every=trigger_interval
    )
