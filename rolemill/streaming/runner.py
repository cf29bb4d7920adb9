"""Read directories as streams, and commit each micro-batch to a warehouse exactly once."""

import logging
import math
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rolemill.schemas import Table
from rolemill.session import task_slots
from rolemill.sizing import estimated_bytes
from rolemill.sources.changes import TableChange
from rolemill.sources.scratch import scratch_scope
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BYTES_PER_REPLAYED_FILE = 256 * 1024


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for streaming jobs."""
    return datetime.now(timezone.utc)


def read_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    source: Tables, table: Table, into: Warehouse, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly `batches` micro-batches to backfill a warehouse.

    A single directory with enough files is read in place. Otherwise the table is first split into
    files stored in the warehouse, so that an interrupted backfill resumes with the same files.
    """
    spark = source.spark
    df = source.read(table)
    source_paths = source.parts(table).folders()
    if len(source_paths) == 1 and len(df.inputFiles()) >= max(batches, 2):
        replay_path = source_paths[0]
    else:
        mark_key = f"backfill:{table.name}"
        if mark_key not in into.marks:
            into.commit(marks={mark_key: _write_replay_files(df, into, batches)})
        replay_path = into.marks[mark_key]
    num_files = len(spark.read.schema(table.schema).parquet(replay_path).inputFiles())
    return read_stream(spark, table, replay_path, math.ceil(num_files / batches))


def _write_replay_files(df: DataFrame, warehouse: Warehouse, batches: int) -> str:
    """Write `df`, without a shuffle, as enough files to parallelize each micro-batch."""
    max_files_per_batch = 1 + estimated_bytes(df) // batches // _BYTES_PER_REPLAYED_FILE
    num_files = batches * min(max_files_per_batch, task_slots(warehouse.spark))
    replay_path = (warehouse.folder / "_backfills" / uuid.uuid4().hex).path
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        replay_path
    )
    return replay_path


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], Iterable[TableChange] | None],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits the changes from `process_batch` atomically with each batch ID.

    After a failure Spark replays the last micro-batch, and the stored ID shows whether it was
    already committed. An idempotent handler may commit on its own and return None. `every` is the
    trigger interval, such as '1 minute'; without it, the query processes all available data and
    stops.
    """
    mark_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id > warehouse.marks.get(mark_key, -1):
            with scratch_scope():
                warehouse.commit(
                    *(process_batch(batch_df) or ()), marks={mark_key: batch_id}
                )
        else:
            log.info("batch %d of stream %s was committed before", batch_id, name)
            # Spark only saves aggregation state when the batch is consumed, so run a no-op write.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (warehouse.folder / "_streams" / name).path)
        .trigger(**trigger)
        .start()
    )
