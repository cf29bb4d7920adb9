"""Read landing directories with one feed response per file: `<path>/<feed>/<payload_id>.json`.

`fetched_at` is the file's modification time. `body` is null if the file isn't valid UTF-8, and
`payload_id` is null if the file name isn't numeric.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.feeds import FEEDS, Feed
from rolemill.session import create_local_df, task_slots
from rolemill.sizing import estimated_bytes
from rolemill.sources.folders import Location, list_source_files
from rolemill.sources.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_COLUMNS = ("_metadata.file_path AS file", "modificationTime", "content")
_BYTES_PER_TASK = 32 * 1024 * 1024


def read_landing_folder(
    spark: SparkSession, path: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read landing files as responses, each with its `file` path. Empty files have a null body."""
    landing_dir = Location(spark, path)
    feed_paths = [
        (landing_dir / feed.name).path
        for feed in feeds
        if (landing_dir / feed.name).exists()
    ]
    return _as_responses(_read_whole_files(spark, feed_paths))


def stream_landing_folder(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Stream landing files as responses. Files must be created atomically, e.g. by a rename."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed_glob = "{" + ",".join(feed.name for feed in feeds) + "}"
    files_df = reader.load((Location(spark, path) / feed_glob).path).selectExpr(
        *_FILE_COLUMNS
    )
    return _as_responses(files_df.coalesce(task_slots(spark)))


def _as_responses(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.regexp_extract("file", r"/(-?\d+)(\.[^/]*)?$", 1)
        .try_cast("long")
        .alias("payload_id"),
        F.regexp_extract("file", r"([^/]+)/[^/]+$", 1).alias("source"),
        F.col("modificationTime").alias("fetched_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        "file",
    )


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files once and materialize them, as opening a small file costs more than reading it."""
    if not paths:
        return create_local_df(spark, [], _BINARY_FILE_SCHEMA).withColumnRenamed(
            "path", "file"
        )
    source_df = spark.read.format("binaryFile").load(paths)
    # Without coalescing, Spark creates a task and an output file per 32 files, however small.
    num_partitions = max(
        task_slots(spark), estimated_bytes(source_df) // _BYTES_PER_TASK
    )
    non_empty_files_df = materialize(
        source_df.selectExpr(*_FILE_COLUMNS).coalesce(num_partitions)
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are reported.
    empty_files_df = list_source_files(source_df).join(
        non_empty_files_df.select("file"), "file", "left_anti"
    )
    return non_empty_files_df.unionByName(empty_files_df, allowMissingColumns=True)
