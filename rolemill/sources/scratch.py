"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet rather than cached, so they survive the loss of any executor, later
steps read only the columns that they need, and the planner knows their size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rolemill.session import session_setting
from rolemill.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchFolder(Location):
    """A scratch directory named and created by this run. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, scratch_path(spark, "step"))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)


_SCOPED_FOLDERS: ContextVar[list[_ScratchFolder]] = ContextVar("made_in_scope")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory.

    A checkpoint directory is required except in local mode, which falls back to a new temporary
    directory without changing the session's settings.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{(root or _local_scratch_dir()).rstrip('/')}/rolemill-{label}-{uuid.uuid4().hex}"


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="rolemill-")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a scratch directory and reading it back.

    The directory is deleted when the application or the enclosing `scratch_scope` exits.
    """
    scratch_dir = _ScratchFolder(df.sparkSession)
    df.write.parquet(scratch_dir.path, mode="errorifexists", partitionBy=partition_by)
    scratch_dir.remove_at_exit()
    _SCOPED_FOLDERS.get([]).append(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately afterwards.

    A job with several large steps then only needs disk space for the largest, not for their sum.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit. Streams need this for every micro-batch."""
    scratch_dirs: list[_ScratchFolder] = []
    token = _SCOPED_FOLDERS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
