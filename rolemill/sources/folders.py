"""File and directory operations for any Hadoop-compatible file system."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from rolemill.session import task_slots


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Location":
        """Return the fully qualified location, with its scheme and absolute path."""
        return Location(self.spark, self._files.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> bool:
        """Atomically create this file with `content`. Return False if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists() and self._files.rename(temp_file._handle, self._handle):
            return True
        if not self.exists():
            raise OSError(f"could not create {self.path}")
        return False

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        self._files.mkdirs(target._handle.getParent())
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


def list_source_files(source_df: DataFrame) -> DataFrame:
    """Return a file source's input paths as a partitioned DataFrame with a `file` column.

    Reuses the listing Spark built to plan the scan. The paths are sent directly to the tasks,
    without passing through Python or being embedded in the query plan.
    """
    spark = source_df.sparkSession
    jvm = source_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, task_slots(spark), string_encoder.clsTag()
    )
    dataset = spark._jsparkSession.createDataset(paths_rdd, string_encoder)
    # Match the paths in scanned rows, where a URI without a host has a single slash.
    return DataFrame(dataset.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS file"
    )
