"""Read tables stored as plain Parquet directories. Reads are pure scans, with no merge-on-read."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rolemill.schemas import Table
from rolemill.session import create_local_df
from rolemill.sizing import prefilter

BATCH_COLUMN = "append_batch"


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist."""


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    `base` lists the data from the table's last rewrite: one directory, or one per hash bucket of
    its key if `buckets` > 1. Rows appended since then are stored under `appended`, partitioned by
    batch. Only batch IDs below `batches` are visible, excluding those `abandoned` by interrupted
    jobs. `is_blank` means the table was created empty and hasn't been written to since.
    """

    schema: dict = field(default_factory=StructType().jsonValue)
    base: list[str] = field(default_factory=list)
    buckets: int = 1
    appended: str | None = None
    batches: int = 0
    abandoned: list[int] = field(default_factory=list)
    is_blank: bool = False

    def scans(self) -> Iterator[tuple[list[str], str]]:
        """Yield the paths and SQL partition filter for each scan needed to read the table."""
        if self.base:
            yield self.base, "true"
        if self.appended:
            exclusions = "".join(
                f" AND {BATCH_COLUMN} != {batch_id}" for batch_id in self.abandoned
            )
            yield [self.appended], f"{BATCH_COLUMN} < {self.batches}{exclusions}"

    def folders(self) -> list[str]:
        """Return all data directories, listing each appended batch separately."""
        batch_ids = (
            batch_id
            for batch_id in range(self.batches)
            if batch_id not in self.abandoned
        )
        return [
            *self.base,
            *(f"{self.appended}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids),
        ]


def table_name(table: Table | str) -> str:
    """Return the name of a table given as either a `Table` or a string."""
    return table if isinstance(table, str) else table.name


class Tables:
    """A consistent, read-only set of tables."""

    def __init__(self, spark: SparkSession, layouts: Mapping[str, TableLayout]) -> None:
        self.spark = spark
        self._parts = dict(layouts)

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._parts)

    def exists(self, table: Table | str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table_name(table) in self._parts

    def is_written(self, table: Table | str) -> bool:
        """Return whether the table may have rows. A table never written to is known to be empty."""
        return self.exists(table) and not self.parts(table).is_blank

    def parts(self, table: Table | str) -> TableLayout:
        """Return the table's storage layout."""
        if not self.exists(table):
            raise MissingTableError(f"there is no table named {table_name(table)}")
        return self._parts[table_name(table)]

    def read(self, table: Table | str, matching: DataFrame | None = None) -> DataFrame:
        """Read a `Table` with its declared schema, or a table by name with all stored columns.

        When joining the result with a batch, pass the batch's join keys as `matching`. Unmatched
        rows may then be filtered out before the shuffle.
        """
        layout = self.parts(table)
        schema = (
            StructType.fromJson(layout.schema)
            if isinstance(table, str)
            else table.schema
        )
        if layout.is_blank:
            return self._scan([], schema)
        scans = (
            self._scan(paths, schema, condition) for paths, condition in layout.scans()
        )
        df = reduce(DataFrame.union, scans)
        return df if matching is None else prefilter(df, matching)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with its stored schema, for validation against the declared schema."""
        layout = self.parts(table)
        return (
            self.read(table.name)
            if layout.appended
            else self.spark.read.parquet(*layout.base)
        )

    def _scan(
        self, paths: list[str], schema: StructType, condition: str = "true"
    ) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if condition == "true"
            else df.filter(condition).selectExpr(*schema.names)
        )
