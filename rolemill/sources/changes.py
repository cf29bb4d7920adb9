"""Table write operations. A warehouse can commit any number of them atomically."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.schemas import Table
from rolemill.sources.tables import table_name

# Flags the merge rows whose key should be deleted. This column is never stored in a table.
DELETE_MARKER = "_removes"


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table. Once staged, `rows` reads the staged files (at `path`, if set)."""

    table: str
    mode: Literal["replace", "append", "merge"]
    rows: DataFrame
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    is_staged: bool = False
    path: str | None = None

    def survivors(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that this merge neither updates nor deletes."""
        return existing_df.join(self.rows, list(self.key), "left_anti").selectExpr(
            *existing_df.columns
        )

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the result of applying this merge to the existing rows."""
        upserts_df = self.rows.filter(f"{DELETE_MARKER} IS NOT TRUE").drop(
            DELETE_MARKER
        )
        return self.survivors(existing_df).unionByName(
            upserts_df, allowMissingColumns=True
        )


def replace(
    table: Table | str, rows: DataFrame, partition_by: str | None = None
) -> TableChange:
    """Replace a table's data and schema. The partition column, if any, must come last."""
    return TableChange(
        table_name(table),
        "replace",
        _conform_to_schema(table, rows),
        partition_by=partition_by,
    )


def append(
    table: Table | str, rows: DataFrame, partition_by: str | None = None
) -> TableChange:
    """Append rows to a table without reading or rewriting its existing data."""
    return TableChange(
        table_name(table),
        "append",
        _conform_to_schema(table, rows),
        partition_by=partition_by,
    )


def merge(
    table: Table, rows: DataFrame, delete_when: Column | None = None
) -> TableChange:
    """Upsert rows (one per key) on the table's key. Rows matching `delete_when` act as deletes."""
    flagged_df = rows.withColumn(
        DELETE_MARKER, F.lit(False) if delete_when is None else delete_when
    )
    return TableChange(
        table.name,
        "merge",
        flagged_df.selectExpr(*table.columns, DELETE_MARKER),
        table.key,
    )


def delete(table: Table, keys_df: DataFrame) -> TableChange:
    """Rewrite the table without the rows whose key is in `keys_df`."""
    return TableChange(
        table.name,
        "merge",
        keys_df.selectExpr(*table.key, f"true AS {DELETE_MARKER}"),
        table.key,
    )


def _conform_to_schema(table: Table | str, rows: DataFrame) -> DataFrame:
    return rows if isinstance(table, str) else table.conform(rows)
