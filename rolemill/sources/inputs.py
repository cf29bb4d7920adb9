"""Open a directory of input tables and create a private working copy of it."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from rolemill.schemas import INPUT_TABLES, Table
from rolemill.sources.folders import Location
from rolemill.sources.scratch import scratch_path
from rolemill.sources.tables import MissingTableError, TableLayout, Tables
from rolemill.sources.warehouse import POINTERS, Warehouse

_UNREADABLE_CONDITIONS = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open `path` as a warehouse namespace or a directory of `<table>.parquet` entries."""
    input_dir = Location(spark, path).absolute()
    entries = input_dir.names()
    if POINTERS in entries:
        return Warehouse(spark, *input_dir.path.rsplit("/", 1))
    file_names = {table: f"{table.export_name}.parquet" for table in INPUT_TABLES}
    return Tables(
        spark,
        {
            table.name: TableLayout(
                table.schema.jsonValue(), [(input_dir / file_name).path]
            )
            for table, file_name in file_names.items()
            if file_name in entries
        },
    )


def open_target(spark: SparkSession, target: str | None = None) -> Warehouse:
    """Open the warehouse at `target`, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, target or scratch_path(spark, "warehouse"))


def create_working_copy(
    source: Tables, *tables: Table, target: str | None = None
) -> Warehouse:
    """Open the target warehouse and copy in any missing `tables` that exist in `source`."""
    warehouse = open_target(source.spark, target)
    missing_tables = [
        table
        for table in tables
        if source.exists(table) and not warehouse.exists(table)
    ]
    if missing_tables:
        warehouse.copy_from(source, *missing_tables)
    return warehouse


def try_read[Result](read_fn: Callable[[], Result]) -> Result | None:
    """Return `read_fn()`, or None if its table is missing or corrupt. Other errors propagate."""
    try:
        return read_fn()
    except MissingTableError:
        return None
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _UNREADABLE_CONDITIONS):
            return None
        raise
