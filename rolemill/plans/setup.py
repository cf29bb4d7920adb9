"""Initialize a warehouse for the application."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.schemas import OPERATIONAL_TABLES, SERVED_JOBS
from rolemill.session import create_local_df
from rolemill.sources.inputs import try_read
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse


def serving_is_readable(tables: Tables) -> bool:
    """Return whether the serving table is readable. An empty table counts as readable."""
    return (
        try_read(lambda: tables.read(SERVED_JOBS).select("job_id").take(1)) is not None
    )


def create_operational_tables(warehouse: Warehouse) -> DataFrame:
    """Create any missing operational tables and return a summary of all operational tables."""
    created = warehouse.create_missing(*OPERATIONAL_TABLES)
    table_metadata = create_local_df(
        warehouse.spark,
        [
            (
                table.name,
                table in created,
                len(warehouse.parts(table).schema["fields"]),
                0,
            )
            for table in OPERATIONAL_TABLES
        ],
        "table_name string, created boolean, column_count int, row_count long",
    )
    row_count_dfs = (
        warehouse.read(table).selectExpr(f"'{table.name}'", "NULL", "NULL", "1L")
        for table in OPERATIONAL_TABLES
        if warehouse.is_written(table)
    )
    return (
        reduce(DataFrame.union, row_count_dfs, table_metadata)
        .groupBy("table_name")
        .agg(
            F.expr("max(created) AS created"),
            F.expr("max(column_count) AS column_count"),
            F.expr("sum(row_count) AS row_count"),
            F.lit(serving_is_readable(warehouse)).alias("source_available"),
        )
    )
