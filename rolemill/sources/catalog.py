"""Catalog views that provide stable names for tables whose paths change on every run."""

import posixpath
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rolemill.sources.tables import TableLayout


def validate_identifier(name: str) -> str:
    """Return `name` if it is safe to use in paths and SQL; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def define_view(spark: SparkSession, view: str, layout: TableLayout) -> None:
    """Create or replace a `database.name` view of a table. Dependent views pick up the change."""
    schema = StructType.fromJson(layout.schema)

    def build_select(paths: list[str], condition: str) -> str:
        stored_columns = spark.read.parquet(*paths).columns
        columns = (
            (
                c.name
                if c.name in stored_columns
                else f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
            )
            for c in schema
        )
        return f"SELECT {', '.join(columns)} FROM parquet.`{_build_path_glob(paths)}` WHERE {condition}"

    query = " UNION ALL ".join(build_select(*scan) for scan in layout.scans())
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {view.partition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _build_path_glob(paths: list[str]) -> str:
    """Build a glob that matches exactly these paths, escaped for backtick quoting in SQL."""
    parent = posixpath.commonprefix(paths).rpartition("/")[0]
    names = ",".join(path.removeprefix(f"{parent}/") for path in paths)
    return (paths[0] if len(paths) == 1 else f"{parent}/{{{names}}}").replace("`", "``")
