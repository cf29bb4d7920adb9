"""Audit the operational tables against the constraints that a database would enforce."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.functions.vectors import is_well_formed
from rolemill.rules import STAGES
from rolemill.schemas import (
    AGENT_ACTION_LOG,
    APPLICATIONS,
    CONTACTS,
    INTERVIEW_NOTES,
    JOB_EMBEDDINGS,
    PROFILES,
    SAVED_JOBS,
    SKILLS,
    Table,
)

# Every table also has a primary key (its first column) and NOT NULL on its required columns.
UNIQUE_KEYS = {
    SKILLS: ("profile_id", "normalized_skill"),
    JOB_EMBEDDINGS: JOB_EMBEDDINGS.key,
    SAVED_JOBS: SAVED_JOBS.key,
    APPLICATIONS: APPLICATIONS.key,
}
PARENT_TABLES = {
    SKILLS: PROFILES,
    SAVED_JOBS: PROFILES,
    APPLICATIONS: PROFILES,
    INTERVIEW_NOTES: APPLICATIONS,
    CONTACTS: PROFILES,
    AGENT_ACTION_LOG: PROFILES,
}


def _is_invalid_vector_row() -> Column:
    vector = F.col("embedding")
    return F.expr("chunk_index < 0") | (vector.isNotNull() & ~is_well_formed(vector))


_CHECK_VIOLATIONS = {
    APPLICATIONS: lambda: F.expr(f"stage NOT IN {STAGES}"),
    JOB_EMBEDDINGS: _is_invalid_vector_row,
}


def violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violating rows per table and rule, including zeros. Nulls violate only 'not_null'."""
    audit_results = (
        result.selectExpr(f"'{table.export_name}' AS table_name", "*")
        for table in tables
        for result in _audit_table(table, tables)
    )
    return (
        reduce(DataFrame.union, audit_results)
        .groupBy("table_name", "rule")
        .agg(
            F.expr("sum(violations) AS violations"),
            F.expr("sum(checked) AS checked_rows"),
        )
    )


def _audit_table(
    table: Table, tables: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    """Yield DataFrames of partial (rule, violations, checked) counts, to be summed per rule."""
    df = tables[table]
    key_violations = {"primary_key": _duplicate_keys(df, [table.id_column])}
    if table in UNIQUE_KEYS:
        key_violations["unique"] = _duplicate_keys(df, UNIQUE_KEYS[table])
    if PARENT_TABLES.get(table) in tables:
        key_violations["foreign_key"] = _orphaned_keys(
            df, tables[PARENT_TABLES[table]], PARENT_TABLES[table]
        )

    row_checks = {
        "not_null": F.expr(" OR ".join(f"{name} IS NULL" for name in table.required))
    }
    if table in _CHECK_VIOLATIONS:
        row_checks["check"] = _CHECK_VIOLATIONS[table]()
    counts = [
        F.count_if(is_violation).alias(rule)
        for rule, is_violation in row_checks.items()
    ]
    zero_counts = [F.expr(f"0L AS `{rule}`") for rule in key_violations]
    totals = df.agg(F.expr("count(*) AS checked"), *counts, *zero_counts)
    yield totals.unpivot("checked", None, "rule", "violations").select(
        "rule", "violations", "checked"
    )
    for rule, key_counts in key_violations.items():
        yield key_counts.selectExpr(
            f"'{rule}' AS rule", "count AS violations", "0L AS checked"
        )


def _count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
        .groupBy(*key)
        .count()
    )


def _duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return _count_by_key(df, key).filter("count > 1")


def _orphaned_keys(df: DataFrame, parent_df: DataFrame, parent: Table) -> DataFrame:
    return _count_by_key(df, [parent.id_column]).join(
        parent_df, parent.id_column, "left_anti"
    )
