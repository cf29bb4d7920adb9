"""Write tables with atomic multi-table commits.

Spark writes each table's new data to a new directory. A small pointer file, written last, records
the layout of every table. Readers use the latest pointer, so they never see partial writes, and a
job that fails before writing its pointer changes nothing. Files are never overwritten or deleted.
"""

import dataclasses
import json
import logging
import threading
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemill.schemas import Table
from rolemill.sizing import estimated_bytes, fits_broadcast
from rolemill.sources.catalog import define_view, validate_identifier
from rolemill.sources.changes import DELETE_MARKER, TableChange, replace
from rolemill.sources.folders import Location
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import BATCH_COLUMN, TableLayout, Tables, table_name

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "main"
POINTERS = "_pointers"

# Merge targets are split into hash buckets of at most roughly this size, so that a small merge
# rewrites only the affected buckets.
BUCKET_BYTES_SETTING = "spark.rolemill.warehouse.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 14

_BUCKET_COLUMN = "key_bucket"
_VIEWS = "views"

# Streaming queries run in separate threads and may share a warehouse.
_POINTER_LOCK = threading.RLock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified a table after this job read it. Safe to retry."""


class Warehouse(Tables):
    """A snapshot of a namespace's tables, updated on open, `refresh` and this instance's commits.

    `marks` are small JSON metadata values, such as a stream's last batch ID. They are committed
    atomically with the tables, so a job's progress is always consistent with its data.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> None:
        super().__init__(spark, {})
        self.folder = Location(spark, root).absolute() / validate_identifier(namespace)
        self.version = 0
        self.marks: dict[str, Any] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot to pick up commits from other writers."""
        with _POINTER_LOCK:
            version = self._newest_version()
            if version != self.version:
                snapshot = json.loads(self._pointer(version).read_text())
                self._parts = {
                    name: TableLayout(**layout)
                    for name, layout in snapshot["tables"].items()
                }
                self.marks, self.version = snapshot["marks"], version

    def create_missing(self, *tables: Table) -> list[Table]:
        """Create any missing tables as empty Parquet files, and return the tables created."""
        missing = [table for table in tables if not self.exists(table)]
        if missing:
            self._publish(
                {table.name: self._blank(table.name, table.schema) for table in missing}
            )
        return missing

    def copy_from(self, source: Tables, *tables: Table | str) -> None:
        """Shallow-clone tables from `source`. The shared data files are never modified."""
        source_layouts = {table_name(table): source.parts(table) for table in tables}
        self._publish(
            {
                name: TableLayout(layout.schema, layout.folders())
                for name, layout in source_layouts.items()
            }
        )

    def stage(self, change: TableChange) -> TableChange:
        """Write a change without committing it, so that later steps can read its files."""
        if change.is_staged:
            return change
        if change.mode == "merge":
            return dataclasses.replace(
                change, rows=materialize(change.rows), is_staged=True
            )
        path = self._path_for(change)
        change.rows.write.parquet(path, partitionBy=change.partition_by)
        return self._staged_at(change, path)

    def stage_together(self, df: DataFrame, *changes: TableChange) -> list[TableChange]:
        """Stage replacements or appends in one pass over `df`, routing rows by its `table` column.

        Each change's own `rows` only supplies the table's schema and is never evaluated.
        """
        staging_dir = self.folder / "_staging" / uuid.uuid4().hex
        df.write.parquet(staging_dir.path, partitionBy="table")
        staged = []
        for change in changes:
            partition_dir = staging_dir / f"table={change.table}"
            path = self._path_for(change)
            if partition_dir.exists():
                partition_dir.move_to(Location(self.spark, path))
            else:
                self._write_empty(path, change.rows.schema)
            staged.append(self._staged_at(change, path))
        return staged

    def commit(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes in parallel, then publish them atomically."""
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a commit takes one change per table")
        with ThreadPoolExecutor() as pool:
            futures = {
                change.table: pool.submit(
                    inheritable_thread_target(self.spark)(self._parts_after), change
                )
                for change in changes
            }
        self._publish(
            {table: future.result() for table, future in futures.items()}, marks
        )

    def register_views(self, database: str, **views: Table | str) -> None:
        """Register tables as SQL views in the session catalog, kept up to date on every commit."""
        view_to_table = {
            f"{validate_identifier(database)}.{validate_identifier(view)}": table_name(
                table
            )
            for view, table in views.items()
        }
        for view, table in view_to_table.items():
            define_view(self.spark, view, self.parts(table))
        self._publish({}, {_VIEWS: {**self.marks.get(_VIEWS, {}), **view_to_table}})

    def compact(self, table: Table | str) -> None:
        """Compact a table into a single directory of well-sized files."""
        name = table_name(table)
        self.commit(replace(name, self.read(name).hint("rebalance")))

    def unused_paths(self) -> list[str]:
        """Return directories that no current table references: old versions and incomplete writes."""
        # Compare only the last two path components, since the root may have several URIs.
        paths = (path for layout in self._parts.values() for path in layout.folders())
        used_suffixes = {tuple(path.split("/")[-2:]) for path in paths}
        used_parents = {parent for parent, _ in used_suffixes}

        def find_unused(directory: Location) -> Iterator[str]:
            for name in directory.names():
                if name in used_parents:
                    yield from find_unused(directory / name)
                elif (
                    name[0] != "_"
                    and (directory.path.rpartition("/")[2], name) not in used_suffixes
                ):
                    yield (directory / name).path

        table_dirs = (
            self.folder / name for name in self.folder.names() if name[0] != "_"
        )
        return [path for table_dir in table_dirs for path in find_unused(table_dir)]

    def _parts_after(self, change: TableChange) -> TableLayout:
        """Write a change and return the layout its table will have after the commit."""
        change = self.stage(change)
        layout = (
            TableLayout()
            if change.mode == "replace"
            else self._parts.get(change.table, TableLayout())
        )
        known_columns = {column["name"] for column in layout.schema["fields"]} | {
            DELETE_MARKER
        }
        new_fields = [
            column.jsonValue()
            for column in change.rows.schema
            if column.name not in known_columns
        ]
        schema = {**layout.schema, "fields": layout.schema["fields"] + new_fields}
        if change.mode == "replace":
            return TableLayout(schema, [change.path])
        if change.mode == "merge":
            return self._merged(change, layout, StructType.fromJson(schema))
        append_path, _, batch_id = change.path.rpartition(f"/{BATCH_COLUMN}=")
        base_paths = [] if layout.is_blank else layout.base
        abandoned = [*layout.abandoned, *range(layout.batches, int(batch_id))]
        return TableLayout(
            schema,
            base_paths,
            layout.buckets,
            append_path,
            int(batch_id) + 1,
            abandoned,
        )

    def _merged(
        self, change: TableChange, layout: TableLayout, schema: StructType
    ) -> TableLayout:
        """Apply a merge, rewriting the whole table if small or only the affected buckets if not."""
        existing_df = self._scan([] if layout.is_blank else layout.folders(), schema)
        max_bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        total_bytes = estimated_bytes(existing_df) + estimated_bytes(change.rows)
        num_buckets = min(
            max(1 << (total_bytes // max_bucket_bytes).bit_length(), layout.buckets),
            MAX_BUCKETS,
        )
        if num_buckets > 1:
            return self._merged_by_bucket(change, layout, schema, num_buckets)
        path = self._new_path(change.table)
        change.applied_to(existing_df).write.parquet(path)
        return TableLayout(schema.jsonValue(), [path])

    def _merged_by_bucket(
        self,
        change: TableChange,
        layout: TableLayout,
        schema: StructType,
        num_buckets: int,
    ) -> TableLayout:
        """Rewrite affected buckets, shuffling already bucketed rows only if the join requires it."""
        bucket_expr = F.pmod(F.xxhash64(*change.key), F.lit(num_buckets))
        is_bucketed = (layout.schema, layout.buckets) == (
            schema.jsonValue(),
            num_buckets,
        )
        bucket_paths = set(layout.base if is_bucketed else [])
        unbucketed_df = self._scan(sorted(set(layout.folders()) - bucket_paths), schema)
        keys_df = change.rows.select(*change.key)
        bucket_id_rows = (
            keys_df.union(unbucketed_df.select(*change.key))
            .select(bucket_expr)
            .distinct()
            .collect()
        )
        affected_buckets = {f"{_BUCKET_COLUMN}={row[0]}" for row in bucket_id_rows}
        unchanged_paths = {
            path
            for path in bucket_paths
            if path.rpartition("/")[2] not in affected_buckets
        }

        shuffled_df = (
            change.applied_to(unbucketed_df)
            .withColumn(_BUCKET_COLUMN, bucket_expr)
            .hint("rebalance", _BUCKET_COLUMN)
        )
        retained_df = change.survivors(
            self._scan(sorted(bucket_paths - unchanged_paths), schema)
        )
        retained_df = retained_df.withColumn(_BUCKET_COLUMN, bucket_expr)
        merged_df = shuffled_df.union(
            retained_df
            if fits_broadcast(keys_df)
            else retained_df.hint("rebalance", _BUCKET_COLUMN)
        )
        output_dir = Location(self.spark, self._new_path(change.table))
        merged_df.write.parquet(output_dir.path, partitionBy=_BUCKET_COLUMN)
        base_paths = sorted(
            unchanged_paths
            | {
                (output_dir / name).path
                for name in output_dir.names()
                if name in affected_buckets
            }
        )
        if not base_paths:
            return self._blank(change.table, schema)
        return TableLayout(schema.jsonValue(), base_paths, num_buckets)

    def _blank(self, name: str, schema: StructType) -> TableLayout:
        path = self._new_path(name)
        self._write_empty(path, schema)
        return TableLayout(schema.jsonValue(), [path], is_blank=True)

    def _write_empty(self, path: str, schema: StructType) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
        (Location(self.spark, path) / "empty.parquet").create(
            buffer.getvalue().to_pybytes()
        )

    def _staged_at(self, change: TableChange, path: str) -> TableChange:
        staged_df = self._scan([path], change.rows.schema)
        return dataclasses.replace(change, rows=staged_df, is_staged=True, path=path)

    def _path_for(self, change: TableChange) -> str:
        """Return a new version path for a replace, or the next unused batch path for an append."""
        if change.mode == "replace":
            return self._new_path(change.table)
        layout = self._parts.get(change.table, TableLayout())
        append_dir = Location(
            self.spark, layout.appended or self._new_path(change.table)
        )
        batch_id = layout.batches
        while (append_dir / f"{BATCH_COLUMN}={batch_id}").exists():
            batch_id += 1
        return (append_dir / f"{BATCH_COLUMN}={batch_id}").path

    def _new_path(self, name: str) -> str:
        dir_name = f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        return (self.folder / validate_identifier(name) / dir_name).path

    def _pointer(self, version: int) -> Location:
        return self.folder / POINTERS / f"{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a stream's many pointers."""
        version, step = self.version, 1
        while step:
            if self._pointer(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _publish(
        self,
        updated_layouts: dict[str, TableLayout],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the next pointer file, then refresh the views of the updated tables."""
        expected_layouts = self._parts
        with _POINTER_LOCK:
            self.refresh()
            layouts = {**self._parts, **updated_layouts}
            all_marks = {**self.marks, **(marks or {})}
            tables = {
                name: dataclasses.asdict(layout) for name, layout in layouts.items()
            }
            pointer = json.dumps({"tables": tables, "marks": all_marks}).encode()
            has_conflict = any(
                expected_layouts.get(name) != self._parts.get(name)
                for name in updated_layouts
            )
            if has_conflict or not self._pointer(self.version + 1).create(pointer):
                raise ConcurrentWriteError(
                    f"another job wrote to {self.folder.path} meanwhile"
                )
            self._parts, self.marks, self.version = layouts, all_marks, self.version + 1
        if updated_layouts:
            log.info(
                "commit %d to %s: %s",
                self.version,
                self.folder.path,
                ", ".join(updated_layouts),
            )
        for view, table in all_marks.get(_VIEWS, {}).items():
            if table in updated_layouts:
                define_view(self.spark, view, updated_layouts[table])
