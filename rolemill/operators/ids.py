"""Generate unused surrogate keys for new rows without a shuffle, sort or shared counter."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rolemill.sources.scratch import materialize

# An ID's offset packs the row number within a task (high bits) and the partition ID (low bits).
_ROW_BITS = 33
_TASK_BITS = 22
_SPAN_BITS = _ROW_BITS + _TASK_BITS


@dataclass(frozen=True)
class IdRange:
    """A range of 2^55 IDs beginning at `start`. A run uses only the low end of the range."""

    start: int

    @classmethod
    def unused_by(cls, *ids: DataFrame, above: int = 0) -> "IdRange":
        """Return the first range after `above` with no ID from the single-column DataFrames.

        The range starts right after the highest existing ID, unless outliers leave a large enough
        gap below it.
        """
        used_ranges = []
        if ids:
            # Predicate pushdown uses Parquet statistics to skip lower IDs without reading them.
            existing_ids = (
                reduce(DataFrame.union, ids).toDF("id").filter(f"id > {above:d}L")
            )
            spans = existing_ids.groupBy(F.shiftright("id", _SPAN_BITS)).agg(
                F.min("id"), F.max("id")
            )
            used_ranges = sorted(row[1:] for row in spans.collect())
        for min_id, max_id in [*used_ranges, (1 << 63, None)]:
            if min_id - above > 1 << _SPAN_BITS:
                return cls(above + 1)
            above = max_id
        raise ValueError("the stored ids leave no free range for new rows")

    def next_id(self) -> Column:
        """Generate a unique ID per row. IDs have gaps and are stable only once rows are written."""
        row_index_sql = f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}L"
        return F.expr(
            f"{self.start:d}L + shiftleft({row_index_sql}, {_TASK_BITS}) + spark_partition_id()"
        )

    def number(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Add a `new_id` column and return the materialized rows and the highest allocated ID."""
        observation = Observation()
        with_ids = df.withColumn("new_id", self.next_id())
        materialized = materialize(
            with_ids.observe(observation, F.max("new_id").alias("id"))
        )
        return materialized, observation.get["id"] or self.start - 1

    def holds(self, column: str) -> Column:
        """Return whether the ID in `column` falls within this range."""
        return F.col(column).between(self.start, self.start + (1 << _SPAN_BITS) - 1)
