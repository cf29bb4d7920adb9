"""Skew-resistant window functions that avoid sending a large group to a single task.

`top_per_group` keeps the top N rows per group, which Spark prunes before the shuffle.
`OrderedGroups` keeps every row: it splits each hot group into sort key ranges, evaluates the window
within each split, then adjusts the result using one-row summaries of the other splits.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rolemill.operators.skew import find_hot_keys
from rolemill.schemas import LONG, struct_of
from rolemill.session import create_local_df

_SAMPLED_ROWS_PER_SPLIT = 20


def top_per_group(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number in `rank_col` if given.

    The limit is a constant, so Spark also applies it in each task before the shuffle. Each map
    task therefore emits at most `limit` rows per group, regardless of the group's size.
    """
    name = rank_col or "_rank"
    window = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(
        *order_by
    )
    top_rows = df.withColumn(name, F.row_number().over(window)).filter(
        f"{name} <= {limit:d}"
    )
    return top_rows if rank_col else top_rows.drop(name)


@dataclass(frozen=True)
class SplittableWindowFunction:
    """A window function that can be evaluated per split and then combined.

    Attributes:
        within: computes the partial result, given the window over one split's rows.
        summary: aggregates a split to a single value, given each row's sort key.
        carried: computes a split's carry-over value, given the summary and the window over splits.
        combine: computes the final result from the partial result and the carry-over value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_count(value: Column | None = None) -> SplittableWindowFunction:
    """Count rows up to and including the current row. If `value` is given, skip its nulls."""
    count = F.count(F.lit(1) if value is None else value)
    return SplittableWindowFunction(
        within=lambda window: count.over(_cumulative_frame(window)),
        summary=lambda sort_key: count,
        carried=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda partial, carried: partial + F.coalesce(carried, F.lit(0)),
    )


def group_size() -> SplittableWindowFunction:
    """Count all rows in the group."""
    count = F.count(F.lit(1))
    return SplittableWindowFunction(
        within=lambda window: count.over(_unbounded_frame(window)),
        summary=lambda sort_key: count,
        carried=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda partial, carried: F.coalesce(carried, partial),
    )


def first_value(value: Column) -> SplittableWindowFunction:
    """Get `value` from the group's first row. `value` must be non-null."""
    return SplittableWindowFunction(
        within=lambda window: F.first(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carried=lambda summary, window: F.first(summary).over(
            _cumulative_frame(window)
        ),
        combine=lambda partial, carried: F.coalesce(carried, partial),
    )


def last_before(value: Column) -> SplittableWindowFunction:
    """Get the last non-null `value` from the preceding rows."""
    return SplittableWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carried=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> SplittableWindowFunction:
    """Get `value` from the next row, or null for the last row. `value` must be non-null."""
    return SplittableWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carried=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


class OrderedGroups:
    """Evaluates windows partitioned by `key`, splitting each hot group into sort key ranges.

    `order` lists ascending, non-null integer or string expressions that uniquely identify a row
    within its group. Split boundaries are sampled once from `sample_from` and can be reused for any
    DataFrame with those columns. `skew.MAX_HOT_KEYS` bounds the number of boundaries, and with it
    the size of everything collected or broadcast here.
    """

    def __init__(
        self, sample_from: DataFrame, key: Sequence[str], order: Sequence[Column]
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        self._position = F.struct(
            *(column.alias(f"by_{i}") for i, column in enumerate(order))
        )
        self._cuts = self._choose_cuts(sample_from)

    @property
    def is_split(self) -> bool:
        """Whether any group was large enough to be split."""
        return bool(self._cuts)

    def measure(
        self, df: DataFrame, **functions: SplittableWindowFunction
    ) -> DataFrame:
        """Add one column to `df` for each named window function."""
        if not self.is_split:
            return self._within(df, self.key, functions)
        split_df = self._with_piece(df)
        partial_df = self._within(split_df, [*self.key, "_piece"], functions)
        carried_df = F.broadcast(self._carried(split_df, functions))
        combined = {
            name: fn.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, fn in functions.items()
        }
        # Struct equality is null-safe per field, so groups with a null key also match.
        joined = partial_df.join(
            carried_df, F.struct(*self.key, "_piece") == F.col("_of_piece"), "left"
        )
        return joined.withColumns(combined).select(*df.columns, *functions)

    def _within(
        self,
        df: DataFrame,
        key: list[str],
        functions: dict[str, SplittableWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*key).orderBy(*self.order)
        return df.withColumns(
            {name: fn.within(window) for name, fn in functions.items()}
        )

    def _choose_cuts(self, df: DataFrame) -> dict[int, list[Row]]:
        """Map each hot key's hash to its split boundaries: the sort keys that start a new split."""
        hot_keys = find_hot_keys(df, self.key)
        if not hot_keys:
            return {}
        fractions = {
            hot_key.hash: min(
                hot_key.pieces * _SAMPLED_ROWS_PER_SPLIT / hot_key.rows, 1.0
            )
            for hot_key in hot_keys
        }
        keys_df = df.select(F.xxhash64(*self.key).alias("key_hash"), self._position)
        samples = defaultdict(list)
        for key_hash, sort_key in keys_df.sampleBy(
            "key_hash", fractions, seed=1
        ).collect():
            samples[key_hash].append(sort_key)
        step = _SAMPLED_ROWS_PER_SPLIT
        bounds_by_hash = {
            key_hash: sorted(sample)[step::step] for key_hash, sample in samples.items()
        }
        return {
            key_hash: bounds for key_hash, bounds in bounds_by_hash.items() if bounds
        }

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Assign a split index to each row of a hot group by binary search over its boundaries."""
        sort_key_type = df.select(self._position).schema[0].dataType
        bounds_df = create_local_df(
            df.sparkSession,
            [
                (key_hash, [bound.asDict() for bound in bounds])
                for key_hash, bounds in self._cuts.items()
            ],
            struct_of(_key_hash=LONG, _cuts=ArrayType(sort_key_type)),
        )
        depth = max(map(len, self._cuts.values())).bit_length()
        split_index = F.aggregate(
            F.lit([1 << level for level in reversed(range(depth))]),
            F.lit(0),
            lambda acc, step: F.when(
                F.try_element_at("_cuts", acc + step) <= self._position, acc + step
            ).otherwise(acc),
        )
        return (
            df.join(
                F.broadcast(bounds_df),
                F.xxhash64(*self.key) == bounds_df["_key_hash"],
                "left",
            )
            .withColumn("_piece", F.when(F.isnotnull("_cuts"), split_index))
            .drop("_key_hash", "_cuts")
        )

    def _carried(
        self, split_df: DataFrame, functions: dict[str, SplittableWindowFunction]
    ) -> DataFrame:
        """Return one row per split of a hot group, with values carried over from other splits."""
        summaries = (
            split_df.filter(F.xxhash64(*self.key).isin(*self._cuts))
            .groupBy(*self.key, "_piece")
            .agg(
                *(
                    fn.summary(self._position).alias(name)
                    for name, fn in functions.items()
                )
            )
        )
        window = Window.partitionBy(*self.key).orderBy("_piece")
        return summaries.select(
            F.struct(*self.key, "_piece").alias("_of_piece"),
            *(
                fn.carried(F.col(name), window).alias(f"_carried_{name}")
                for name, fn in functions.items()
            ),
        )
