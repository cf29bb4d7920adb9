"""Joins that stay parallel when the join key is skewed.

Aggregations and top-k windows need no skew handling, because Spark reduces them before the shuffle.
A shuffle join sends all rows of a key to one task, so hot keys are detected first and salted.
Salting only affects partitioning: the result is unchanged and no rows are dropped.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.session import shuffle_partitions, task_slots
from rolemill.sizing import estimated_bytes, fits_broadcast

log = logging.getLogger(__name__)

# A key with fewer rows than this session setting is not salted, regardless of its share of rows.
HOT_ROWS_SETTING = "spark.rolemill.skew.minHotRows"
DEFAULT_HOT_ROWS = 50_000

# Bounds both the keys collected to the driver and the total salt buckets across all hot keys.
MAX_HOT_KEYS = 1024

# The target size of a task is at most an eighth of the input, capped at this many rows.
_MIN_TASKS = 8
_MAX_ROWS_PER_TASK = 5_000_000

# Salt buckets are hash partitioned, so they must be small to keep tasks balanced.
_SPLITS_PER_TASK = 8

# Enough to estimate the row count of the smallest hot key to within about 5%.
_SAMPLED_ROWS_PER_HOT_KEY = 500

# Skew detection is skipped if the DataFrame is too small to hold a hot key at this row size.
_MIN_BYTES_PER_ROW = 16

_SEQUENCE_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class HotKey:
    """A skewed key's `xxhash64`, estimated row count and number of salt buckets (`pieces`)."""

    hash: int
    rows: float
    pieces: int


def find_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> list[HotKey]:
    """Find keys that exceed one task's share of rows, using a top-k sketch of one sampled scan."""
    spark = df.sparkSession
    min_rows = max(int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))), 1)
    if estimated_bytes(df) < min_rows * _MIN_BYTES_PER_ROW:
        return []
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)
    sample = df.select(F.xxhash64(*key_columns).alias("key")).sample(
        fraction=fraction, seed=1
    )
    sample_size, top_keys = sample.selectExpr(
        "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS})"
    ).first()
    # An autoscaling cluster may have only a few slots so far, so factor in the row count too.
    num_tasks = max(
        task_slots(spark), _MIN_TASKS, sample_size / fraction / _MAX_ROWS_PER_TASK
    )
    samples_per_task = sample_size / min(num_tasks, MAX_HOT_KEYS)
    hot_keys = [
        HotKey(
            key_hash,
            count / fraction,
            math.ceil(_SPLITS_PER_TASK * count / samples_per_task),
        )
        for key_hash, count in top_keys or ()
        if count >= max(samples_per_task, min_rows * fraction)
    ]
    for hot_key in hot_keys:
        log.info(
            "one value of %s has about %d rows: %d pieces",
            key_columns,
            hot_key.rows,
            hot_key.pieces,
        )
    return hot_keys


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
    *,
    salt_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row per join key.

    A small dimension is broadcast. Otherwise each hot key's facts are salted by `salt_by`, a
    column that varies within a key, and only those keys' dimension rows are replicated. If `facts`
    is expensive to compute, pass a cheaper DataFrame with similar keys as `sample_from`.
    """
    join_key = [join_key] if isinstance(join_key, str) else list(join_key)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_key, how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, join_key)
    if not hot_keys:
        return facts.join(dimension, join_key, how)
    # Equal values of different types hash differently, and both sides must agree on the hot keys.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in join_key)
    )
    is_hot = key_hash.isin([hot_key.hash for hot_key in hot_keys])
    num_salts = F.when(is_hot, max(hot_key.pieces for hot_key in hot_keys)).otherwise(1)
    salted = facts.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: if Spark broadcast the facts, one task would process a whole hot key.
    return salted.join(replicated.hint("merge"), [*join_key, "_salt"], how).drop(
        "_salt"
    )


def explode_sequence(df: DataFrame, count_column: str, output_column: str) -> DataFrame:
    """Repeat each row with `output_column` from 1 to `count_column`, which must be positive.

    Long sequences are split into blocks and repartitioned, which bounds array size and avoids skew.
    """
    block_starts = F.expr(
        f"explode(sequence(1L, {count_column}, {_SEQUENCE_BLOCK_SIZE}L))"
    )
    num_partitions = max(
        shuffle_partitions(df.sparkSession), task_slots(df.sparkSession)
    )
    blocks = df.withColumn(output_column, block_starts).repartition(num_partitions)
    block_end_sql = (
        f"least({output_column} + {_SEQUENCE_BLOCK_SIZE - 1}, {count_column})"
    )
    return blocks.withColumn(
        output_column, F.expr(f"explode(sequence({output_column}, {block_end_sql}))")
    )
