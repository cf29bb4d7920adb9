"""Assign records to weighted shards by rendezvous hashing, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill.operators.skew import find_hot_keys
from rolemill.sources.scratch import materialize

# Rows are numbered in this many buckets per shard, so no task has to sort a whole shard.
_NUM_BUCKETS = 1024


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for a key. Shards get keys in proportion to their weight.

    The score is `-weight / ln(u)`, where u in (0, 1) is a hash of only the key and the shard id.
    Adding a shard or raising its weight therefore only moves records into it, and removing a shard
    only moves its own records. Keys are hashed as strings, so their integer type doesn't matter.
    All null keys map to the same shard, and ties go to the higher shard id.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5) / 2**52
        return F.struct((-weight / F.ln(uniform)).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_break_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each record's `shard` and `slot`, its consecutive zero-based position in that shard.

    Slot order is derived from a hash of the key and `tie_break_cols`, giving each shard a
    reproducible pseudorandom order. Rows with equal or null keys share a shard and get distinct
    slots; only rows that also tie on `tie_break_cols` may swap slots between runs. Other columns
    don't affect the assignment, and existing `shard` or `slot` columns are replaced. Empty input
    returns no rows.
    """
    sharded_df = materialize(
        records.select(
            F.struct("*").alias("row"),
            rendezvous_shard(F.col(key), weights).alias("shard"),
            F.xxhash64(key, *tie_break_cols).alias("turn"),
            F.monotonically_increasing_id().alias("salt"),
        )
    )
    bucketed_df = sharded_df.withColumn("lane", _assign_bucket(sharded_df))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("start"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("turn")) - 1
    )
    indexed_df = bucketed_df.withColumn("within", row_index).join(
        materialize(offsets_df), ["shard", "lane"]
    )
    passthrough_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        F.expr("start + within AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by `shard`, with a contiguous slot range per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, mode="errorifexists", partitionBy="shard")


def _assign_bucket(sharded_df: DataFrame) -> Column:
    """Bucket rows by the `turn` hash, salting each hot key across its own range of buckets."""
    hot_hashes = F.lit(
        sorted(hot_key.hash for hot_key in find_hot_keys(sharded_df, ["turn"]))
    )
    hot_key_position = F.array_position(
        hot_hashes.cast("array<long>"), F.xxhash64("turn")
    )
    bucket_hash = F.when(hot_key_position > 0, F.xxhash64("salt")).otherwise(
        F.col("turn")
    )
    return hot_key_position * _NUM_BUCKETS + F.pmod(bucket_hash, F.lit(_NUM_BUCKETS))
