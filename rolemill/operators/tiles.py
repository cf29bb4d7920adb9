"""Run a tiled all-pairs comparison of two tables without materializing their cross join."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemill.session import shuffle_partitions, task_slots
from rolemill.sources.scratch import materialize


def search_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int = 8192,
    tile_rows: int = 8192,
) -> DataFrame:
    """Apply `search_fn` to every pair of query block and target tile, and union the results.

    Blocks and tiles have roughly the given sizes regardless of key skew, and `search_fn` never
    receives an empty one. Nothing is broadcast, so both tables may be of any size.
    """
    spark = queries.sparkSession
    output_schema = StructType.fromDDL(schema)
    queries, targets = (
        materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        for df in (queries, targets)
    )
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_tiles = max(
        math.ceil(targets.count() / tile_rows),
        math.ceil(task_slots(spark) / num_blocks),
    )
    # Set the count explicitly, or AQE would coalesce these small but compute-heavy partitions.
    num_partitions = max(shuffle_partitions(spark), 4 * task_slots(spark))
    empty_result = to_arrow_schema(output_schema).empty_table()

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_column, F.pmod(F.hash("_row"), F.lit(num_buckets))
        ).drop("_row")
        replicated = bucketed.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "_tile", "_block").groupBy(
            "_tile", "_block"
        )

    def search_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        if not (len(block) and len(tile)):
            return empty_result
        return search_fn(
            *(table.drop_columns(["_tile", "_block"]) for table in (block, tile))
        )

    return (
        bucket_and_replicate(queries, "_block", num_blocks, "_tile", num_tiles)
        .cogroup(
            bucket_and_replicate(targets, "_tile", num_tiles, "_block", num_blocks)
        )
        .applyInArrow(search_tile, output_schema)
    )
