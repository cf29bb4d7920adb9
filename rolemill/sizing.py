"""Size-based optimizations that use Catalyst estimates without triggering a Spark job.

Estimates are only used to choose between plans that produce the same rows.
"""

from pyspark.sql import DataFrame

from rolemill.session import task_slots

# Spark assigns each task at least 4 MB of input, but a regex scan over a few hundred kilobytes
# of compressed text already costs more than shuffling it to another core.
_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_REPARTITION_BYTES = 2 * 1024 * 1024

# Minimum ratio of a table's size to the size of a batch's join keys for prefiltering to apply.
_PREFILTER_MIN_SIZE_RATIO = 20


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: close to the file size for scans, far too high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize costly per-row work. Leave large inputs as is."""
    size_bytes = estimated_bytes(df)
    num_slots = task_slots(df.sparkSession)
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < num_slots * _MAX_REPARTITION_BYTES:
        return df.repartition(min(num_slots, size_bytes // _MIN_BYTES_PER_TASK))
    return df


def prefilter(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table with a small batch's join keys to drop unmatched rows early.

    `keys_df` is broadcast, so the table is scanned but the later join shuffles only matching rows.
    The table is returned unfiltered if it is small, if it is not much larger than the keys, or if
    the keys are too large to broadcast.
    """
    table_bytes = estimated_bytes(table_df)
    if (
        table_bytes < _MAX_REPARTITION_BYTES
        or table_bytes < _PREFILTER_MIN_SIZE_RATIO * estimated_bytes(keys_df)
    ):
        return table_df
    return (
        table_df.join(keys_df, keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else table_df
    )
