"""Shared DataFrame helpers for selecting operator input columns and filtering documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill.operators.skew import join_dimension
from rolemill.sizing import repartition_if_small
from rolemill.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_for_python(df: DataFrame) -> DataFrame:
    """Repartition small inputs across cores and limit the Arrow batch size for a Python stage.

    Spark's batches of up to 64 MB are held in several off-heap copies in both the JVM and Python,
    so this sets a lower limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return repartition_if_small(df)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns, prepared for a Python stage."""
    return prepare_for_python(
        documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
        )
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as text, modulo `num_folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even with duplicate or null ids."""
    id_string = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.concat(id_string, F.lit(":"), text_or_empty()), 224))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return documents marked `kept` in `decisions` (one row per document, with its `row_key`).

    Only the keys of dropped rows are joined, so the texts aren't shuffled as long as those keys can
    be broadcast. At most one row is kept per id and text, chosen deterministically. Heavily
    duplicated keys are salted by input partition to spread them across tasks.
    """
    key_flags = decisions.groupBy("row_key").agg(
        F.expr("any(kept) AS one_stays"), F.expr("any(NOT kept) AS some_go")
    )
    dropped_keys = materialize(key_flags.filter("some_go").drop("some_go"))
    keyed_df = documents.select(
        row_key().alias("row_key"),
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("part"),
    )

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        return join_dimension(
            keyed_df, keys, "row_key", how, salt_by="part", sample_from=decisions
        )

    retained_df = join_on_row_key(dropped_keys, "left_anti")
    duplicate_keys = dropped_keys.filter("one_stays")
    if not duplicate_keys.isEmpty():
        # Spark limits each key to its first row within each task before the window's shuffle.
        row_num = F.row_number().over(
            Window.partitionBy("row_key").orderBy(F.md5(F.to_json("row")))
        )
        duplicates_df = join_on_row_key(duplicate_keys, "left_semi").withColumn(
            "turn", row_num
        )
        retained_df = retained_df.union(duplicates_df.filter("turn = 1").drop("turn"))
    return retained_df.select("row.*")
