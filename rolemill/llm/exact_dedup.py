"""Find exact duplicates by sorting the documents' normalised bytes.

Documents are range-partitioned on sampled boundaries, Spark's external sort makes equal texts
adjacent within each partition, and every text is compared in full with the previous one. Equality
is never decided by a hash, and the texts are shuffled once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.llm.corpus import select_id_and_text, row_key, filter_kept_documents
from rolemill.operators.skew import join_dimension
from rolemill.sources.scratch import materialize, materialize_with_shuffle_cleanup

# Matches any run of ASCII whitespace that isn't already a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Spark collects sampled range boundaries to the driver, so use a prefix instead of the full text.
_SPLITTER_BYTES = 32

_RUNS_SCHEMA = (
    "doc_id long, row_key binary, digest binary, run long,"
    " opens_run boolean, run_id long, run_size long, border_content binary"
)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row per document, marking which one to keep for each normalised text.

    Columns: `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept`, `digest` (SHA-256
    of the normalised text) and `row_key`. A large duplicate group is split across range partitions
    by id, and its runs are then joined on their full text.

    Null and empty texts form one group. Exactly one row per group is kept, even if its id is
    duplicated, and a null id is kept only if all ids in the group are null. Long texts are compared
    in full. Other columns are ignored, and empty input produces no rows.
    """
    content = normalize_whitespace("text").cast("binary")
    keyed_df = select_id_and_text(documents).select(
        "doc_id", row_key().alias("row_key"), content.alias("content")
    )
    keyed_df = keyed_df.withColumns(
        {
            "head": F.substring("content", 1, _SPLITTER_BYTES),
            "digest": F.unhex(F.sha2("content", 256)),
            "origin": F.spark_partition_id(),
        }
    )
    # To avoid skew, the digest splits texts with the same prefix, the id splits duplicate texts,
    # and the input partition splits identical rows.
    id_order = F.col("doc_id").asc_nulls_last()
    runs = materialize_with_shuffle_cleanup(
        keyed_df.repartitionByRange("head", "digest", id_order, "origin")
        .sortWithinPartitions("head", "digest", "content", id_order, "row_key")
        .select(
            "doc_id", "row_key", "digest", F.monotonically_increasing_id(), "content"
        )
        .mapInArrow(
            lambda batches: map(_mark_duplicate_runs, filter(len, batches)),
            _RUNS_SCHEMA,
        )
    )
    return join_dimension(
        runs, _merge_boundary_runs(runs), "run", salt_by="row_key"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, run_id) AS keep_id",
        "coalesce(group_size, run_size) AS group_size",
        "opens_run AND run = coalesce(first_run, run) AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using `find_exact_duplicates`, preserving all input columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _mark_duplicate_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Mark runs of equal texts within a sorted batch, so a task holds only one batch in memory.

    A run can continue in another batch only if it has this batch's first or last digest. The first
    row of such a run stores its text in `border_content`.
    """
    doc_ids, row_keys, digests, positions, content = batch.columns
    is_run_start = np.append(True, pc.not_equal(content[1:], content[:-1]))
    starts = np.flatnonzero(is_run_start)
    run_indices = is_run_start.cumsum() - 1
    is_boundary = is_run_start & np.asarray(
        pc.is_in(digests, digests.take([0, len(batch) - 1]))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "row_key": row_keys,
            "digest": digests,
            "run": positions.take(starts[run_indices]),
            "opens_run": is_run_start,
            "run_id": doc_ids.take(starts[run_indices]),
            "run_size": np.diff(starts, append=len(batch))[run_indices],
            "border_content": content.take(
                pa.array(np.arange(len(batch)), mask=~is_boundary)
            ),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run in a multi-batch group, return the group's first run, smallest id and size."""
    boundary_runs = materialize(runs.filter("border_content IS NOT NULL"))
    groups = boundary_runs.groupBy("border_content").agg(
        F.expr("min(run) AS first_run"),
        F.expr("min(run_id) AS keep_id"),
        F.expr("sum(run_size) AS group_size"),
    )
    joined_df = join_dimension(
        boundary_runs, groups, "border_content", "inner", salt_by="run"
    )
    return materialize(
        joined_df.filter("group_size > run_size").select(
            "run", "first_run", "keep_id", "group_size"
        )
    )
