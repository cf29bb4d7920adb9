"""Tests for filtering documents by an operator's keep flags when they are too large to broadcast."""

from pyspark.sql import functions as F

from rolemill.llm.corpus import row_key, filter_kept_documents
from rolemill.sources.scratch import materialize
from tests.llm.corpora import documents
from tests.plans import plan_of, shuffled_columns
from tests.rows import values


def test_heavily_duplicated_row_is_salted_and_kept_once(cluster_like):
    rows = [*((n, f"text {n}") for n in range(1, 600)), *[(0, "flood")] * 300]
    input_df = materialize(documents(cluster_like, rows, 6))
    keep_flag = F.expr(
        "doc_id % 2 = 0 AND row_number() OVER (PARTITION BY doc_id ORDER BY text) = 1"
    )
    flags_df = materialize(
        input_df.select(row_key().alias("row_key"), keep_flag.alias("kept"))
    )
    filtered_df = filter_kept_documents(input_df, flags_df)
    assert "_salt" in shuffled_columns(plan_of(filtered_df))
    assert filtered_df.dtypes == input_df.dtypes
    assert values(filtered_df, "doc_id") == list(range(0, 600, 2))
