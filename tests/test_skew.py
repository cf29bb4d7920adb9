"""Tests that skew handling distributes hot keys across tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rolemill.functions.matrices import sum_by_key, to_matrix
from rolemill.operators import vector_sums, windows
from rolemill.operators.ids import IdRange
from rolemill.operators.skew import explode_sequence, find_hot_keys, join_dimension
from rolemill.operators.vector_sums import collect_sums, sum_vectors
from rolemill.session import create_local_df, session_setting
from tests.rows import values

NUM_ROWS = 3000


@pytest.fixture
def facts(cluster_like):
    """Yield a skewed fact table: a third of the keys are 0, a fifth are null, most times tie."""
    with session_setting(
        cluster_like, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield cluster_like.range(NUM_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 2 THEN id % 97 END AS key",
            "if(id % 7 < 5, 0, hash(id)) AS time",
            "if(id % 400 < 2, id, NULL) AS rare",
        )


def max_partition_rows(df) -> int:
    return max(
        values(df.groupBy(F.spark_partition_id()).agg(F.count("seen").alias("n")), "n")
    )


def test_find_hot_keys_returns_only_keys_exceeding_per_task_share(spark, facts):
    assert sorted(
        round(hot_key.rows / NUM_ROWS, 1) for hot_key in find_hot_keys(facts, ["key"])
    ) == [0.2, 0.3]
    assert find_hot_keys(facts, ["id"]) == []
    assert find_hot_keys(spark.range(NUM_ROWS).selectExpr("0 AS key"), ["key"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, facts, how):
    dim_df = cluster_like.range(50).selectExpr("int(id) AS key", "-id AS value")
    salted_df = join_dimension(facts, dim_df, "key", how, salt_by="id")
    unsalted_df = facts.join(dim_df, "key", how)
    assert values(salted_df, " ".join(unsalted_df.columns)) == values(
        unsalted_df, " ".join(unsalted_df.columns)
    )


def test_salted_join_distributes_hot_key_across_partitions(cluster_like, facts):
    dim_df = cluster_like.range(97).selectExpr("id AS key", "id AS seen")
    assert (
        max_partition_rows(join_dimension(facts, dim_df, "key", salt_by="id"))
        < NUM_ROWS / 4
    )
    assert max_partition_rows(facts.join(dim_df, "key", "left")) > NUM_ROWS / 3


def test_split_windows_match_native_window_functions(facts):
    groups = windows.OrderedGroups(facts, ["key"], [F.col("time"), F.col("id")])
    actual_df = groups.measure(
        facts,
        seen=windows.running_count(),
        rares=windows.running_count(F.col("rare")),
        size=windows.group_size(),
        first=windows.first_value(F.col("id")),
        last_rare=windows.last_before(F.col("rare")),
        next=windows.next_value(F.col("id")),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = facts.withColumns(
        {
            "seen": F.row_number().over(window),
            "rares": F.count("rare").over(window),
            "size": F.count("*").over(Window.partitionBy("key")),
            "first": F.first("id").over(window),
            "last_rare": F.last("rare", True).over(window.rowsBetween(-NUM_ROWS, -1)),
            "next": F.lead("id").over(window),
        }
    )
    columns = " ".join(expected_df.columns)
    assert groups.is_split
    assert values(actual_df, columns) == values(expected_df, columns)
    assert max_partition_rows(actual_df) < NUM_ROWS / 4


def test_vector_sums_aggregate_across_batches_and_tasks(cluster_like, facts):
    def extract_keys_and_vectors(batch):
        ids = batch["id"].to_numpy()
        return batch["key"].to_numpy(), np.column_stack([ids, np.ones(len(ids))])

    keyed_df = facts.filter("key IS NOT NULL")
    expected_df = keyed_df.groupBy("key").agg(
        F.sum("id").alias("total"), F.count("*").alias("size")
    )
    expected = [list(row[1:]) for row in values(expected_df, "key total size")]
    with session_setting(
        cluster_like, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        sums = sum_vectors(keyed_df, extract_keys_and_vectors).toArrow().sort_by("key")
        assert to_matrix(sums["total"], np.float64).tolist() == expected
        assert (
            collect_sums(keyed_df, extract_keys_and_vectors, (97, 2)).tolist()
            == expected
        )


def test_sum_vectors_bounds_task_memory_with_high_cardinality_keys(spark, monkeypatch):
    def extract_keys_and_vectors(batch):
        return batch["key"].to_numpy(), np.ones((batch.num_rows, 384))

    def sum_with_memory_limit(keys, matrix):
        if matrix.nbytes > 4 << 20:
            raise MemoryError("too many sums are held")
        return sum_by_key(keys, matrix)

    monkeypatch.setattr(vector_sums, "sum_by_key", sum_with_memory_limit)
    keyed_df = spark.range(8000, numPartitions=1).selectExpr("id % 4000 AS key")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        sums = sum_vectors(keyed_df, extract_keys_and_vectors).toArrow().sort_by("key")
    assert sums["key"].to_pylist() == list(range(4000))
    assert (to_matrix(sums["total"], np.float64) == 2).all()


def test_explode_sequence_distributes_long_sequences_across_tasks(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('hot', 100000L), ('usual', 3L) AS rows(name, depth)"
    )
    exploded_df = explode_sequence(df, "depth", "place").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    stats_df = exploded_df.groupBy("name").agg(
        F.expr("count(DISTINCT place) AS places"), F.expr("max(place) AS last")
    )
    assert values(stats_df, "name places last") == [
        ("hot", 100_000, 100_000),
        ("usual", 3, 3),
    ]
    assert max(values(exploded_df.groupBy("task").count(), "count")) < 25_000


@pytest.mark.parametrize(
    ("stored", "start"),
    [([], 1), ([-9, None], 1), ([7, 2**50], 2**50 + 1), ([7, 2**62, 2**63 - 1], 8)],
)
def test_new_ids_are_unique_and_do_not_collide_with_existing_ids(spark, stored, start):
    id_range = IdRange.unused_by(create_local_df(spark, zip(stored), "id long"))
    numbered_df, last_id = id_range.number(spark.range(0, NUM_ROWS, 1, 7))
    new_ids = set(values(numbered_df.filter(id_range.holds("new_id")), "new_id"))
    assert (min(new_ids), max(new_ids), len(new_ids)) == (
        start,
        last_id,
        NUM_ROWS,
    ) and new_ids.isdisjoint(stored)
