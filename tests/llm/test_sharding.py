"""Tests for rendezvous hashing properties and contiguous slot numbering within shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rolemill.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import documents, edge_case_documents
from tests.plans import count, plan_of, written_frames
from tests.rows import values


def shards(spark, weights: dict, kind: str = "long") -> list[int]:
    key = F.col("id").cast(kind)
    sharded_df = spark.range(20_000).withColumn("shard", rendezvous_shard(key, weights))
    return [shard for _, shard in values(sharded_df, "id shard")]


def assert_contiguous_positions(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 1: 1, 7: 2, 9: 4}
    sizes = Counter(shards(spark, weights))
    assert sizes == {
        shard: pytest.approx(2500 * w, rel=0.06) for shard, w in weights.items()
    }


@pytest.mark.parametrize(
    ("shard", "weight", "share"), [(24, 1, 1 / 25), (3, 2, 2 / 25 - 1 / 24)]
)
def test_rebalancing_moves_keys_only_to_new_or_upweighted_shard(
    spark, shard, weight, share
):
    before = shards(spark, uniform_shard_weights(24))
    after = shards(spark, uniform_shard_weights(24) | {shard: weight}, kind="int")
    moved = [new for old, new in zip(before, after) if old != new]
    assert set(moved) == {shard} and len(moved) == pytest.approx(
        20_000 * share, rel=0.12
    )


def test_edge_case_and_duplicate_rows_get_contiguous_slots_regardless_of_partitioning(
    fragmented,
):
    rows = [
        *edge_case_documents(),
        *((n, "text") for n in range(10, 900)),
        *[(5, "flood")] * 600,
    ]
    results = []
    for num_partitions in (1, 6):
        input_df = documents(fragmented, rows, num_partitions).selectExpr(
            "*", "'clash' AS Slot"
        )
        sharded_df = assign_shards(
            input_df, "doc_id", uniform_shard_weights(5), ["text"]
        )
        assert sharded_df.columns == [*input_df.columns[:-1], "shard", "slot"]
        assert_contiguous_positions(sharded_df)
        results.append(values(sharded_df, "shard slot doc_id text"))
    assert results[0] == results[1]
    assert Counter(row[2:] for row in results[0]) == Counter(rows)
    assert len({(row[2], row[0]) for row in results[0]}) == len(dict(rows))


def test_write_shards_round_trips_without_python_operators(spark, tmp_path):
    with written_frames() as written:
        sharded_df = assign_shards(spark.range(500), "id", uniform_shard_weights(3))
        write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        count(r"\w*(Python|Pandas|Arrow|RDD)\w*", "".join(map(plan_of, written))) == 0
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored_df, "id shard slot") == values(sharded_df, "id shard slot")


def test_handles_empty_input_and_rejects_non_positive_weights(spark):
    assert assign_shards(
        documents(spark, []), "doc_id", uniform_shard_weights(3)
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard(F.col("id"), {0: 1, 1: 0})
