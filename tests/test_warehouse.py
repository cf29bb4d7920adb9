"""Tests for warehouse commits, upserts and the scratch directory."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rolemill.schemas import LONG, STRING, Table
from rolemill.session import create_local_df, session_setting
from rolemill.sources.changes import append, delete, merge, replace
from rolemill.sources.folders import Location
from rolemill.sources.inputs import create_working_copy
from rolemill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from rolemill.sources.tables import MissingTableError
from rolemill.sources.warehouse import (
    BUCKET_BYTES_SETTING,
    ConcurrentWriteError,
    Warehouse,
)
from tests.plans import plan_of
from tests.rows import values

FRUIT = Table("fruit", dict(id=LONG, name=STRING), key=("id",))


def fruit(spark, names_by_id: dict):
    return create_local_df(spark, names_by_id.items(), FRUIT.schema).coalesce(1)


def content(tables) -> dict:
    return dict(values(tables.read(FRUIT), "id name"))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, *warehouse.folder.path.rsplit("/", 1))


@pytest.fixture
def small_buckets(spark):
    with session_setting(spark, BUCKET_BYTES_SETTING, "20000"):
        yield


@pytest.mark.parametrize("stored_rows", [3, 20_000])
def test_merge_delete_and_append_match_dict_semantics(
    spark, warehouse, small_buckets, stored_rows
):
    rng = random.Random(stored_rows)
    expected = {key: f"stored {key}" for key in range(stored_rows)}
    warehouse.commit(replace(FRUIT, fruit(spark, expected)))
    for step in range(12):
        batch = {key: f"step {step}" for key in rng.sample(range(8), 3)}
        if step % 3 == 0:
            change, expected = merge(FRUIT, fruit(spark, batch)), expected | batch
        elif step % 3 == 1:
            change = delete(FRUIT, fruit(spark, batch))
            expected = {key: name for key, name in expected.items() if key not in batch}
        else:
            new_rows = {key: "back" for key in range(8) if key not in expected}
            change, expected = (
                append(FRUIT, fruit(spark, new_rows)),
                expected | new_rows,
            )
        warehouse.commit(change)
        assert values(warehouse.read(FRUIT), "id name") == sorted(expected.items())
        assert not re.search("Join|Exchange|Sort", plan_of(warehouse.read(FRUIT)))

    warehouse.compact(FRUIT)
    [base_dir] = warehouse.parts(FRUIT).base
    assert (
        dict(spark.read.parquet(base_dir).collect())
        == content(reopen_warehouse(warehouse))
        == expected
    )
    assert warehouse.unused_paths() and base_dir not in warehouse.unused_paths()


def test_small_merge_rewrites_one_bucket_and_refreshes_views(
    spark, warehouse, small_buckets
):
    initial_rows = {key: f"stored {key}" for key in range(20_000)}
    warehouse.commit(merge(FRUIT, fruit(spark, initial_rows)))
    warehouse.commit(merge(FRUIT, fruit(spark, {0: "apple"})))
    warehouse.register_views("orchard", fruit=FRUIT)
    old_paths = set(warehouse.parts(FRUIT).base)
    warehouse.commit(merge(FRUIT, fruit(spark, {1: "pear"})))
    [rewritten_path] = old_paths - set(warehouse.parts(FRUIT).base)
    assert len(old_paths) > 4 and old_paths.intersection(warehouse.unused_paths()) == {
        rewritten_path
    }

    evolved_table = FRUIT.widened(ripeness=LONG)
    warehouse.commit(
        append(
            evolved_table, fruit(spark, {-1: "plum"}).selectExpr("*", "9L AS ripeness")
        )
    )
    view_df = spark.table("orchard.fruit")
    assert dict(values(view_df, "id name")) == initial_rows | {
        -1: "plum",
        0: "apple",
        1: "pear",
    }
    assert values(view_df.filter("ripeness > 0"), "id") == [-1]


def test_appends_share_one_directory_and_are_invisible_until_committed(
    spark, warehouse
):
    for key in range(4):
        change = warehouse.stage(append(FRUIT, fruit(spark, {key: "pear"})))
        if key % 2 == 0:
            warehouse.commit(change)
    assert sorted(content(reopen_warehouse(warehouse))) == sorted(
        content(create_working_copy(warehouse, FRUIT))
    )
    assert sorted(content(warehouse)) == [0, 2]
    assert len((warehouse.folder / FRUIT.name).names()) == 1


def test_working_copy_writes_do_not_modify_source(spark, warehouse):
    for name in ("pear", "plum", "quince"):
        warehouse.commit(merge(FRUIT, fruit(spark, {1: name})))
    working_copy = create_working_copy(warehouse, FRUIT)
    working_copy.commit(merge(FRUIT, fruit(spark, {1: "medlar"})))
    assert (content(working_copy), content(reopen_warehouse(warehouse))) == (
        {1: "medlar"},
        {1: "quince"},
    )


def test_unused_paths_excludes_live_directories_when_opened_via_symlink(
    spark, warehouse, tmp_path
):
    warehouse.commit(replace(FRUIT, fruit(spark, {1: "pear"})))
    (tmp_path / "alias").symlink_to(tmp_path / "warehouse")
    assert Warehouse(spark, str(tmp_path / "alias")).unused_paths() == []


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(replace(FRUIT, fruit(spark, {1: "pear"})))
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.commit(
            replace(FRUIT, fruit(spark, {2: "plum"})), replace("other", failing_df)
        )
    assert content(reopen_warehouse(warehouse)) == {1: "pear"}
    with pytest.raises(MissingTableError):
        reopen_warehouse(warehouse).read("other")


def test_readers_have_snapshot_isolation_until_refresh(spark, warehouse):
    warehouse.commit(replace(FRUIT, fruit(spark, {1: "pear"})))
    reader = reopen_warehouse(warehouse)
    warehouse.commit(replace(FRUIT, fruit(spark, {2: "plum"})))
    assert content(reader) == {1: "pear"}
    reader.refresh()
    assert content(reader) == {2: "plum"}


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    reopen_warehouse(warehouse).commit(replace(FRUIT, fruit(spark, {1: "pear"})))
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(append(FRUIT, fruit(spark, {2: "plum"})))
    assert content(reopen_warehouse(warehouse)) == {1: "pear"}


def test_concurrent_writes_to_different_tables_have_no_lost_updates(spark, warehouse):
    def write_table(name: str) -> None:
        reopen_warehouse(warehouse).commit(
            replace(name, fruit(spark, {1: name})), marks={name: 1}
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(write_table, "abcd"))
    warehouse.refresh()
    assert warehouse.names() == sorted(warehouse.marks) == list("abcd")


def test_small_batch_filters_large_table_before_shuffle(spark, warehouse):
    warehouse.commit(
        replace(FRUIT, spark.range(200_000).selectExpr("id", "md5(string(id)) AS name"))
    )
    warehouse.commit(merge(FRUIT, fruit(spark, {1: "pear", 2: "plum"})))
    warehouse.commit(merge(FRUIT, fruit(spark, {2: "quince"})))
    warehouse.commit(delete(FRUIT, fruit(spark, {3: None})))
    matched_ids = values(warehouse.read(FRUIT, matching=spark.range(1, 5)), "id")
    assert matched_ids == [1, 2, 4]
    name_matches_df = warehouse.read(
        FRUIT, matching=fruit(spark, {0: "plum"}).select("name")
    )
    assert "plum" not in values(name_matches_df, "name")


@pytest.mark.parametrize("namespace", ["", "a b", "../up", "1st", "a;drop", "main\n"])
def test_namespace_must_be_valid_identifier(spark, tmp_path, namespace):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), namespace)


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert scratch_path(mock_spark, "step").startswith("hdfs:///shared/rolemill-step-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}), "step")
