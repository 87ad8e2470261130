"""Tests that TableStore commits are atomic across tables and writes never delete files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbside.sources import scratch
from kerbside.sources.store import MissingTableError, Partitioning, TableStore
from tests.comparison import assert_rows
from tests.datasets import LARGE_SCALE_CONFIG, create_df, create_session

TENS_PARTITIONING = Partitioning("tens", "int(amount DIV 10)")


def rows(spark, *values):
    return create_df(spark, values, key="bigint", amount="bigint")


def reopen_store(store):
    return TableStore(store.spark, store.root)


def list_store_files(store):
    return {path for path in Path(store.root).rglob("*") if path.is_file()}


def test_writes_are_visible_only_after_commit(spark, store):
    store.replace("a", rows(spark, (1, 1)))
    store.replace("b", rows(spark, (2, 2)))
    assert reopen_store(store).names() == []
    with pytest.raises(MissingTableError):
        reopen_store(store).read("a")

    store.commit(source="first")
    assert reopen_store(store).names() == ["a", "b"]
    assert reopen_store(store).notes == {"source": "first"}


def test_replace_preserves_files_and_version_history(spark, store):
    store.replace("a", rows(spark, (1, 1)))
    v1_folders = store.commit().locations("a")
    v1_files = list_store_files(store)
    store.replace("a", rows(spark, (2, 2)))
    store.commit()

    assert_rows(reopen_store(store).read("a"), [(2, 2)])
    assert_rows(TableStore(spark, store.root, version=1).read("a"), [(1, 1)])
    assert v1_files < list_store_files(store)
    assert store.unused_folders() == v1_folders


def test_second_concurrent_writer_fails_to_commit(spark, store):
    concurrent_writer = reopen_store(store)
    store.replace("a", rows(spark, (1, 1)))
    concurrent_writer.replace("a", rows(spark, (2, 2)))
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()
    assert_rows(reopen_store(store).read("a"), [(1, 1)])


def test_upsert_rewrites_nothing_and_compaction_rewrites_only_stale_partitions(
    spark, store
):
    store.replace(
        "a", rows(spark, (1, 11), (2, 12), (3, 41), (4, 111)), TENS_PARTITIONING
    )
    before = set(store.locations("a"))
    expected = [(1, 25), (2, 12), (3, 41), (4, 111), (5, 31)]
    store.upsert("a", rows(spark, (1, 99), (5, 31)), ["key"])
    store.upsert("a", rows(spark, (1, 25)), ["key"])
    assert before < set(store.locations("a")) and store.unused_folders() == []
    assert_rows(reopen_store(store.commit()).read("a"), expected)

    store.compact("a")
    assert [path[-2:] for path in before - set(store.locations("a"))] == ["=1"]
    assert_rows(spark.read.parquet(*store.locations("a")), expected)


def test_compaction_with_shuffle_writes_few_files(spark, tmp_path):
    session = create_session(
        spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "8"}
    )
    store = TableStore(session, str(tmp_path))
    store.replace(
        "a",
        session.range(1000).selectExpr("id AS key", "id % 20 AS amount"),
        TENS_PARTITIONING,
    )
    store.upsert("a", rows(session, (1, 5), (15, 16)), ["key"])
    store.compact("a")
    assert store.read("a").count() == 1000
    assert len(store.read("a").inputFiles()) <= 4


def test_minor_compaction_merges_deltas_without_rewriting_base_files(spark, store):
    store.replace(
        "a", spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS amount")
    )
    (base_location,) = store.locations("a")
    store.upsert("a", rows(spark, (1, 1), (2, 1)), ["key"])
    store.upsert("a", rows(spark, (1, 2), (3, 2)), ["key"])
    store.delete("a", rows(spark, (2, 0)), ["key"])
    store.compact("a", newest=2)
    assert len(store.locations("a")) == 3 and base_location in store.locations("a")
    store.upsert("a", rows(spark, (3, 3)), ["key"])
    assert_rows(store.read("a").filter("key BETWEEN 1 AND 3"), [(1, 2), (3, 3)])


def test_deleted_key_can_be_appended_again(spark, store):
    store.replace("a", rows(spark, (1, 11)))
    store.delete("a", rows(spark, (1, 0)), ["key"])
    store.append("a", rows(spark, (1, 12)))
    assert_rows(store.read("a"), [(1, 12)])


def test_upsert_updates_rows_with_null_partition_value(spark, store):
    store.replace("a", rows(spark, (1, None), (2, 12)), TENS_PARTITIONING)
    store.upsert("a", rows(spark, (1, 25)), ["key"])
    store.compact("a")
    assert_rows(store.read("a"), [(1, 25), (2, 12)])


def test_partition_can_be_emptied(spark, store):
    store.replace("a", rows(spark, (1, 11), (3, 21)), TENS_PARTITIONING)
    store.delete("a", rows(spark, (1, 0), (9, 0)), ["key"])
    assert_rows(store.read("a"), [(3, 21)])
    store.upsert("a", rows(spark, (3, 0)), ["key"], keep="amount > 0")
    assert_rows(reopen_store(store.commit()).read("a"), [])
    store.compact("a")
    assert store.locations("a") == []


def test_deleting_missing_keys_writes_no_files(spark, store):
    store.replace("a", rows(spark, (1, 11)))
    before = list_store_files(store)
    store.delete("a", rows(spark, (9, 0)), ["key"])
    assert list_store_files(store) == before


def test_appended_columns_are_null_in_existing_rows(spark, store):
    store.declare("a", like=rows(spark))
    store.append("a", rows(spark, (1, 11)))
    store.append("a", create_df(spark, [("new", 2)], note="string", key="bigint"))
    assert_rows(store.read("a"), [(1, 11, None), (2, None, "new")])


def test_compaction_leaves_one_folder_per_partition(spark, store):
    store.replace("a", rows(spark, (1, 11), (2, 21)), TENS_PARTITIONING)
    store.append("a", rows(spark, (3, 12)))
    store.append("a", rows(spark, (4, 13)))
    store.compact("a")
    assert len(store.locations("a")) == 2
    assert_rows(store.read("a"), [(1, 11), (2, 21), (3, 12), (4, 13)])


def test_scratch_tables_are_written_to_configured_folder(spark):
    folder = scratch.get_shared_folder(spark)
    assert folder == (spark.conf.get(scratch.SHARED_FOLDER_SETTING, None) or folder)
    materialized_df = scratch.materialize(create_session(spark, {}).range(3))
    assert all(
        folder.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
