"""Tests for atomic commits in the table store."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from almoner.session import (
    CHECKPOINT_DIR_SETTING,
    materialize_as_table,
    get_checkpoint_dir,
    apply_checkpointed_steps,
)
from almoner.sources.constraints import ConstraintError
from almoner.sources.keyed import KeyedTable
from almoner.sources.queries import table_roundtrip
from almoner.sources.schemas import GIFT
from almoner.sources.store import BatchId, TableStore
from tests.tables import make_df, gift, rows


def test_staged_rows_are_invisible_until_committed(spark, store):
    snapshot_df = store.replace("numbers", spark.range(2))
    staged = store.stage("numbers", spark.range(5))
    assert store.read("numbers").count() == 2
    store.commit(append=[staged])
    assert (snapshot_df.count(), store.read("numbers").count()) == (2, 7)


def test_failed_write_preserves_existing_data(spark, store):
    store.replace("numbers", spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        store.replace("numbers", failing_df)
    assert TableStore(spark, store.folder.path).read("numbers").count() == 3


def test_other_readers_see_latest_commit(spark, store):
    existing_reader = TableStore(spark, store.folder.path)
    for batch_id in range(12):
        store.commit(delivery=BatchId("feed", batch_id))
        for reader in (existing_reader, TableStore(spark, store.folder.path)):
            assert reader.is_applied(BatchId("feed", batch_id))
            assert not reader.is_applied(BatchId("feed", batch_id + 1))


def test_publish_text_does_not_overwrite_existing_file(store):
    store.folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        store.folder.publish_text("note", "second")
    assert store.folder.read_text("note") == "first"


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="columns of numbers"):
        store.commit(append=[store.stage("numbers", spark.range(1).toDF("other"))])


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="nowhere"):
        store.read("nowhere")


def test_replace_checked_rejects_constraint_violations(data, store):
    store.replace_checked(GIFT, data.add(gift=[gift("C1")]).table("gift"))
    with pytest.raises(ConstraintError, match=r"constituent_id length \(1 rows\)"):
        store.replace_checked(
            GIFT, data.add(gift=[gift("far too long an id")]).table("gift")
        )
    assert rows(store.read("gift"), "constituent_id") == [("C1",)]


def test_roundtrip_rejects_overlong_value_and_preserves_existing_table(
    spark, data, store
):
    table_roundtrip(spark, data.add(gift=[gift("C1")]).path, store.folder.path)
    data.add(gift=[gift("C2"), gift("C3", fund_name="x" * 101)])
    with pytest.raises(ConstraintError, match="fund_name length"):
        table_roundtrip(spark, data.path, store.folder.path)
    assert rows(store.read("gift"), "constituent_id") == [("C1",)]


def test_superseded_and_uncommitted_folders_are_listed_as_obsolete(spark, store):
    superseded, uncommitted, current = (
        store.stage("numbers", spark.range(n)) for n in range(3)
    )
    partitions = store.stage_by_value("year", spark.range(2), "id", [0, 1])
    store.commit(replace=[superseded])
    store.commit(replace=[current, *partitions])
    expected = {
        store.folder.path_of(staged.folders[0]) for staged in (superseded, uncommitted)
    }
    assert set(store.obsolete_folders()) == expected


@pytest.mark.parametrize("bucket_bytes", [2**20, 500], ids=["plain", "in buckets"])
def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, tmp_path, bucket_bytes
):
    store = TableStore(spark, str(tmp_path), max_folders=3, bucket_bytes=bucket_bytes)
    table, expected = KeyedTable(store, "items", "key"), {}
    for batch in [
        {1: "aa", 2: "b"},
        {1: "c"},
        {1: "de", 3: "f"},
        {2: "g"},
        {},
        {3: "hh"},
    ]:
        records = [(key, item) for key, items in batch.items() for item in items]
        table.upsert(make_df(spark, "key int, item string", records))
        expected |= batch
        expected_rows = sorted(
            (key, item) for key, items in expected.items() for item in items
        )
        assert sorted(rows(table.read())) == expected_rows
        assert len(store.content("items").folders) <= 3
    assert rows(table.look_up(make_df(spark, "key int", [(2,), (9,)]))) == [(2, "g")]


def test_compaction_does_not_rewrite_large_base_folder(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_folders=3)
    store.replace("numbers", spark.range(100_000))
    [base_folder] = store.content("numbers").folders
    for _ in range(3):
        store.commit(append=[store.stage("numbers", spark.range(1))])
        store.compact("numbers")
    assert store.content("numbers").folders[:-1] == [base_folder]
    assert store.read("numbers").count() == 100_003


def test_published_views_reflect_commits_across_sessions(spark, store):
    store.create_if_absent({"gift": GIFT.schema})
    assert store.publish("reporting") == ["reporting.gift"]
    reader_session = spark.newSession()
    for expected in (3, 6):
        writer_store = TableStore(spark, store.folder.path)
        writer_store.commit(append=[writer_store.stage("numbers", spark.range(3))])
        assert reader_session.table("reporting.numbers").count() == expected
    assert reader_session.table("reporting.gift").schema == GIFT.schema


def test_default_store_root_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in TableStore(spark).folder.path


def test_checkpointed_steps_remove_only_their_own_intermediate_tables(spark):
    input_df = materialize_as_table(spark.range(3))
    before = set(Path(get_checkpoint_dir(spark)).iterdir())
    result = apply_checkpointed_steps(
        input_df, [lambda df: materialize_as_table(df).union(df)] * 3
    )
    after = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert result.count() == 24 and before < after and len(after - before) == 1


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
