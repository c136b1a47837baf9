"""Tests for versioned output folders, keyed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.errors import DataNotFoundError
from riskloom.storage.editions import VersionedFolder, publish_table
from riskloom.storage.keyed_table import KeyedTable
from riskloom.storage.scratch import materialize, scratch_path, ensure_checkpoint_dir
from tests.support import assert_rows_equal, table

SCHEMA = "key string, value int"


def test_failed_publish_preserves_previous_version(
    spark, tmp_path, crash_before_publishing
):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(DataNotFoundError):
        folder.current()
    publish_table(spark.range(1), folder.path)
    with crash_before_publishing():
        publish_table(spark.range(2), folder.path)
    assert spark.read.parquet(folder.current()).count() == 1
    publish_table(spark.range(3), folder.path)
    assert spark.read.parquet(folder.current()).count() == 3


def test_upsert_inserts_updates_and_is_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(VersionedFolder(spark, str(tmp_path)), SCHEMA, ["key"])
    assert_rows_equal(keyed_table.read(), [])
    keyed_table.upsert(table(spark, [("a", 1), ("b", 1)], SCHEMA))
    for _ in range(2):
        keyed_table.upsert(table(spark, [("b", None), ("c", 2)], SCHEMA))
    assert_rows_equal(keyed_table.read(), [("a", 1), ("b", None), ("c", 2)])


def test_compaction_preserves_all_keys_and_removes_only_its_own_files(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            VersionedFolder(spark, str(tmp_path)), SCHEMA, ["key"], max_changes=2
        )

    open_table().upsert(table(spark, [("old", 0)], SCHEMA))
    (tmp_path / "notes.txt").write_text("not the table's")
    existing_paths = set(tmp_path.iterdir())

    keyed_table = open_table()
    for n in range(7):
        keyed_table.upsert(table(spark, [("latest", n), (f"k{n}", n)], SCHEMA))
    assert_rows_equal(
        keyed_table.read(),
        [("old", 0), ("latest", 6), *((f"k{n}", n) for n in range(7))],
    )
    assert existing_paths <= set(tmp_path.iterdir())
    assert len(keyed_table.folder.editions()) == 6


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(scratch_path(spark, "test")).parent == checkpoint_dir


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
