"""Test table sinks, hash stores and shared storage."""

from __future__ import annotations

import json
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from emberline.session import default_settings
from emberline.sinks.hash_store import RedisHashStore, open_hash_store
from emberline.sinks.tables import AppendTable, UpsertTable
from emberline.storage import (
    Location,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize("label", [None, "key"])
def test_append_is_idempotent_per_batch(spark, tmp_path, label):
    table = AppendTable(spark, str(tmp_path), label)
    rows = [("a", 1), ("b/c", 2), ("007", 3)]
    for batch_id, batch in ((0, []), (1, rows), (1, rows), (2, rows[:1])):
        table.write(spark.createDataFrame(batch, "key string, value int"), batch_id)
    assert_same_rows(collect_rows(table.read()), rows + rows[:1])


def test_failed_write_is_not_visible_to_parquet_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(spark.range(3), 0)
    with pytest.raises(PySparkException):
        table.write(spark.range(100).where(assert_true(col("id") < 99).isNull()), 1)
    assert spark.read.parquet(str(tmp_path)).count() == 3
    table.write(spark.range(100), 1)
    assert spark.read.parquet(str(tmp_path)).count() == 103


def test_upsert_table_returns_latest_rows_as_of_each_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_every=2, keep_history=True)
    batches = [{"a": 0, None: 0}, {"a": 1, "b": 1}, {None: 2}, {"b": 3}]
    for batch_id, changes in enumerate(batches):
        table.write(
            spark.createDataFrame(changes.items(), "key string, value int"), batch_id
        )
    expected = {}
    for batch_id, changes in enumerate(batches):
        expected |= changes
        assert_same_rows(collect_rows(table.read(as_of=batch_id)), expected.items())


def test_upsert_table_compacts_only_recent_batches_and_deletes_compacted_changes(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["id"], merge_every=2)
    for batch_id in range(6):
        table.write(
            spark.range(10 * batch_id, 10 * batch_id + 11, 1, 1).withColumn(
                "age", lit(batch_id)
            ),
            batch_id,
        )
    compacted_counts_df = (
        spark.read.parquet(str(tmp_path / "merges-of-2")).groupBy("batch_id").count()
    )
    assert sorted(collect_rows(compacted_counts_df)) == [(3, 41), (5, 21)]
    assert sorted(path.name for path in tmp_path.glob("changes/batch_id=*")) == [
        "batch_id=4",
        "batch_id=5",
    ]
    assert_same_rows(
        collect_rows(table.read()), [(key, min(key // 10, 5)) for key in range(61)]
    )
    assert collect_rows(table.read(keys_of=spark.range(40, 41))) == [(40, 4)]
    with pytest.raises(FileNotFoundError):
        table.read(as_of=2)


def test_hash_fields_are_set_in_bulk_and_connections_closed(spark, tmp_path):
    class RecordingClient:
        """Fake Redis client that records commands and writes them to a file on close."""

        def __init__(self):
            self.commands = []

        def hset(self, name, mapping):
            self.commands.append((name, mapping))

        def close(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.commands))

    entries_df = spark.range(0, 3000, 1, 2).selectExpr(
        "'h' hash_name", "string(id) field_name", "'1.0' stored_value"
    )
    RedisHashStore(RecordingClient).write(entries_df, 0)
    commands = [
        command for log in tmp_path.iterdir() for command in json.loads(log.read_text())
    ]
    assert len(commands) == 4
    assert {(name, field) for name, fields in commands for field in fields} == {
        ("h", str(n)) for n in range(3000)
    }


def test_hash_store_type_is_inferred_from_location(spark, tmp_path):
    # The URL is a placeholder; no connection is opened.
    assert isinstance(
        open_hash_store(spark, "redis://store.invalid:6379"), RedisHashStore
    )
    assert isinstance(open_hash_store(spark, str(tmp_path)), UpsertTable)


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "inside")
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "note"
    location.write_text("first")
    with pytest.raises(FileExistsError):
        location.write_text("second")
    assert location.read_text() == "first"


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.emberline.example": "x"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.emberline.example"),
        ) == ("8", "x")
    assert spark.conf.get("spark.emberline.example", None) is None
