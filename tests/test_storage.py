"""Tests for materialized intermediate tables and batched table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meterwash.sources import scratch
from meterwash.sources.batched import BatchedTable
from meterwash.sources.locations import glob, hadoop_path
from meterwash.sources.outputs import save_parquet
from tests.support import physical_plan, collect_tuples, utc


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        scratch.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert Path(scratch.get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", {}))


def test_temporary_folder_cleanup_preserves_other_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.temporary_folder(spark, "test") as folder:
        assert folder.startswith(scratch.get_shared_folder(spark))
        scratch.materialize(spark.range(3), folder)
    file_system, path = hadoop_path(spark, folder)
    assert not file_system.exists(path)
    assert outer_df.count() == 2


def test_work_scope_deletes_its_tables_on_exit(spark):
    with scratch.work_scope(spark):
        (scoped_file,) = scratch.materialize(
            spark.range(0, 1, numPartitions=1)
        ).inputFiles()
        assert glob(spark, scoped_file)
    assert not glob(spark, scoped_file)
    assert scratch.materialize(spark.range(2)).count() == 2


def test_save_parquet_overwrites_only_previous_output(spark, tmp_path):
    for n_rows in (3, 2):
        assert save_parquet(spark.range(n_rows), str(tmp_path)).count() == n_rows
    (tmp_path / "notes.txt").write_text("someone else's file")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            save_parquet(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").is_file()


def test_batches_upsert_by_key_across_snapshots(spark, tmp_path, either_size):
    table = BatchedTable(spark, str(tmp_path), key=["key"], snapshot_every=2)
    assert table.read() is None

    expected_states = [{}]
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2, None: None}, {"a": 3}, {"c": 4, "b": 4}]
    ):
        table.write(
            batch_id,
            spark.createDataFrame(list(changes.items()), "key string, value int"),
        )
        expected_states.append({**expected_states[-1], **changes})
    assert (tmp_path / "snapshot_2").is_dir()
    for batch_id in range(1, 5):
        assert sorted(collect_tuples(table.read(before=batch_id)), key=str) == sorted(
            expected_states[batch_id].items(), key=str
        )
    keys_df = spark.createDataFrame([("b",), ("b",), (None,)], "key string")
    assert set(collect_tuples(table.read(keys=keys_df))) == {("b", 4), (None, None)}


def test_read_supports_partial_key_lookup(spark, tmp_path, either_size):
    table = BatchedTable(spark, str(tmp_path), key=["key", "part"])
    for batch_id, changes in enumerate(
        [[("a", 1, 1), ("a", 2, 1), ("b", 1, 1), (None, None, 1)], [("a", 2, 2)]]
    ):
        table.write(
            batch_id, spark.createDataFrame(changes, "key string, part int, value int")
        )
    keys_df = spark.createDataFrame([("a",), (None,)], "key string")
    assert sorted(collect_tuples(table.read(keys=keys_df)), key=str) == [
        ("a", 1, 1),
        ("a", 2, 2),
        (None, None, 1),
    ]


def test_writes_are_idempotent_and_incomplete_batches_are_ignored(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path))
    table.write(0, spark.range(1))
    table.write(0, spark.range(5))
    (tmp_path / "batch_1").mkdir()
    (tmp_path / "batch_1" / "part-0.parquet").write_text(
        "made-up remains of a write that stopped"
    )
    assert (table.batches(), collect_tuples(table.read())) == ([0], [(0,)])

    table.write(1, spark.range(1, 2))
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]


def test_single_day_lookup_prunes_partitions_and_pushes_down_day_filter(
    spark, tmp_path
):
    def open_table() -> BatchedTable:
        return BatchedTable(spark, str(tmp_path), key=["at"], time="at")

    def materialize_timestamps(*timestamps):
        return scratch.materialize(
            spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
        )

    open_table().write(0, materialize_timestamps())
    assert collect_tuples(open_table().read()) == []
    timestamps = [
        utc(2025, 3, 14, 23),
        utc(2025, 3, 15),
        utc(2025, 6, 1),
        utc(1500, 1, 1),
        utc(9999, 1, 1),
        None,
    ]
    open_table().write(1, materialize_timestamps(*timestamps))
    assert open_table().read(keys=materialize_timestamps(*timestamps)).count() == len(
        timestamps
    )

    for other_partition_file in set(tmp_path.glob("batch_1/*/*.parquet")) - set(
        tmp_path.glob("batch_1/period=630/*")
    ):
        other_partition_file.write_text("made-up damage, which would fail any read")
    result = open_table().read(keys=materialize_timestamps(timestamps[0]))
    assert collect_tuples(result) == [(timestamps[0],)]
    assert "EqualTo(_day,20161)" in physical_plan(result)
