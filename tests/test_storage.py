"""Test that layers commit atomically and scratch data is written to the checkpoint folder."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from starloom.concurrency import run_concurrently
from starloom.errors import ConcurrentWriteError, TableNotFoundError
from starloom.sources.filesystem import FileSystem
from starloom.sources.layer import Layer
from starloom.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from starloom.sources.views import view_sql
from tests.comparing import to_multiset, create_df


def test_tables_become_visible_atomically_on_commit(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.change() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", spark.range(3))
        assert layer.current().tables == {}
    snapshot = Layer(spark, str(tmp_path)).current()
    assert [snapshot.read(table).count() for table in "ab"] == [2, 3]


def test_failed_write_leaves_all_tables_unchanged(spark):
    layer = Layer(spark)
    layer.replace("a", spark.range(2))
    with pytest.raises(Exception, match="disk on fire"), layer.change() as txn:
        txn.replace("a", spark.range(9))
        txn.replace("b", spark.range(1).select(raise_error("disk on fire").cast("int")))
    assert list(layer.current().tables) == ["a"]
    assert layer.read("a").count() == 2
    assert layer.replace("a", spark.range(4)).count() == 4


def test_readers_have_snapshot_isolation(spark):
    layer = Layer(spark)
    original_df = layer.replace("a", spark.range(2))
    layer.replace("a", spark.range(5))
    assert original_df.count() == 2


def test_second_concurrent_commit_is_rejected(spark):
    layer = Layer(spark)
    with pytest.raises(ConcurrentWriteError), layer.change() as txn:
        txn.create("slow", {"id": "int"})
        layer.replace("quick", spark.range(1))
    assert list(layer.current().tables) == ["quick"]


def test_replace_partitions_does_not_rewrite_other_partitions(spark):
    layer = Layer(spark)
    layer.replace("a", spark.range(9), "id % 3")
    original_files = layer.current().read("a", ["0"]).inputFiles()
    with layer.change() as txn:
        retained_df = txn.read("a", ["1"]).filter("id > 1")
        txn.replace_partitions("a", ["1", "2"], spark.range(10, 11), retained_df)
    assert to_multiset(layer.read("a")) == to_multiset(zip([0, 3, 6, 4, 7, 10]))
    assert layer.current().read("a", ["0"]).inputFiles() == original_files
    assert layer.current().read("a", ["2"]).isEmpty()
    assert [Path(folder).name for folder in layer.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(TableNotFoundError, match="no table nowhere"):
        Layer(spark).read("nowhere")


def test_threads_can_append_to_one_table(spark):
    layer = Layer(spark)
    with layer.change() as txn:
        run_concurrently(
            spark, [partial(txn.append, "a", spark.range(n, n + 1)) for n in range(8)]
        )
    assert to_multiset(layer.read("a")) == to_multiset(zip(range(8)))


@pytest.mark.parametrize(
    ("layout", "folders", "unmoved"), [(None, 1, 0), ("id % 2", 2, 1)]
)
def test_compaction_rewrites_only_fragmented_partitions(
    spark, layout, folders, unmoved
):
    layer = Layer(spark)
    layer.replace("a", spark.range(2), layout)
    with layer.change() as before:
        before.append("a", spark.range(1))
    layer.compact("a")
    after = layer.current()
    assert to_multiset(after.read("a")) == to_multiset(zip([0, 0, 1]))
    assert len(after.describe("a").folders) == folders
    assert (
        len(set(after.describe("a").folders) & set(before.describe("a").folders))
        == unmoved
    )
    layer.compact("a")
    assert layer.current() == after


def test_upserts_are_consistent_across_reads_views_and_compaction(spark, either_size):
    layer = Layer(spark)
    schema = "id bigint, note string"
    layer.replace("a", create_df(spark, zip([1, 1, 2, 3, None]), "id bigint"))
    with layer.change() as txn:
        txn.add_key("a", "id", {"note": "string"})
        txn.upsert("a", create_df(spark, [(1, "first"), (4, "first")], schema))
        txn.upsert("a", create_df(spark, [(4, "second")], schema), spark.range(3, 5))
        txn.append("a", create_df(spark, [(1, "appended")], schema))
    expected = to_multiset(
        [(1, "first"), (1, "appended"), (2, None), (4, "second"), (None, None)]
    )
    assert (
        to_multiset(layer.read("a"))
        == to_multiset(spark.sql(view_sql(layer.current(), "a")))
        == expected
    )
    assert layer.unused_folders() == []
    layer.compact("a")
    assert (
        to_multiset(layer.read("a")) == expected
        and layer.current().describe("a").retractions == []
    )


def test_multi_layer_commit_is_atomic(spark, tmp_path, monkeypatch):
    layers = [Layer(spark, str(tmp_path / name)) for name in "ab"]
    create_file = FileSystem.create_file

    def write_layers(row_count):
        with Layer.change_together(layers) as txns:
            for txn in txns:
                txn.replace("rows", spark.range(row_count))

    def fail_on_second_layer(fs, folder, *args):
        if folder.endswith("b/_releases"):
            raise ConnectionError
        create_file(fs, folder, *args)

    write_layers(1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "create_file", fail_on_second_layer)
        write_layers(2)
    assert [layer.read("rows").count() for layer in layers] == [1, 1]
    write_layers(3)
    assert [layer.read("rows").count() for layer in layers] == [3, 3]


def test_reclaim_deletes_only_unused_folders_written_by_current_process(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    previous_run_dir = tmp_path / "a" / "000000-from-an-earlier-run"
    previous_run_dir.mkdir(parents=True)
    layer.replace("a", spark.range(9))
    layer.replace("a", spark.range(4), "id % 2")
    with layer.change() as txn:
        txn.replace_partitions("a", ["1"], spark.range(5, 6))
    assert len(layer.unused_folders()) == 3
    assert layer.reclaim() == layer.unused_folders() == [f"file:{previous_run_dir}"]
    assert to_multiset(layer.read("a")) == to_multiset(zip([0, 2, 5]))


def test_short_lived_scratch_tables_are_deleted_on_context_exit(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        short_lived_dfs = run_concurrently(
            spark, [partial(materialize, long_lived_df)] * 2
        )
        files = [file for df in short_lived_dfs for file in df.inputFiles()]
    assert files and not any(FileSystem(spark, file).exists(file) for file in files)
    assert long_lived_df.count() == 3


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_tasks_all_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
