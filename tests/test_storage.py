from pathlib import Path
from types import SimpleNamespace

import pytest

from logweir.session import scoped_settings
from logweir.sources.versions import VersionedFolder, load_table, save_table
from logweir.storage import create_workspace
from tests.builders import rows, write_lines


def test_workspaces_are_unique_folders_under_checkpoint_dir(spark):
    first = create_workspace(spark, "job")
    second = create_workspace(spark, "job")
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_create_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_workspace(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


def test_remember_keeps_first_written_value(work):
    assert work.remember("choice", "é") == work.remember("choice", "other") == "é"
    assert work.names() == ["choice"]


def test_move_fails_if_target_exists(work):
    with pytest.raises(FileExistsError):
        (work / "a").create().move_to((work / "b").create())


def test_move_rolls_back_if_target_is_created_concurrently(work):
    source = write_lines(work / "a", "mine", [])
    target = write_lines(work / "b", "theirs", [])
    target.exists = lambda: False
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert (source.names(), (work / "b").names()) == (["mine"], ["theirs"])


def test_new_version_does_not_affect_existing_readers(spark, work):
    old_version_df = save_table(spark.range(1), work)
    save_table(spark.range(2), work)
    assert rows(old_version_df) == [(0,)]
    assert rows(load_table(work, "id bigint")) == [(0,), (1,)]


def test_failed_write_cleans_up_staged_files(spark, work):
    with pytest.raises(RuntimeError), VersionedFolder(work).new() as staging_dir:
        spark.range(1).write.parquet(staging_dir.path)
        raise RuntimeError
    assert VersionedFolder(work).current() is work
    assert list(Path(work.path).iterdir()) == []


def test_scoped_settings_restore_set_and_unset_keys(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in keys]
    with scoped_settings(spark, dict.fromkeys(keys, "77")):
        assert [spark.conf.get(key) for key in keys] == ["77", "77"]
    assert [spark.conf.get(key, None) for key in keys] == original_values


def test_concurrent_scoped_settings_restore_original_value(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_scope = scoped_settings(spark, {key: "1"})
    second_scope = scoped_settings(spark, {key: "2"})
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None
