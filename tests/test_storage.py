from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from clickrank.storage.files import FileSystemClient
from clickrank.storage.settings import require_unchanged
from clickrank.storage.versions import VersionedFolder
from clickrank.storage.workspace import materialize, get_shared_folder, temporary_folder
from tests.support import collect_sorted

SCHEMA = "id BIGINT"


def test_version_is_not_visible_until_committed(spark, output):
    store = VersionedFolder(spark, output)
    with store.commit() as staged:
        spark.range(2).write.parquet(staged.path)
        assert store.versions() == [] and collect_sorted(store.appended(SCHEMA)) == []
    assert (
        collect_sorted(store.appended(SCHEMA))
        == collect_sorted(spark.read.parquet(output))
        == [(0, 0), (1, 0)]
    )


def test_failed_commit_rolls_back_and_preserves_unrelated_files(spark, output):
    Path(output).mkdir()
    (Path(output) / "notes.txt").write_text("someone else's file")
    with pytest.raises(ZeroDivisionError), VersionedFolder(
        spark, output
    ).commit() as staged:
        spark.range(2).write.parquet(staged.path)
        raise ZeroDivisionError
    assert [path.name for path in Path(output).iterdir()] == ["notes.txt"]


def test_first_commit_wins_on_concurrent_write_conflict(spark, output):
    store = VersionedFolder(spark, output)
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        spark.range(1).write.parquet(slow_commit.path)
        with store.commit() as fast_commit:
            spark.range(5, 6).write.parquet(fast_commit.path)
    assert collect_sorted(store.latest(SCHEMA)) == [(5,)]


def test_reads_latest_version_of_each_partition(spark, output):
    store = VersionedFolder(spark, output)
    for ids_df in (spark.range(0, 30, 10), spark.range(11, 13)):
        with store.commit() as staged:
            store.replace_parts(staged, "ids", ids_df, floor(col("id") / 10))
    assert collect_sorted(store.current(SCHEMA, "ids")) == [(0,), (11,), (12,), (20,)]
    assert collect_sorted(store.current(SCHEMA, "ids", parts={1, 2, 9})) == [
        (11,),
        (12,),
        (20,),
    ]
    assert collect_sorted(store.current(SCHEMA, "ids", parts=set())) == []


def test_small_appends_keep_filesystem_calls_constant_and_do_not_rewrite_large_file(
    spark, output, monkeypatch
):
    store = VersionedFolder(spark, output)
    locate = FileSystemClient._locate
    fs_calls = []
    monkeypatch.setattr(
        FileSystemClient,
        "_locate",
        lambda fs, path: fs_calls[-1].append(path) or locate(fs, path),
    )
    for start, stop in [(50, 5000), *((i, i + 1) for i in range(50))]:
        fs_calls.append([])
        with store.commit() as staged:
            store.add_to_parts(
                staged,
                "ids",
                spark.range(start, stop, 1, 1),
                lit(7),
                lambda df: df.coalesce(1),
            )
    assert len(fs_calls[-1]) == len(fs_calls[5])

    current_df = store.current(SCHEMA, "ids")
    assert collect_sorted(current_df) == [(i,) for i in range(5000)]
    assert len(current_df.inputFiles()) <= 6 and any(
        "version=0/" in path for path in current_df.inputFiles()
    )


def test_rejects_changed_settings(spark, output):
    require_unchanged(spark, output, size=60)
    require_unchanged(spark, output, size=60)
    with pytest.raises(ValueError, match="new output folder"):
        require_unchanged(spark, output, size=30)


def test_intermediate_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    with temporary_folder(session, "scratch") as folder:
        assert Path(folder).parent == tmp_path
    assert not Path(folder).exists()
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_shared_folder_is_optional_only_in_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
