"""Tests for stored tables, CSV exports and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.building import frame
from tests.comparing import assert_same_rows, physical_plan
from wickline.storage import table as table_module
from wickline.storage.csv_files import export_csv_file, read_csv
from wickline.storage.files import Files, OwnFolder
from wickline.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from wickline.storage.table import TableSpec, list_superseded_folders
from wickline.storage.task_files import OwnedFiles, write_files

SCHEMA = "key string, version bigint, value string"
KEYED_SPEC = TableSpec(SCHEMA, keys=("key",), order=("version",), sort_by=("key",))


def test_upsert_keeps_highest_version_regardless_of_commit_order(spark, tmp_path):
    table = KEYED_SPEC.at(spark, str(tmp_path))
    assert table.read().collect() == []
    table.commit(
        frame(
            spark, SCHEMA, [("a", None, "loaded"), ("b", 5, "new"), (None, 1, "old")]
        ),
        0,
    )
    table.commit(
        frame(
            spark, SCHEMA, [("a", 1, None), ("b", 4, "late"), (None, 1, "same version")]
        )
    )
    expected = [("a", 1, None), ("b", 5, "new"), (None, 1, "same version")]
    assert_same_rows(KEYED_SPEC.at(spark, str(tmp_path)).read(), expected)


def test_commit_is_idempotent_per_commit_number(spark, tmp_path):
    append_spec = TableSpec(SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1, "x")])
    assert [
        append_spec.at(spark, str(tmp_path)).commit(df, number) for number in (1, 1, 2)
    ] == [True, False, True]
    assert append_spec.at(spark, str(tmp_path)).read().count() == 2


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    df = spark.range(0, 8, numPartitions=8).selectExpr(
        "string(id) AS key", "id AS version"
    )
    failing_df = df.withColumn(
        "value", expr("if(version = 7, raise_error('disk full'), '')")
    )
    with pytest.raises(Exception, match="disk full"):
        KEYED_SPEC.at(spark, str(tmp_path)).commit(failing_df, 1)
    assert KEYED_SPEC.at(spark, str(tmp_path)).read().count() == 0
    KEYED_SPEC.at(spark, str(tmp_path)).commit(df.withColumn("value", lit("")), 1)
    assert KEYED_SPEC.at(spark, str(tmp_path)).read().count() == 8


@pytest.mark.parametrize(("compact_from", "layers"), [(1000, 3), (0.25, 2)])
def test_merging_small_commits_preserves_table_contents(
    spark, tmp_path, monkeypatch, compact_from, layers
):
    monkeypatch.setattr(table_module, "FOLD_FAN_IN", 3)
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    monkeypatch.setattr(table_module, "COMPACT_FROM_SHARE", compact_from)
    table = KEYED_SPEC.at(spark, str(tmp_path))
    table.commit(frame(spark, SCHEMA, [("gone", 0, ""), ("kept", 0, "")]), 0)
    table.commit(frame(spark, SCHEMA, [("gone", 1, "")]), removed=True)
    for version in range(2, 11):
        table.commit(frame(spark, SCHEMA, [(f"k{version % 2}", version, "")]))
    assert_same_rows(
        KEYED_SPEC.at(spark, str(tmp_path)).read(),
        [("kept", 0, ""), ("k0", 10, ""), ("k1", 9, "")],
    )
    assert len(list((tmp_path / "data").iterdir())) == layers


def test_small_upsert_avoids_base_table_shuffle_and_large_upsert_triggers_compaction(
    spark, tmp_path
):
    def make_df(row_count, version):
        return spark.range(row_count).selectExpr(
            "md5(string(id)) AS key", f"{version} AS version", "'' AS value"
        )

    table = KEYED_SPEC.at(spark, str(tmp_path))
    table.commit(make_df(50_000, 1), 0)
    table.commit(make_df(5, 2))
    assert not table.compact_if_due()
    base_plan = physical_plan(table.read()).partition("BroadcastExchange")[0]
    assert (
        "BroadcastHashJoin LeftAnti" in base_plan
        and "Scan parquet" in base_plan
        and "Exchange" not in base_plan
    )

    reopened = KEYED_SPEC.at(spark, str(tmp_path))
    reopened.commit(make_df(30_000, 3))
    assert reopened.compact_if_due() and "Exchange" not in physical_plan(
        reopened.read()
    )
    assert_same_rows(
        reopened.read().groupBy("version").count(), [(1, 20_000), (3, 30_000)]
    )
    superseded = list_superseded_folders(spark, str(tmp_path))
    assert len(superseded) == 6
    assert not any(
        folder in file for folder in superseded for file in reopened.read().inputFiles()
    )


def test_reader_snapshot_is_isolated_from_compaction(spark, tmp_path):
    table = KEYED_SPEC.at(spark, str(tmp_path))
    table.commit(frame(spark, SCHEMA, [("a", 1, "first")]))
    snapshot_df = table.read()
    table.commit(frame(spark, SCHEMA, [("a", 2, "second")]))
    table.compact()
    assert [df.first().value for df in (snapshot_df, table.read())] == [
        "first",
        "second",
    ]


def test_csv_export_is_sorted_and_round_trips(spark, tmp_path):
    texts = [None, "", " padded ", 'a,"b"', "two\nlines", "null", "\\", "商"]
    rows = [(text, number) for number, text in enumerate(texts)]
    path = str(tmp_path / "new" / "export.csv")
    for _ in range(2):
        export_csv_file(
            frame(spark, "text string, number int", rows[::-1]), path, ["number"]
        )
    assert read_csv(spark, path, "text string, number int").collect() == rows


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        materialized_df = materialize(spark.range(5), "numbers")
        assert materialized_df.count() == 5
    (folder,) = {
        Path(file.removeprefix("file://")).parent
        for file in materialized_df.inputFiles()
    }
    assert str(folder.parent) in get_scratch_root(spark) and not folder.exists()


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default: {"spark.checkpoint.dir": str(tmp_path)}[key],
    )
    assert Path(create_scratch_folder(spark, "work").path).parent == tmp_path


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)


def test_owned_folder_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(Files(spark), str(tmp_path))
    with pytest.raises(ValueError):
        OwnFolder(Files(spark), str(tmp_path / "own")).child("..")
    assert (tmp_path / "own").is_dir()


def test_tasks_delete_only_files_written_by_current_run(spark, tmp_path):
    files_df = frame(spark, "entry string, content binary", [("a", b"1"), ("b", b"2")])
    write_files(files_df, str(tmp_path))
    (tmp_path / "foreign").write_text("3")
    for _ in range(2):
        OwnedFiles(str(tmp_path), files_df).remove(
            frame(spark, "entry string", [("a",), ("foreign",)])
        )
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "b": "2",
        "foreign": "3",
    }
