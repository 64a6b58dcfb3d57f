from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from bricktape.schemas import TableSpec
from bricktape.storage import scratch
from bricktape.storage.keyed import KeyedTable
from bricktape.storage.snapshots import Snapshot
from tests.compare import assert_same_rows

NOTES = TableSpec("notes", {"key": "string", "n": "int"}, key=("key",))


def test_staged_tables_are_invisible_until_published_atomically(spark, tmp_path):
    base = Snapshot.current(spark, str(tmp_path))
    staged = {
        "a": base.draft("a", spark.range(1)),
        "b": base.draft("b", spark.range(2), "json"),
    }
    with pytest.raises(FileNotFoundError, match="no table a"):
        Snapshot.current(spark, str(tmp_path)).read("a")

    base.publish(staged)
    current = Snapshot.current(spark, str(tmp_path))
    assert (current.read("a").count(), current.read("b").count()) == (1, 2)


def test_snapshot_reads_are_isolated_from_appends_and_overwrites(spark, tmp_path):
    base = Snapshot.current(spark, str(tmp_path))
    v1 = base.append("a", base.draft("a", spark.range(1)))
    v2 = v1.append("a", v1.draft("a", spark.range(2)))
    v3 = v2.publish({"a": v2.draft("a", spark.range(7))})
    assert [snapshot.read("a").count() for snapshot in (v1, v2, v3)] == [1, 3, 7]
    assert v3.unused_folders() == [
        f"{tmp_path}/{name}" for name in v2.tables["a"].folders
    ]


def test_conflicting_publish_fails_and_leaves_table_unchanged(spark, tmp_path):
    base = Snapshot.current(spark, str(tmp_path))
    base.publish({"a": base.draft("a", spark.range(1))})
    with pytest.raises(FileExistsError):
        base.publish({"a": base.draft("a", spark.range(2))})
    assert Snapshot.current(spark, str(tmp_path)).read("a").count() == 1


@pytest.mark.parametrize(
    ("lowest_wins", "expected"),
    [(None, [("a", 4), (None, 9)]), ("n", [("a", 1), (None, 2)])],
)
def test_upserts_keep_one_row_per_key_across_compactions(
    spark, tmp_path, lowest_wins, expected
):
    table = KeyedTable(spark, str(tmp_path), NOTES, lowest_wins, max_folders=2)
    assert table.read().isEmpty()
    for batch in ([("a", 5), (None, 2)], [("a", 1)], [(None, 9)], [("a", 4)]):
        table.upsert(spark.createDataFrame(batch, NOTES.ddl))
    assert_same_rows(table.read(), expected)
    assert (
        len(Snapshot.current(spark, f"{tmp_path}/notes").tables["notes"].folders) == 2
    )


def test_compacting_small_batches_does_not_rewrite_earlier_large_batch(spark, tmp_path):
    def get_folders():
        return Snapshot.current(spark, f"{tmp_path}/notes").tables["notes"].folders

    table = KeyedTable(spark, str(tmp_path), NOTES, max_folders=2)
    table.upsert(spark.range(5000).selectExpr("id AS key", "0 AS n"))
    (large_batch_folder,) = get_folders()
    for n in (1, 2):
        table.upsert(NOTES.of_rows(spark, [{"key": "7", "n": n}]))

    assert (len(get_folders()), get_folders()[0]) == (2, large_batch_folder)
    assert table.read().count() == 5000
    assert_same_rows(table.read().filter("n > 0"), [("7", 2)])


def make_mock_session(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf, _jvm=Mock(), _jsc=Mock())


def test_temp_dirs_are_created_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.create_temp_dir(session, "trial").startswith("hdfs:///shared/trial-")


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(scratch.get_scratch_dir(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(make_mock_session("yarn", {}))


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch.Workspace(spark) as workspace:
        intermediate, stats = workspace.store_measured(spark.range(5))
        result = workspace.result(intermediate.filter("id > 2"))
        intermediate_files = [
            Path(urlparse(uri).path) for uri in intermediate.inputFiles()
        ]
        assert stats.rows == 5 and all(path.exists() for path in intermediate_files)
    assert not any(path.exists() for path in intermediate_files)
    assert_same_rows(result, [(3,), (4,)])
