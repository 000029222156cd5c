from pathlib import Path
from types import SimpleNamespace

import pytest

from earshot.plans.updates import merge_listen_updates
from earshot.plans.updates_sql import MERGE_LISTEN_UPDATES
from earshot.sources import files, outputs, workspace
from earshot.sources.outputs import get_current_release, publish
from earshot.sources.tables import create_literal_df
from tests.checks import assert_tables_equal, to_sorted_rows, run_sql
from tests.datasets import append_to_table, make_messy_tables


def pairs(spark, rows):
    return create_literal_df(spark, rows, "key string, value int")


def test_publish_is_atomic(spark, output):
    assert get_current_release(spark, output) is None
    with publish(spark, output) as release:
        release.write("table", pairs(spark, [("old", 1)]))
        release.notes["rmse"] = 0.5
    with pytest.raises(ConnectionError), publish(spark, output) as release:
        release.write("table", pairs(spark, [("half-written", 2)]))
        raise ConnectionError("stopped")
    assert to_sorted_rows(get_current_release(spark, output).read("table")) == [
        ("old", 1)
    ]
    assert get_current_release(spark, output).notes == {"rmse": 0.5}

    with publish(spark, output) as release:
        release.write("table", pairs(spark, [("new", 3)]))
    assert to_sorted_rows(get_current_release(spark, output).read("table")) == [
        ("new", 3)
    ]


def test_partitioned_tables_preserve_schema_even_when_empty(spark, output):
    with publish(spark, output) as release:
        release.write("empty", pairs(spark, []), partition_by=["key"])
        release.write(
            "digits", pairs(spark, [("007", 1), (None, 2)]), partition_by=["key"]
        )
    current_release = get_current_release(spark, output)
    assert_tables_equal(
        current_release.read("empty").select("key", "value"), pairs(spark, [])
    )
    assert to_sorted_rows(current_release.read("digits").select("key", "value")) == [
        ("007", 1),
        (None, 2),
    ]


def test_upserts_write_only_changes_until_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_CHANGE_SETS", 2)
    expected, part_counts = {}, []
    for step in range(5):
        changes = {
            "always": step,
            f"only in {step}": step,
            f"every other {step % 2}": step,
        }
        expected |= changes
        with publish(spark, output) as release:
            release.upsert("table", pairs(spark, changes.items()), ["key"])
        assert to_sorted_rows(
            get_current_release(spark, output).read("table")
        ) == sorted(expected.items())
        part_counts.append(len(release.tables["table"]["parts"]))
    assert part_counts == [1, 2, 3, 1, 2]


def test_append_compacts_parts_without_dropping_or_duplicating_rows(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 2)
    part_counts = []
    for step in range(6):
        with publish(spark, output) as release:
            appended_df = release.append("table", pairs(spark, [("row", step)]))
        part_counts.append(len(release.tables["table"]["parts"]))
    assert part_counts == [1, 1, 2, 1, 2, 2]
    assert to_sorted_rows(appended_df) == [("row", 5)]
    assert to_sorted_rows(get_current_release(spark, output).read("table")) == [
        ("row", n) for n in range(6)
    ]


def test_merge_is_atomic_and_ignores_stale_updates(
    spark, messy_dir, tmp_path, output, monkeypatch
):
    original_write_text = files.write_text

    def fail_on_second_release(spark, file, text):
        if "v000002" in file:
            raise ConnectionError("stopped")
        original_write_text(spark, file, text)

    monkeypatch.setattr(files, "write_text", fail_on_second_release)
    with pytest.raises(ConnectionError):
        merge_listen_updates(spark, messy_dir, output=output)
    listens_df = get_current_release(spark, output).read("listens")
    assert to_sorted_rows(listens_df.groupBy("outcome").count()) == [
        ("kept", len(make_messy_tables()["listens"]))
    ]

    expected = run_sql(messy_dir, MERGE_LISTEN_UPDATES)
    assert_tables_equal(merge_listen_updates(spark, messy_dir, output=output), expected)
    append_to_table(
        tmp_path, "listen_updates", make_messy_tables()["listen_updates"][::2]
    )
    assert_tables_equal(
        merge_listen_updates(spark, str(tmp_path), output=output), expected
    )


def make_fake_session(master: str, conf: dict) -> tuple[SimpleNamespace, list[str]]:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [workspace.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert Path(workspace.shared_folder(make_fake_session("local[2]", {})[0])).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session("yarn", {})[0])
