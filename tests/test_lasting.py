"""Tests for persistent tables, including replayed and interrupted writes."""

import re
from unittest import mock

import pytest

from footfall.sources import files
from footfall.sources.lasting import AppendTable, BatchTable, KeyedTable
from tests.support import StoppedError, rows, stop_after_commit, table, written_plans

SCHEMA = "k string, v bigint"


def test_append_is_idempotent_per_label(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "log"), SCHEMA, partition_by="k")
    assert rows(append_table.read()) == []
    for label, data in [
        ("a", [("007", 1), (None, 2)]),
        ("b", []),
        ("a", [("x", 9)]),
        ("c", [("007", 1)]),
    ]:
        append_table.append(table(spark, SCHEMA, data), label)
    assert rows(append_table.read()) == [(None, 2), ("007", 1), ("007", 1)]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    append_table.append(table(spark, SCHEMA, [("x", 1)]), "a")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rows(append_table.read()) == []
    append_table.append(table(spark, SCHEMA, [("x", 2)]), "a")
    assert rows(append_table.read()) == [("x", 2)]


def test_append_rejects_path_unsafe_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            table(spark, SCHEMA, []), "../a"
        )


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_results_match_with_and_without_compaction(
    spark, tmp_path, compact_after
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after)
    keyed_table.upsert(table(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]), "first")
    snapshot_df = keyed_table.read()
    keyed_table.add(table(spark, SCHEMA, [("a", 10), ("d", 5)]), "second")
    keyed_table.sync(
        table(spark, SCHEMA, [("c", 1), ("e", None)]),
        "third",
        within=table(spark, "k string", "bce"),
    )
    keyed_table.add(table(spark, SCHEMA, [("a", 10), ("d", 5)]), "second")
    keyed_table.add(table(spark, SCHEMA, [("b", 7)]), "fourth")
    assert rows(keyed_table.read()) == [
        ("a", 11),
        ("b", 7),
        ("c", 1),
        ("d", 5),
        ("e", None),
    ]
    assert rows(keyed_table.changes("third")) == [("b", 1, True), ("e", None, False)]
    assert rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_compaction_merges_small_commits_without_rewriting_large_base(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=2)
    keyed_table.upsert(
        spark.range(5000).selectExpr("cast(id AS string) AS k", "id AS v"), "base"
    )
    keyed_table.sync(
        table(spark, SCHEMA, []), "removal", within=table(spark, "k string", "0")
    )
    for i in (1, 2):
        keyed_table.upsert(table(spark, SCHEMA, [("1", -i)]), f"small_{i}")
    assert [
        commit.first
        for commit in keyed_table.commits()
        if commit.label.startswith("compacted")
    ] == [1, 1]
    assert rows(keyed_table.read().filter("v < 3")) == [("1", -2), ("2", 2)]
    keyed_table.upsert(
        spark.range(1, 9000).selectExpr("cast(id AS string) AS k", "id AS v"), "large"
    )
    assert keyed_table.commits()[-1].first == 0 and keyed_table.read().count() == 8999


def test_open_table_discovers_new_commits_without_full_listing(spark, tmp_path):
    writer, reader = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    writer.append(table(spark, SCHEMA, [("x", 1)]), "a")
    assert writer.labels() == reader.labels() == ["a"]
    with mock.patch.object(files, "finished_subfolders", side_effect=AssertionError):
        writer.append(table(spark, SCHEMA, [("x", 9)]), "b")
        next(tmp_path.glob("*-b-*/_SUCCESS")).unlink()
        for label in "bc":
            writer.append(table(spark, SCHEMA, [("x", 2)]), label)
        assert rows(reader.read()) == [("x", 1), ("x", 2), ("x", 2)]


def test_batch_reload_replaces_rows_atomically(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, "k string")
    batch_table.replace(
        table(spark, "k string", "abc"),
        table(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("c", 4)]),
    )
    reload_args = table(spark, "k string", "ab"), table(spark, SCHEMA, [("a", 5)])
    with stop_after_commit(1), pytest.raises(StoppedError):
        batch_table.replace(*reload_args)
    assert rows(batch_table.read()) == [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    batch_table.replace(*reload_args)
    assert rows(batch_table.read()) == [("a", 5), ("c", 4)]
    batch_table.replace(
        table(spark, "k string", "ac"), table(spark, SCHEMA, [("c", 6)])
    )
    assert rows(batch_table.read()) == [("c", 6)]
    scanned_commits = re.findall(
        r"/rows/commit=(\d+)", " ".join(batch_table.read().inputFiles())
    )
    assert set(map(int, scanned_commits)) == {2, 3}


def test_sync_shuffles_each_key_once_and_writes_only_changes(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), "name string", ["name"])
    keyed_table.sync(table(spark, "name string", [("a",), ("b",)]), "first")
    with written_plans() as plans:
        keyed_table.sync(table(spark, "name string", [("b",), ("c",)]), "second")
    assert rows(keyed_table.changes("second")) == [("a", True), ("c", False)]
    assert ["struct(name" in plan for plan in plans.values()] == [False]
