"""Tests for worklist files, stored tables and the scratch folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from proofsheet import filesystem, workspace
from proofsheet.operators.reshape import create_literal_table
from proofsheet.sinks.stored_table import REMOVED, StoredTable
from proofsheet.sinks.worklists import write_worklist
from tests.support.tables import read_worklist_text


def test_worklists_are_sorted_numerically_and_quoted_for_spreadsheets(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_literal_table(
        spark,
        part_nr=[10, 9, 2, -1, 100],
        comment=[' say "a", b ', "", None, "two\nlines", "back\\"],
    )
    write_worklist(df, str(tmp_path / "list"), ["part_nr"])
    expected = (
        'part,comment\n-1,"two\nlines"\n2,\n9,\n10," say ""a"", b "\n100,back\\\n'
    )
    assert read_worklist_text(tmp_path / "list") == expected

    write_worklist(df.filter("part_nr = 0"), str(tmp_path / "list"), ["part_nr"])
    assert read_worklist_text(tmp_path / "list") == "part,comment\n"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))

    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert table.read().count() == 3

    table.replace(spark.range(5))
    table.append(spark.range(2))
    assert table.read().count() == 7


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        create_literal_table(spark, name=["a"], n=[1]).filter("n = 0"),
        partition_by=["name"],
    )
    assert (table.read().columns, table.read().count()) == (["name", "n"], 0)


@pytest.mark.parametrize("rewrite_share", [0.1, 100], ids=["rewritten", "folded"])
def test_compaction_preserves_upserts(spark, tmp_path, rewrite_share):
    writer = StoredTable(
        spark, str(tmp_path), ["key"], max_changes=2, rewrite_share=rewrite_share
    )
    reader = StoredTable(spark, str(tmp_path))
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "c": 2},
        {"b": 0, None: 3},
        {"b": 4, "unknown": 0},
        {"a": 0},
        {"c": 6},
    ]
    expected_states = [{}]
    for version, batch in enumerate(batches):
        changes_df = create_literal_table(
            spark, key=list(batch), value=list(batch.values())
        )
        writer.upsert(changes_df.withColumn(REMOVED, col("value") == 0), version)
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | batch).items()
                if value
            }
        )
        assert dict(reader.read().collect()) == expected_states[-1]

    assert dict(reader.read(before=2).collect()) == expected_states[2]
    assert len({Path(path).parent for path in reader.read().inputFiles()}) == 2


@pytest.mark.parametrize("rewrite_share", [0.1, 100], ids=["rewritten", "folded"])
def test_appended_folders_are_compacted(spark, tmp_path, rewrite_share):
    table = StoredTable(
        spark, str(tmp_path), max_changes=2, rewrite_share=rewrite_share
    )
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert sorted(table.read().collect()) == [(i,) for i in range(5)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 2


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], bucket_by=["id"])
    table.replace(spark.range(800).withColumn("value", lit("old")))
    table.upsert(spark.range(0, 800, 2).withColumn("value", lit("new")), 1)

    bucket_df = table.read_buckets_of(spark.range(6, 7))
    assert len({Path(path).parent.name for path in bucket_df.inputFiles()}) == 1
    assert dict(bucket_df.collect())[6] == "new"
    assert (
        dict(table.read_buckets_of(spark.range(6, 7), before=1).collect())[6] == "old"
    )
    assert (table.read_buckets_of(spark.range(0)).count(), table.read().count()) == (
        0,
        800,
    )


def test_finds_latest_version_without_listing_history(spark, monkeypatch, tmp_path):
    (tmp_path / "_notes").mkdir()
    for version in range(5000):
        (tmp_path / f"_notes/{version:012d}.json").write_text(
            f'{{"version": {version}}}'
        )
    checked_paths = []
    original_exists = filesystem.exists
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: checked_paths.append(path) or original_exists(spark, path),
    )
    monkeypatch.delattr(filesystem, "find_paths")
    assert StoredTable(spark, str(tmp_path)).last_version() == 4999
    assert len(checked_paths) < 30


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert workspace.new_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert workspace.new_scratch_folder(spark) != workspace.new_scratch_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
