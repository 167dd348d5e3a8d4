"""Tests for versioned directories, batch and keyed tables, and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens import Extracts
from repairlens.plans import merge
from repairlens.plans.merge import merge_deliveries
from repairlens.plans.sql import MERGED_STEPS_SQL
from repairlens.sources.landed import parse_feed
from repairlens.storage import files, scratch, versions
from repairlens.storage.tables import BatchTable, KeyedTable
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    frame,
    collect_tuples,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("k int, v string, n int, gone boolean")
    return KeyedTable(
        spark, str(tmp_path), schema, ["k"], ["n"], deleted="gone", fold_after=3
    )


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table_dir = str(tmp_path)
    assert versions.current(spark, table_dir) is None
    with versions.publish(spark, table_dir) as first:
        pass
    with pytest.raises(SystemExit), versions.publish(spark, table_dir) as second:
        Path(second).mkdir()
        raise SystemExit
    assert versions.current(spark, table_dir).endswith(first)
    assert versions.list_superseded_versions(spark, table_dir) == []
    with versions.publish(spark, table_dir) as third:
        pass
    assert first < second < third
    assert versions.current(spark, table_dir).endswith(third)
    assert versions.list_superseded_versions(spark, table_dir) == [
        f"file:{first}",
        f"file:{second}",
    ]


def test_failed_publish_removes_only_its_own_files(spark, tmp_path):
    with versions.publish(spark, str(tmp_path)) as first:
        pass
    with pytest.raises(RuntimeError), versions.publish(spark, str(tmp_path)) as second:
        Path(second).mkdir()
        raise RuntimeError
    assert list(tmp_path.iterdir()) == [Path(first)]


def test_batch_append_is_idempotent(spark, tmp_path):
    batches = BatchTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in (0, 1, 1):
        batches.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(batches.read(), "id") == [0, 1]
    assert values(batches.read(range(1)), "id") == [0]


def test_batch_compaction_limits_directories_read(spark, tmp_path, monkeypatch):
    batches = BatchTable(spark, str(tmp_path), spark.range(0).schema, ["id"], fan_in=3)
    for batch_id in range(32):
        assert batches.next_id() == batch_id
        batches.append(spark.range(batch_id, 320, 32, 1), batch_id)

    listings, original_matching = [], files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listings.append(original_matching(*args)) or listings[-1],
    )
    df = batches.read()
    input_dirs = {Path(path).parent.parent.name for path in df.inputFiles()}
    assert input_dirs == {"batches-0-26", "batches-27-29", "batch-30", "batch-31"}
    assert sum(map(len, listings)) < 12
    assert values(df, "id") == list(range(320))
    assert collect_tuples(batches.read(range(27))) == sorted(
        collect_tuples(batches.read(range(27)))
    )


def test_merge_respects_precedence_before_and_after_compaction(spark, table):
    initial = [
        (1, "old", False),
        (1, "old", False),
        (2, "old", False),
        (3, "kept", False),
    ] * 2
    table.load(frame(spark, initial, "k int, v string, gone boolean"))
    expected = Counter(
        [(1, "new", 5), (None, "added", 1), (3, "kept", None), (3, "kept", None)]
    )
    change_sets = [
        [(1, "new", 5, False), (None, "added", 1, False), (2, None, 7, True)],
        [(1, "stale", 4, False)],
        [(1, "new", 5, False)],
        [(2, "stale", 6, False)],
    ]
    for changes in change_sets:
        table.merge(frame(spark, changes, table.schema))
        assert collect_multiset(table.read()) == expected
    assert len({Path(path).parent for path in table.changed().inputFiles()}) == 2


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.merge(frame(spark, [(1, "old", 1, False)], table.schema))
    failing_df = spark.range(0, 2, 1, 2).select(
        F.col("id").alias("k"),
        F.when(F.col("id") == 0, F.raise_error("lost")).otherwise("new").alias("v"),
        F.lit(2).alias("n"),
        F.lit(False).alias("gone"),
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df)
    assert collect_multiset(table.read()) == Counter([(1, "old", 1)])


def test_file_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    extracts = Extracts.read(spark, awkward_dir)
    for predicate in ("file_id >= 9", "file_id < 9", "file_id = 3"):
        filtered_extracts = extracts.replacing(
            landed_lines=extracts["landed_lines"].where(predicate)
        )
        merged_table = merge_deliveries(
            filtered_extracts, "process_steps", str(tmp_path)
        )
    assert_matches_sql(
        merged_table.read().drop("landed_at", "line_id"), MERGED_STEPS_SQL, awkward_dir
    )


def test_merge_parses_and_stores_only_new_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extracts = Extracts.read(spark, awkward_dir)
    parsed_file_ids = []
    step_files_df = extracts["landed_files"].where("feed = 'process_steps'")
    latest_file_id = max(
        values(extracts["landed_lines"].join(step_files_df, "file_id"), "file_id")
    )
    earlier_lines_df = extracts["landed_lines"].where(
        F.col("file_id") != latest_file_id
    )
    merge_deliveries(
        extracts.replacing(landed_lines=earlier_lines_df),
        "process_steps",
        str(tmp_path),
    )

    def spy_parse_feed(files, lines, feed):
        parsed_file_ids.extend(set(values(lines, "file_id")))
        return parse_feed(files, lines, feed)

    monkeypatch.setattr(merge, "parse_feed", spy_parse_feed)
    merge_deliveries(extracts, "process_steps", str(tmp_path))
    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    table = merge_deliveries(
        Extracts.read(spark, awkward_dir), "process_steps", str(tmp_path)
    )
    assert parsed_file_ids == [latest_file_id]
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun
    assert_matches_sql(
        table.read().drop("landed_at", "line_id"), MERGED_STEPS_SQL, awkward_dir
    )


def test_merge_reloads_table_when_export_changes(
    spark, awkward_dir, small_dir, tmp_path
):
    for data_dir in (awkward_dir, small_dir):
        table = merge_deliveries(
            Extracts.read(spark, data_dir), "process_steps", str(tmp_path)
        )
    assert_matches_sql(
        table.read().drop("landed_at", "line_id"), MERGED_STEPS_SQL, small_dir
    )


def test_cleanup_removes_temp_dir_and_keeps_shared_dir(spark):
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert scratch.stage(spark.range(3), f"{temp_dir}/rows").count() == 3
    assert temp_dir.startswith(scratch.get_shared_dir(spark))
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, scratch.get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
