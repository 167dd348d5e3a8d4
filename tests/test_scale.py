"""Test the physical plan properties required to handle large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from repairlens import Feeds, Suite
from repairlens.catalog import discover_queries
from repairlens.checks import standard
from repairlens.history.timelines import status_at_checkin
from repairlens.operators import joins, ordered, skew
from repairlens.operators.frames import estimate_input_bytes
from repairlens.operators.inequality import inequality_join
from repairlens.operators.similar import edit_distance_join
from repairlens.operators.skew import find_hot_keys
from repairlens.settings import overriding
from tests.support import (
    NO_COALESCE_CONFIG,
    NO_BROADCAST_CONFIG,
    frame,
    get_physical_plan,
    collect_tuples,
)

LAZY_QUERIES = (
    "findings_as_of",
    "group_failures",
    "status_by_unit_key",
    "daily_open_backlog",
    "portal_mismatch_reasons",
    "failure_rates",
    "feed_volume_drops",
    "check_columns",
    "approx_serial_overlap",
    "approx_heavy_keys",
)


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return Feeds.read(spark, small_dir)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 1.5 million rows, a third of which have a null key."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 50_000)
    return spark.range(0, 1_500_000, 1, 8).withColumn("k", key)


def get_scanned_columns(df):
    return re.findall(
        r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", get_physical_plan(df))
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_python_eval_cross_joins_and_broadcasts(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with overriding(spark, NO_BROADCAST_CONFIG):
        plan = get_physical_plan(discover_queries()[name](spark, small_dir))
    assert not re.search(
        "EvalPython|ExistingRDD|CartesianProduct|NestedLoop|Broadcast", plan
    )


def test_checks_force_broadcast_only_for_operation_names(spark, feeds):
    with overriding(spark, NO_BROADCAST_CONFIG):
        plan = get_physical_plan(Suite().findings(feeds).combined())
    assert set(re.findall(r"BroadcastHashJoin \[coalesce\((\w+)#", plan)) == {
        "operation"
    }


def test_step_checks_scan_steps_twice_and_pruned_entries_once(feeds):
    scans = get_scanned_columns(Suite().step_findings(feeds))
    assert scans.count("serial_no,trans_seq,datetime_script") == 1
    assert not any("parameter_value" in columns for columns in scans)
    history_and_current_step_scans = [
        columns for columns in scans if "workorder" in columns
    ]
    assert len(history_and_current_step_scans) == 3


def test_check_does_not_scan_unused_columns(feeds):
    scans = get_scanned_columns(standard.check_rma_portal_match.run(feeds))
    assert not any("process_status" in columns for columns in scans)


def test_check_shuffles_each_side_once_without_hot_keys(spark, feeds):
    with overriding(spark, NO_BROADCAST_CONFIG):
        plan = get_physical_plan(standard.check_late_parameters.run(feeds))
    assert plan.count("Exchange hashpartitioning") == 2


def test_all_checks_sample_each_table_once(spark, small_dir, monkeypatch):
    sampled_dfs, df_class = [], type(spark.range(0))

    def spy_sample(df, *args, original_sample=df_class.sample, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(skew, "MIN_INPUT_BYTES", 0)
    monkeypatch.setattr(df_class, "sample", spy_sample)
    feeds = Feeds.read(spark, small_dir)
    for _ in range(2):
        Suite().step_findings(feeds)
    assert len(sampled_dfs) == len(set(sampled_dfs)) == 3


def test_only_hot_key_timelines_are_range_partitioned(spark, feeds, monkeypatch):
    split_keys = set()
    original_in_ranges = ordered._in_ranges

    def spy_in_ranges(df, order):
        split_keys.update(collect_tuples(df.select("serial_number")))
        return original_in_ranges(df, order)

    monkeypatch.setattr(ordered, "_in_ranges", spy_in_ranges)
    status_at_checkin(feeds)
    assert not split_keys
    for name, value in {
        "MIN_INPUT_BYTES": 0,
        "SAMPLE_SHARE": 1.0,
        "HOT_ROWS": 40,
    }.items():
        monkeypatch.setattr(skew, name, value)
    status_at_checkin(feeds)
    assert split_keys == set(collect_tuples(feeds.steps.agg(F.mode("serial_number"))))


def test_diagnosis_filter_is_pushed_down(feeds):
    assert "In(operation, [RMA08,RMA09])" in get_physical_plan(
        standard.check_missing_parameters.run(feeds)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(discover_queries()["worst_rmas"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("is_small", [True, False])
def test_summary_is_broadcast_only_below_size_threshold(spark, monkeypatch, is_small):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000 if is_small else 10)
    df = spark.range(100).withColumn("k", F.col("id") % 4)
    with overriding(spark, NO_BROADCAST_CONFIG):
        joined_df = joins.join_small_summary(df, df.groupBy("k").count(), ["k"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_small
        assert sorted(collect_tuples(joined_df)) == [(n, n % 4, 25) for n in range(100)]


def test_large_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    padded_text = F.concat(F.col("id"), F.repeat(F.lit("x"), 1_000))
    spark.range(20_000).withColumn("text", padded_text).write.parquet(
        str(tmp_path / "table")
    )
    dimension_df = spark.read.parquet(str(tmp_path / "table"))
    assert estimate_input_bytes(dimension_df) < joins.MAX_BROADCAST_BYTES
    with overriding(spark, NO_BROADCAST_CONFIG):
        assert "Broadcast" not in get_physical_plan(
            joins.join_dimension(spark.range(9), dimension_df, ["id"])
        )


def test_salted_join_distributes_hot_key_evenly(spark, skewed):
    hot_keys = find_hot_keys(skewed, ["k"])
    assert len(hot_keys) == 1
    with overriding(spark, NO_BROADCAST_CONFIG | NO_COALESCE_CONFIG):
        joined_df = joins.lookup(skewed, skewed.groupBy("k").count(), ["k"], hot_keys)
        partition_ids_df = joined_df.withColumn("task", F.spark_partition_id()).where(
            "count > 0"
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                partition_ids_df.groupBy("task").agg(F.count("*"))
            )
        ]
    assert sum(partition_sizes) == 1_500_000
    assert max(partition_sizes) < 1.1 * min(partition_sizes)


@pytest.mark.parametrize("join", [joins.lookup, joins.with_match, joins.without_match])
def test_aqe_splits_skewed_partitions_in_unsalted_join_with_aggregate(
    spark, skewed, join
):
    skew_config = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = skewed.where("id % 10 = 0")
    with overriding(spark, NO_BROADCAST_CONFIG | skew_config):
        joined_df = join(df, df.groupBy("k").count(), ["k"])
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


def test_join_sorts_by_single_hash_and_handles_collisions(spark):
    left_df = frame(spark, [(None, "x"), ("x", None)], "a string, b string")
    assert left_df.select(F.xxhash64("a", "b")).distinct().count() == 1
    with overriding(spark, NO_BROADCAST_CONFIG):
        joined_df = joins.with_match(left_df, left_df.where("a IS NULL"), ["a", "b"])
        assert re.search(
            r"SortMergeJoin \[_slot#\d+L\], ", get_physical_plan(joined_df)
        )
        assert collect_tuples(joined_df) == [(None, "x")]


def test_inequality_join_avoids_cartesian_product_on_single_key(spark):
    num_rows, id_col = 100_000, F.col("id")
    df = spark.range(num_rows).withColumn("k", F.lit(1))
    earlier_df = df.select(
        "k", F.when(id_col == 0, -1).otherwise(id_col + num_rows).alias("since")
    )
    later_df = df.select(
        "k", F.when(id_col == 0, 2 * num_rows).otherwise(id_col).alias("until")
    )
    assert (
        inequality_join(earlier_df, "since", later_df, "until", ["k"]).count()
        == 2 * num_rows - 1
    )


@pytest.mark.parametrize(("most_keys", "kept_rows"), [(2, 500_020), (1, 1_500_000)])
def test_table_is_pruned_without_shuffle_when_batch_has_few_keys(
    spark, skewed, monkeypatch, most_keys, kept_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", most_keys)
    pruned_df = joins.prune_to_batch(
        skewed, frame(spark, [(None,), (7,), (7,)], "k int"), ["k"]
    )
    assert pruned_df.count() == kept_rows
    assert "hashpartitioning" not in get_physical_plan(pruned_df)


def test_small_batch_enables_data_skipping_on_sorted_table(spark, tmp_path):
    spark.range(0, 2_000_000, 1, 2).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    batch_keys = [(5,), (700_000,), (1_999_999,)]
    pruned_df = joins.prune_to_batch(df, frame(spark, batch_keys, "id bigint"), ["id"])
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(pruned_df.collect()) == batch_keys
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_edit_distance_join_avoids_cartesian_product_on_shared_prefix(spark):
    num_rows = 50_000
    serial = F.concat(F.lit("LOT-2023-08-24-PLANT-7-"), F.hex(F.xxhash64("id")))
    probes_df, targets_df = (
        spark.range(num_rows).select(serial.alias(name)) for name in "pt"
    )
    assert (
        edit_distance_join(probes_df, "p", targets_df, "t", [], 1).count() == num_rows
    )
