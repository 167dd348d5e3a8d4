"""Results must not change when some shuffle map outputs are lost and recomputed."""

import pytest
from pyspark.sql import functions as F

from repairlens.catalog import discover_queries
from repairlens.settings import overriding
from tests.support import (
    NO_COALESCE_CONFIG,
    NO_BROADCAST_CONFIG,
    collect_multiset,
    force_key_salting,
)


def drop_first_shuffle_map_outputs(spark):
    """Simulate executor loss: drop each shuffle's first map output and leave the rest for reuse."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ")
    for shuffle_id in map(int, shuffle_ids.split()):
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined() and status.get().numAvailableMapOutputs():
            status.get().removeMapOutput(0, block_manager_id)
    tracker.incrementEpoch()


@pytest.mark.parametrize(
    "name",
    ["step_findings", "fetch_sample", "status_at_checkin", "repair_status_spans"],
)
def test_salts_ranges_and_samples_are_deterministic_after_shuffle_loss(
    spark, awkward_dir, monkeypatch, name
):
    force_key_salting(monkeypatch)
    with overriding(spark, NO_COALESCE_CONFIG | NO_BROADCAST_CONFIG):
        df = discover_queries()[name](spark, awkward_dir)
        baseline = collect_multiset(df)
        drop_first_shuffle_map_outputs(spark)
        assert baseline and collect_multiset(df) == baseline


def test_random_salt_changes_after_shuffle_loss(spark):
    salt = F.reflect(F.lit("java.lang.Math"), F.lit("random"))
    df = spark.range(0, 100, 1, 2).withColumn("salt", salt).repartition(4, "salt")
    baseline = collect_multiset(df)
    drop_first_shuffle_map_outputs(spark)
    assert (collect_multiset(df) & baseline).total() == 50
