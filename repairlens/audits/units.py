"""Reconcile units between the shop floor and the portal, and identify likely mismatch causes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.keys import clean_serial, workorder_items
from repairlens.operators.components import connected_components
from repairlens.operators.frames import evaluate_once, union_by_name
from repairlens.operators.joins import lookup, inner_join, without_match
from repairlens.operators.similar import edit_distance_join
from repairlens.operators.skew import find_hot_keys, find_hot_keys_batch
from repairlens.schemas import UNIT_KEY
from repairlens.sources.feeds import Feeds


def reconcile_units(feeds: Feeds) -> DataFrame:
    """Return each unit with the systems it appears in, its row counts and its latest check-in."""
    steps = feeds.steps.select(*UNIT_KEY, "step_id", "datetime_checkin")
    record_count = F.count("rma_dim_id")
    step_count = F.count("step_id")
    presence = F.when(record_count == 0, "floor_only").when(
        step_count == 0, "portal_only"
    )
    return (
        union_by_name([steps, feeds.distinct_units])
        .groupBy(*UNIT_KEY)
        .agg(
            presence.otherwise("both").alias("presence"),
            record_count.alias("portal_records"),
            step_count.alias("step_rows"),
            F.max("datetime_checkin").alias("last_checkin"),
        )
    )


def classify_mismatches(feeds: Feeds) -> DataFrame:
    """Assign the most specific mismatch reason to each shop-floor unit without a portal match."""
    per_unit = feeds.named_steps.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("finding_count")
    )
    unmatched = without_match(per_unit, feeds.distinct_units, UNIT_KEY)
    keys_by_flag = {
        "has_pair": UNIT_KEY,
        "has_serial": ("serial_number",),
        "has_rma": ("rma_number",),
    }
    hot_keys = find_hot_keys_batch(feeds.steps, list(keys_by_flag.values()))
    for flag, join_keys in keys_by_flag.items():
        portal_keys = (
            feeds.all_units.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        )
        unmatched = lookup(unmatched, portal_keys, join_keys, hot_keys[join_keys])
    reason = (
        F.when(F.col("has_pair"), "out_of_scope")
        .when(F.isnull("serial_number"), "no_serial")
        .when(F.isnull("rma_number"), "no_rma_number")
        .when(F.col("has_serial"), "serial_on_other_rma")
        .when(F.col("has_rma"), "serial_not_on_rma")
        .otherwise("unknown")
    )
    return unmatched.select(*UNIT_KEY, reason.alias("reason"), "finding_count")


def suggest_serials(feeds: Feeds, max_distance: int) -> DataFrame:
    """Fuzzy-match each unmatched shop-floor unit to the nearest portal serial on the same RMA."""
    floor_units = feeds.steps.select(*UNIT_KEY).distinct()
    unmatched = without_match(floor_units, feeds.distinct_units, UNIT_KEY).dropna()
    portal_units = feeds.distinct_units.withColumnRenamed(
        "serial_number", "suggested_serial"
    )
    candidates = edit_distance_join(
        unmatched,
        "serial_number",
        portal_units,
        "suggested_serial",
        ["rma_number"],
        max_distance,
    )
    best_match = F.min(F.struct("distance", "suggested_serial"))
    return candidates.groupBy(*UNIT_KEY).agg(
        best_match["suggested_serial"].alias("suggested_serial"),
        best_match["distance"].alias("distance"),
        F.count("*").alias("candidate_count"),
    )


def detect_current_step_drift(feeds: Feeds) -> DataFrame:
    """Return step history units whose current-step row is missing, stale, ahead or duplicated."""
    inputs = [
        feeds.steps.select(*UNIT_KEY, F.col("trans_seq").alias("history_seq")),
        feeds.current_steps.select(*UNIT_KEY, F.col("trans_seq").alias("feed_seq")),
    ]
    history_seq = F.col("history_seq")
    feed_seq = F.col("feed_seq")
    feed_rows = F.col("feed_rows")
    per_unit = (
        union_by_name(inputs)
        .groupBy(*UNIT_KEY)
        .agg(
            F.max(history_seq).alias("history_seq"),
            F.max(feed_seq).alias("feed_seq"),
            F.count(feed_seq).alias("feed_rows"),
        )
    )
    problem = (
        F.when(feed_rows == 0, "missing")
        .when(feed_seq < history_seq, "behind")
        .when(feed_seq > history_seq, "ahead")
        .when(feed_rows > 1, "several_rows")
    )
    return per_unit.withColumn("problem", problem).dropna(
        subset=["history_seq", "problem"]
    )


def group_cross_referenced_serials(steps: DataFrame) -> DataFrame:
    """Find connected components of serials linked by work orders that reference another unit."""
    _, referenced_serial = workorder_items(F.col("workorder"))
    pairs = steps.select(
        "serial_number", evaluate_once(named=clean_serial(referenced_serial))
    )
    edges = pairs.where((F.col("serial_number") != "") & (F.col("named") != ""))
    members = connected_components(edges, "serial_number", "named").toDF(
        "serial_number", "group_serial"
    )
    sizes = members.groupBy("group_serial").agg(F.count("*").alias("group_size"))
    return inner_join(
        members, sizes, ["group_serial"], find_hot_keys(members, ["group_serial"])
    )
