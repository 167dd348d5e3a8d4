"""Evidence from each source system, aggregated to one row per key before cross-system joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.checks.framework import evidence
from repairlens.functions.predicates import holds
from repairlens.history.lookups import get_first_milestones, get_latest_events
from repairlens.operators.joins import split_by_bloom_filter, totals_by_key
from repairlens.operators.skew import is_large
from repairlens.schemas import RECORD_KEY, STEP_KEY, UNIT_KEY
from repairlens.sources.feeds import Feeds


def _flag_units(df: DataFrame, flag_column: str) -> DataFrame:
    return totals_by_key(df, UNIT_KEY, F.lit(True).alias(flag_column))


@evidence(UNIT_KEY)
def portal_units(feeds: Feeds) -> DataFrame:
    """Flag each in-scope unit as ``in_portal`` and add its earliest ``shipped_at``, if any."""
    shipments = get_first_milestones(
        feeds.logistics, {"shipped_at": feeds.rules.shipped}
    )
    units = feeds.distinct_units.join(shipments, "rma_dim_id", "left")
    shipped_at = F.min("shipped_at").alias("shipped_at")
    return totals_by_key(units, UNIT_KEY, shipped_at, F.lit(True).alias("in_portal"))


@evidence(UNIT_KEY)
def floor_units(feeds: Feeds) -> DataFrame:
    """Flag each unit with at least one step as ``on_floor``."""
    return _flag_units(feeds.steps, "on_floor")


@evidence(RECORD_KEY)
def repair_statuses(feeds: Feeds) -> DataFrame:
    """Return the ``current_repair_status`` of each portal record with a repair history."""
    latest = get_latest_events(feeds.repairs)
    return latest.select(*RECORD_KEY, F.col("status").alias("current_repair_status"))


@evidence(UNIT_KEY)
def closed_units(feeds: Feeds) -> DataFrame:
    """Flag each unit with a closed repair on any of its portal records as ``is_closed``."""
    is_closed = F.col("current_repair_status") == feeds.rules.repair_closed
    closed_records = repair_statuses.build(feeds).where(is_closed)
    if not is_large(feeds.steps):
        return _flag_units(
            feeds.distinct_units.join(closed_records, "rma_dim_id"), "is_closed"
        )
    # An inner join would add filters to both scans, preventing shuffle reuse with other evidence.
    units = feeds.distinct_units.withColumn("in_scope", F.lit(True))
    records = units.join(closed_records, "rma_dim_id", "full")
    return _flag_units(records.where(holds(F.col("in_scope") & is_closed)), "is_closed")


@evidence(RECORD_KEY)
def receipts(feeds: Feeds) -> DataFrame:
    """Return the earliest ``received_at`` for each portal record with a dated receipt."""
    return get_first_milestones(feeds.logistics, {"received_at": feeds.rules.received})


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return totals_by_key(
        entries,
        STEP_KEY,
        F.max("datetime_script").alias("max_parameter_entry_datetime"),
        F.lit(True).alias("has_entries"),
    )


def _aggregate_entries_for_steps(feeds: Feeds, steps: DataFrame) -> DataFrame:
    return _aggregate_entries(split_by_bloom_filter(feeds.entries, steps, STEP_KEY)[0])


@evidence(STEP_KEY, summarize_for=_aggregate_entries_for_steps)
def step_entries(feeds: Feeds) -> DataFrame:
    """Flag each step with parameter entries as ``has_entries`` and add its latest entry time."""
    return _aggregate_entries(feeds.entries)
