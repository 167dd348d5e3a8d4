"""Queries on the portal's repair and logistics histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repairlens import period
from repairlens.history import conflicts, lookups, timelines
from repairlens.history.outlook import compute_close_probabilities
from repairlens.rules import Rules
from repairlens.schemas import UNIT_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage import versions
from repairlens.storage.scratch import make_scratch_path, stage


def current_repair_status(
    spark: SparkSession,
    data_dir: str,
    *,
    status_column: str | None = "current_repair_status",
    time_column: str | None = "status_at",
) -> DataFrame:
    """Return each portal unit with its latest repair status and status timestamp."""
    feeds = Feeds.read(spark, data_dir)
    return lookups.with_current_status(
        feeds.units, feeds.repairs, status_column, time_column
    )


def current_rma_status(
    spark: SparkSession,
    data_dir: str,
    *,
    status_column: str | None = "current_rma_status",
    time_column: str | None = "status_at",
) -> DataFrame:
    """Return each portal unit with its latest logistics status and status date."""
    feeds = Feeds.read(spark, data_dir)
    return lookups.with_current_status(
        feeds.units, feeds.logistics, status_column, time_column
    )


def status_date(
    spark: SparkSession,
    data_dir: str,
    *,
    milestone: str = Rules.shipped,
    column: str = "shipped_date",
) -> DataFrame:
    """Return each portal unit with a logistics milestone date, one row per matching event."""
    feeds = Feeds.read(spark, data_dir)
    return lookups.with_milestone_date(feeds.units, feeds.logistics, milestone, column)


def _join_status_to_current_steps(
    feeds: Feeds, history: DataFrame, status_column: str
) -> DataFrame:
    unit_events = lookups.by_unit_key(
        lookups.get_latest_events(history), feeds.distinct_units
    )
    steps = feeds.current_steps.select("step_id", *UNIT_KEY, "status")
    return lookups.with_current_status(steps, unit_events, status_column, "status_at")


def status_by_unit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the portal's latest repair status to each current step on serial and RMA number."""
    feeds = Feeds.read(spark, data_dir)
    return _join_status_to_current_steps(feeds, feeds.repairs, "current_repair_status")


def logistics_by_unit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the portal's latest logistics status to each current step on serial and RMA number."""
    feeds = Feeds.read(spark, data_dir)
    return _join_status_to_current_steps(feeds, feeds.logistics, "current_rma_status")


def sort_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the repair history to Parquet in event order, by file name and within each file."""
    history = timelines.sort_events(Feeds.read(spark, data_dir).repairs)
    with versions.publish(
        spark, output_dir or make_scratch_path(spark, "sorted-history")
    ) as path:
        return stage(history, path)


def status_at_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step with its portal status as of check-in, to detect work on closed repairs."""
    return timelines.status_at_checkin(Feeds.read(spark, data_dir))


def unit_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's created, received and shipped dates, turnaround and out-of-order flag."""
    return timelines.unit_milestones(Feeds.read(spark, data_dir))


def returning_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat returns and time since shipment, flagging units received again while unshipped."""
    return timelines.returning_units(Feeds.read(spark, data_dir))


def repair_status_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the repair history to validity intervals for point-in-time status lookups."""
    return timelines.build_status_spans(Feeds.read(spark, data_dir).repairs)


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.RUN_DATE,
) -> DataFrame:
    """Count units under repair, and those not yet on the shop floor, per day and status."""
    return timelines.daily_open_backlog(
        Feeds.read(spark, data_dir), first_day, last_day
    )


def repair_close_outlook(
    spark: SparkSession, data_dir: str, *, max_changes: int = 20
) -> DataFrame:
    """Estimate, per status, the probability of closing within a given number of status changes."""
    feeds = Feeds.read(spark, data_dir)
    return compute_close_probabilities(
        feeds.repairs, feeds.rules.repair_closed, max_changes
    )


def overruled_repair_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose last entered status is overridden by an undated or later-dated event."""
    return conflicts.find_status_conflicts(Feeds.read(spark, data_dir).repairs)


def duplicate_portal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units duplicated on a return, flagging those with conflicting records."""
    return conflicts.find_duplicate_records(Feeds.read(spark, data_dir))
