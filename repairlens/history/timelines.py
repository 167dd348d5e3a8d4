"""Timelines built from status history: milestones, status intervals and point-in-time lookups."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions.predicates import any_of, differs, holds
from repairlens.functions.times import SECONDS_PER_DAY, seconds_between
from repairlens.history.lookups import EVENT_ORDER, by_unit_key, get_first_milestones
from repairlens.operators.frames import record, explode_records
from repairlens.operators.joins import lookup
from repairlens.operators.latest import latest_per_key
from repairlens.operators.ordered import (
    OrderedRows,
    as_of_join,
    max_of,
    with_global_row_number,
    sum_of,
)
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import RECORD_KEY, UNIT_SCHEMA, UNIT_KEY
from repairlens.sources.feeds import Feeds


def sort_events(history: DataFrame) -> DataFrame:
    """Sort events by ``EVENT_ORDER`` and add a global row number as ``sort_position``."""
    return with_global_row_number(
        history, [F.asc_nulls_last(name) for name in EVENT_ORDER], "sort_position"
    )


def unit_milestones(feeds: Feeds) -> DataFrame:
    """Return each unit's first created, received and shipped timestamps and its turnaround time."""
    rules = feeds.rules
    milestones = get_first_milestones(
        feeds.logistics,
        {
            "created_at": rules.created,
            "received_at": rules.received,
            "shipped_at": rules.shipped,
        },
    )
    created = F.col("created_at")
    received = F.col("received_at")
    shipped = F.col("shipped_at")
    return feeds.distinct_units.join(milestones, "rma_dim_id", "left").withColumns(
        {
            "turnaround_days": seconds_between(received, shipped) / SECONDS_PER_DAY,
            "out_of_order": any_of(
                [received < created, shipped < created, shipped < received]
            ),
        }
    )


def returning_units(feeds: Feeds) -> DataFrame:
    """Return each repeat receipt of a serial number, paired with its previous repair visit.

    Records with the same serial and RMA number are merged into one visit, which runs from the first
    receipt to the last shipment and takes the smallest id. ``days_away`` is measured from the
    previous visit's shipment. If that shipment is missing or later than the new receipt, the visits
    overlap in the portal and ``never_left`` is true.
    """
    records = unit_milestones(feeds).where(F.col("serial_number") != "")
    # Records without an RMA number may be unrelated, so keep each in its own group.
    fallback_key = F.when(F.isnull("rma_number"), F.col("rma_dim_id")).alias(
        "unnumbered"
    )
    visits = records.groupBy(*UNIT_KEY, fallback_key).agg(
        *[F.min(name).alias(name) for name in ("rma_dim_id", "received_at")],
        F.max("shipped_at").alias("shipped_at"),
    )
    partition_cols = ["serial_number"]
    order_cols = ["received_at", *RECORD_KEY]
    received = visits.dropna(subset="received_at")
    hot_keys = feeds.hot(feeds.distinct_units, partition_cols)
    with_previous = OrderedRows.of(
        received, partition_cols, order_cols, hot_keys
    ).with_preceding(previous=max_of(F.struct(*order_cols, "shipped_at")))
    days_away = (
        seconds_between(F.col("previous.shipped_at"), F.col("received_at"))
        / SECONDS_PER_DAY
    )
    return (
        with_previous.rows()
        .where(F.isnotnull("previous"))
        .select(
            *UNIT_SCHEMA.names,
            "received_at",
            F.col("previous.rma_dim_id").alias("previous_rma_dim_id"),
            days_away.alias("days_away"),
            (~holds(days_away >= 0)).alias("never_left"),
        )
    )


def build_status_spans(history: DataFrame) -> DataFrame:
    """Collapse each record's timestamped events into status intervals without gaps or overlaps.

    Each interval is emitted at the event that closes it, and a sentinel row after each record's
    events closes the last one. All values therefore come from preceding rows, with no lookahead.
    """
    is_end = F.col("is_end")
    with_sentinels = history.where(F.isnotnull("status_at")).withColumn(
        "is_end", F.explode(F.lit([False, True]))
    )
    event_cols = [
        F.when(~is_end, F.col(name)).alias(name)
        for name in ("status_at", "id", "status")
    ]
    events = with_sentinels.select(*RECORD_KEY, "is_end", *event_cols).distinct()

    hot_keys = find_hot_keys(history, RECORD_KEY)
    ordered = OrderedRows.of(
        events, RECORD_KEY, ["is_end", *EVENT_ORDER, "status"], hot_keys
    )
    with_previous = ordered.with_preceding(
        position=sum_of(F.lit(1)), previous=max_of(F.struct(*EVENT_ORDER, "status"))
    )
    boundaries = with_previous.where(
        is_end
        | F.isnull("previous")
        | differs(F.col("status"), F.col("previous.status"))
    )
    span_ends = boundaries.with_preceding(
        span_no=sum_of(F.lit(1)),
        start=max_of(F.struct("position", "status", "status_at")),
    )
    return (
        span_ends.rows()
        .where(F.col("span_no") > 0)
        .select(
            *RECORD_KEY,
            "span_no",
            "start.status",
            F.col("start.status_at").alias("valid_from"),
            F.col("status_at").alias("valid_to"),
            (F.col("position") - F.col("start.position")).alias("event_count"),
        )
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count the transitions to each ``status`` from each ``previous_status``, which may be null."""
    events = history.where(F.isnotnull("status_at")).select(
        *RECORD_KEY, *EVENT_ORDER, "status"
    )
    hot_keys = find_hot_keys(history, RECORD_KEY)
    ordered = OrderedRows.of(events, RECORD_KEY, [*EVENT_ORDER, "status"], hot_keys)
    with_previous = ordered.with_preceding(
        previous=max_of(F.struct(*EVENT_ORDER, "status"))
    ).rows()
    previous_status = F.col("previous.status")
    transitions = with_previous.where(
        F.isnotnull("status") & differs(F.col("status"), previous_status)
    )
    return transitions.groupBy(previous_status.alias("previous_status"), "status").agg(
        F.count("*").alias("moves")
    )


def status_at_checkin(feeds: Feeds) -> DataFrame:
    """Return each step with the portal's repair status as of its check-in time."""
    events = feeds.repairs.where(F.isnotnull("status_at"))
    key_by_unit = partial(
        by_unit_key, units=feeds.distinct_units, hot=find_hot_keys(events, RECORD_KEY)
    )
    steps = feeds.steps.select("step_id", *UNIT_KEY, "datetime_checkin")
    hot_keys = [
        *find_hot_keys(steps, UNIT_KEY),
        *find_hot_keys(events, UNIT_KEY, through=key_by_unit),
    ]
    checkin = F.col("datetime_checkin")
    return as_of_join(
        steps, checkin, key_by_unit(events), UNIT_KEY, EVENT_ORDER, hot_keys
    ).select(
        *steps.columns,
        F.col("event.status").alias("portal_status"),
        "event.status_at",
        holds(F.col("event.status") == feeds.rules.repair_closed).alias("was_closed"),
    )


def _next_day(partition_col: str, default: Column) -> Column:
    return F.coalesce(
        F.lead("day").over(Window.partitionBy(partition_col).orderBy("day")), default
    )


def daily_open_backlog(feeds: Feeds, first_day: date, last_day: date) -> DataFrame:
    """Count units under repair, and the subset not yet on the shop floor, per day and status.

    Counts are running sums of deltas: +1 on the day a status interval starts and -1 on the day it
    ends. This avoids exploding units into one row per day. Both windows have at most one row per
    day of the reporting period in each partition.
    """
    start = F.lit(first_day)
    end = F.lit(last_day + timedelta(days=1))
    day = F.col("day")
    events = feeds.repairs.where(F.col("status_at").cast("date") < end).withColumn(
        "day", F.greatest(F.col("status_at").cast("date"), start)
    )
    open_intervals = (
        latest_per_key(events, [*RECORD_KEY, "day"], EVENT_ORDER)
        .withColumn("until", _next_day("rma_dim_id", end))
        .where(F.col("status") != feeds.rules.repair_closed)
    )
    arrivals = feeds.steps.groupBy(*UNIT_KEY).agg(
        F.min("datetime_checkin").cast("date").alias("arrival")
    )
    hot_keys = find_hot_keys(feeds.distinct_units, UNIT_KEY)
    intervals = open_intervals.join(
        lookup(feeds.distinct_units, arrivals, UNIT_KEY, hot_keys), "rma_dim_id"
    )
    deltas = intervals.select(
        "status",
        explode_records(
            [
                record(day=day, opened=1, absent=1),
                record(
                    day=F.greatest(day, F.least("arrival", "until")),
                    opened=0,
                    absent=-1,
                ),
                record(day=F.col("until"), opened=-1, absent=0),
            ]
        ),
    )
    running_window = Window.partitionBy("status").orderBy("day")
    running_totals = deltas.groupBy("status", "day").agg(
        F.sum(F.sum("opened")).over(running_window).alias("open_units"),
        F.sum(F.sum("absent")).over(running_window).alias("absent_units"),
        _next_day("status", end).alias("until"),
    )
    return running_totals.where(F.col("open_units") > 0).select(
        F.explode(F.sequence(day, F.date_sub("until", 1))).alias("report_date"),
        "status",
        "open_units",
        "absent_units",
    )
