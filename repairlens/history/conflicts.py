"""Detect conflicts in the portal's current status, which two of the daily checks depend on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.predicates import differs
from repairlens.history.lookups import EVENT_ORDER, get_latest_events
from repairlens.operators.latest import latest_record
from repairlens.schemas import RECORD_KEY, UNIT_KEY
from repairlens.sources.feeds import Feeds


def find_status_conflicts(history: DataFrame) -> DataFrame:
    """Find records whose last entered status differs from their current status, with the cause."""
    per_record = history.groupBy(*RECORD_KEY).agg(
        latest_record(EVENT_ORDER, ["status"]).alias("current"),
        latest_record(["id"], ["status", "status_at"]).alias("entered"),
    )
    cause = F.when(F.isnull("current.status_at"), "undated_event").otherwise(
        "back_dated"
    )
    return per_record.where(
        differs(F.col("current.status"), F.col("entered.status"))
    ).select(
        *RECORD_KEY,
        F.col("current.status").alias("current_status"),
        F.col("current.status_at").alias("current_at"),
        F.col("entered.status").alias("entered_status"),
        F.col("entered.status_at").alias("entered_at"),
        cause.alias("cause"),
    )


def find_duplicate_records(feeds: Feeds) -> DataFrame:
    """Find units duplicated on a return, flagging those with both open and closed records."""
    status = F.col("status")
    closed_status = feeds.rules.repair_closed
    records = feeds.distinct_units.dropna().join(
        get_latest_events(feeds.repairs), "rma_dim_id", "left"
    )
    open_count = F.count_if(status != closed_status)
    closed_count = F.count_if(status == closed_status)
    per_unit = records.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("records"),
        F.min("rma_dim_id").alias("first_rma_dim_id"),
        open_count.alias("open_records"),
        closed_count.alias("closed_records"),
        (F.least(open_count, closed_count) > 0).alias("is_contradictory"),
    )
    return per_unit.where(F.col("records") > 1)
