"""Streaming jobs that maintain one up-to-date row per key.

Each job is a streaming aggregation whose updated rows are upserted into a table. Partial
aggregation within each input partition reduces a hot key to a few rows before the state store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.checks.standard import check_open_rma_present
from repairlens.functions.predicates import holds
from repairlens.functions.times import hour_start
from repairlens.history.lookups import EVENT_ORDER, get_latest_events
from repairlens.operators.frames import empty, union_by_name
from repairlens.operators.joins import inner_join, prune_to_batch
from repairlens.operators.latest import latest_record
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import (
    LABEL_COLUMN,
    RECORD_KEY,
    STEP_ROW_KEY,
    UNIT_SCHEMA,
    UNIT_KEY,
)
from repairlens.sources.feeds import (
    Feeds,
    with_clean_serial,
    with_status_time,
    with_unit_key,
)
from repairlens.storage.scratch import materialize, make_scratch_path, stage
from repairlens.storage.tables import KeyedTable
from repairlens.streaming.runner import StreamJob

_BATCH_ID_COLUMN = "batch_id"


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


def _build_upsert_job(agg_df: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Build a job that upserts each micro-batch's updated rows. Replays are idempotent."""
    spark = agg_df.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/table",
        _with_batch_id(agg_df, 0).schema,
        keys,
        [_BATCH_ID_COLUMN],
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(_with_batch_id(batch_df, batch_id))
    )
    return StreamJob(spark, folder, writer, lambda: table.read().drop(_BATCH_ID_COLUMN))


def current_repair_status(raw_history: DataFrame, folder: str) -> StreamJob:
    """Track the latest repair event for each portal record, regardless of arrival order."""
    return _build_upsert_job(
        get_latest_events(with_status_time(raw_history)), RECORD_KEY, folder
    )


def duplicate_keys(raw_steps: DataFrame, folder: str) -> StreamJob:
    """Track step keys that occur more than once."""
    key_counts_df = (
        with_clean_serial(raw_steps)
        .groupBy(*STEP_ROW_KEY)
        .agg(
            F.count("*").alias("key_count"),
            F.min("step_id").alias("min_step_id"),
            F.max("step_id").alias("max_step_id"),
        )
    )
    return _build_upsert_job(
        key_counts_df.where(F.col("key_count") > 1), STEP_ROW_KEY, folder
    )


def feed_activity(raw_entries: DataFrame, folder: str) -> StreamJob:
    """Track hourly row counts and null counts for parameter entries."""
    hourly_df = raw_entries.groupBy(
        hour_start(F.col("datetime_script")).alias("hour_start")
    ).agg(
        F.count("*").alias("entry_rows"),
        F.count_if(F.isnull("serial_no")).alias("null_serials"),
        F.count_if(F.isnull("parameter_value")).alias("null_values"),
        F.max("datetime_script").alias("last_entry"),
    )
    return _build_upsert_job(hourly_df, ["hour_start"], folder)


def build_open_rma_cases_job(
    raw_steps: DataFrame, raw_history: DataFrame, static_feeds: Feeds, folder: str
) -> StreamJob:
    """Track open units that have no steps. A step or a closing status withdraws the case.

    One aggregation covers both streams: events by portal ID and steps by unit key. A closed repair
    can be reopened but a step is permanent, so withdrawal by a step takes precedence over any status.
    """
    spark = raw_steps.sparkSession
    units_df = stage(static_feeds.distinct_units, make_scratch_path(spark, "units"))
    hot_keys = find_hot_keys(units_df, UNIT_KEY)
    states_df = (
        union_by_name(
            [with_status_time(raw_history), with_unit_key(raw_steps).select(*UNIT_KEY)]
        )
        .groupBy(*UNIT_SCHEMA.names)
        .agg(
            latest_record(EVENT_ORDER, ["status"])["status"].alias(
                "current_repair_status"
            )
        )
    )

    def build_change_set(batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_step = F.isnull("rma_dim_id")
        statuses_df = batch_df.where(~is_step).drop(*UNIT_KEY)
        on_floor_df = batch_df.where(is_step).select(
            *UNIT_KEY, F.lit(True).alias("on_floor")
        )
        affected_units_df = union_by_name(
            inner_join(
                prune_to_batch(units_df, updates_df, join_key),
                updates_df,
                join_key,
                hot_keys,
            )
            for updates_df, join_key in (
                (statuses_df, RECORD_KEY),
                (on_floor_df, UNIT_KEY),
            )
        )
        case_columns = {
            LABEL_COLUMN: F.lit(check_open_rma_present.label),
            "is_withdrawn": ~holds(check_open_rma_present.fails(static_feeds.rules)),
            "on_floor": holds(F.col("on_floor")),
        }
        return _with_batch_id(affected_units_df.withColumns(case_columns), batch_id)

    schema = build_change_set(empty(spark, states_df.schema), 0).schema
    precedence = ["on_floor", _BATCH_ID_COLUMN]
    table = KeyedTable(
        spark, f"{folder}/table", schema, RECORD_KEY, precedence, "is_withdrawn"
    )
    writer = states_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(
            build_change_set(materialize(batch_df), batch_id)
        )
    )
    return StreamJob(spark, folder, writer, lambda: table.read().drop(*precedence))
