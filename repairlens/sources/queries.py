"""Queries that load the extracts and validate delivered files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.functions.parsing import parse_duration_seconds
from repairlens.schemas import EXTRACT_SCHEMAS
from repairlens.sources import date_layouts, landed
from repairlens.sources.csv_files import publish_csv
from repairlens.sources.extracts import read_table
from repairlens.sources.feeds import Feeds, with_status_time
from repairlens.storage.scratch import materialize, make_scratch_path

log = logging.getLogger(__name__)


def load_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the step history with cleaned serial numbers, RMA numbers and operation names."""
    return Feeds.read(spark, data_dir).named_steps


def load_current_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each unit's current step, with the same transformations as the step history."""
    return Feeds.read(spark, data_dir).named_current_steps


def load_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parameter values entered during steps, with cleaned serial numbers."""
    return Feeds.read(spark, data_dir).entries


def load_rma_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the in-scope portal units with their RMA numbers and cleaned serial numbers."""
    return Feeds.read(spark, data_dir).units


def load_rma_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portal's logistics history with typed columns."""
    return read_table(spark, data_dir, "rma_operations")


def load_repair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portal's repair history with one timestamp per event; log the invalid time count."""
    history = materialize(read_table(spark, data_dir, "repair_status"))
    time = F.col("event_time")
    num_invalid = history.where(
        time.isNotNull() & parse_duration_seconds(time).isNull()
    ).count()
    log.log(
        logging.WARNING if num_invalid else logging.INFO,
        "Unreadable times: %d",
        num_invalid,
    )
    return with_status_time(history)


def export_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "process_steps",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an input table as CSV, overwriting the previous export, and read it back."""
    export_dir = output_dir or make_scratch_path(spark, "exports")
    return publish_csv(read_table(spark, data_dir, table), f"{export_dir}/{table}")


def scan_csv_typed(
    spark: SparkSession, data_dir: str, *, feed: str = "process_steps"
) -> DataFrame:
    """Return a feed's valid delivered records with typed columns, and log the rejected count."""
    delivery = landed.parse_feed(
        *landed.read_deliveries(spark, data_dir), feed
    ).materialized()
    num_rejected = delivery.refused().count()
    log.log(
        logging.WARNING if num_rejected else logging.INFO,
        "Refused %s records: %d",
        feed,
        num_rejected,
    )
    return delivery.accepted().select(
        "line_id", "file_id", *EXTRACT_SCHEMAS[feed].names
    )


def scan_csv_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine delivered records that fail validation, each with its rejection reason."""
    rejected_df = landed.refused_records(*landed.read_deliveries(spark, data_dir))
    return publish_csv(
        rejected_df, output_dir or make_scratch_path(spark, "quarantine")
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing columns, extra columns and record count."""
    return landed.audit_headers(*landed.read_deliveries(spark, data_dir))


def infer_date_formats(
    spark: SparkSession, data_dir: str, *, source: str = "landed"
) -> DataFrame:
    """Parse every delivered timestamp using the date layout inferred for its file.

    ``source`` is ``landed`` for change files or ``station`` for station exports.
    """
    files, lines = landed.read_deliveries(spark, data_dir, source)
    raw_timestamps = landed.extract_raw_fields(
        files, lines, date_layouts.TIMESTAMP_COLUMNS
    )
    return date_layouts.parse_with_inferred_layout(raw_timestamps, "file_id")
