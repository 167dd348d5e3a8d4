"""Diagnostic queries for value parsing, rule filters and joins between feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.checks import evidence, standard
from repairlens.functions.keys import clean_serial, rma_number_of
from repairlens.functions.parsing import parse_integer, parse_timestamp
from repairlens.functions.predicates import differs, is_digits, none_of_ignoring_case
from repairlens.history.lookups import get_latest_events
from repairlens.operators.joins import (
    lookup_one_to_many,
    inner_join,
    with_match,
    without_match,
)
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import STEP_KEY, UNIT_KEY
from repairlens.sources.date_layouts import TIMESTAMP_COLUMNS
from repairlens.sources.extracts import read_table, row_timestamp
from repairlens.sources.feeds import Feeds
from repairlens.sources.landed import extract_raw_fields, read_deliveries


def _count_parsed_values(
    df: DataFrame, column: str, *parsed_columns: Column
) -> DataFrame:
    """Return each distinct value of ``column`` with its parsed values and row count."""
    return df.groupBy(column).agg(*parsed_columns, F.count("*").alias("row_count"))


def serial_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw serial number in the step history with its normalized value."""
    serial_number = clean_serial(F.col("serial_no")).alias("serial_number")
    return _count_parsed_values(
        read_table(spark, data_dir, "process_steps"), "serial_no", serial_number
    )


def workorder_rma_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order with the RMA number used to join its steps to portal records."""
    rma_number = rma_number_of(F.col("workorder")).alias("rma_number")
    return _count_parsed_values(
        read_table(spark, data_dir, "process_steps"), "workorder", rma_number
    )


def workorder_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each work order into the RMA number and serial number used by the format check."""
    steps = read_table(spark, data_dir, "process_steps")
    return _count_parsed_values(steps, "workorder", *standard.workorder_columns())


def non_numeric_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work orders that fail the format check regardless of the unit they belong to."""
    is_malformed = ~is_digits(F.col("wo_rma_number")) | F.isnull("wo_serial_number")
    return workorder_parts(spark, data_dir).where(is_malformed)


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw repair history with the derived timestamp of each event."""
    history = read_table(spark, data_dir, "repair_status")
    return history.withColumn("status_at", row_timestamp("repair_status"))


def delivered_rma_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct delivered RMA number with its parsed value, or null if invalid."""
    raw_fields = extract_raw_fields(*read_deliveries(spark, data_dir), ["rma_number"])
    return _count_parsed_values(
        raw_fields, "raw_text", parse_integer(F.col("raw_text")).alias("rma_number")
    )


def delivered_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered timestamp using the declared formats; invalid values become null."""
    raw_fields = extract_raw_fields(
        *read_deliveries(spark, data_dir), TIMESTAMP_COLUMNS
    )
    return raw_fields.withColumn("parsed_at", parse_timestamp(F.col("raw_text")))


def diagnosis_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps in scope for the two parameter checks."""
    return standard.check_missing_parameters.rows(Feeds.read(spark, data_dir))


def return_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select portal records from all sites that count as returns, including null origins."""
    feeds = Feeds.read(spark, data_dir)
    is_return = differs(F.col("created_from"), feeds.rules.excluded_origin)
    return feeds.extracts["rma_dim"].where(is_return)


def shipment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistics events whose status exactly matches the shipped status."""
    feeds = Feeds.read(spark, data_dir)
    return feeds.logistics.where(F.col("status") == feeds.rules.shipped)


def open_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps with a check-in but no checkout. Their entries are never flagged as late."""
    steps = Feeds.read(spark, data_dir).named_steps
    return steps.where(F.isnotnull("datetime_checkin") & F.isnull("datetime_checkout"))


def reversed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps whose checkout precedes check-in, which makes on-time entries appear late."""
    steps = Feeds.read(spark, data_dir).named_steps
    return steps.where(F.col("datetime_checkin") > F.col("datetime_checkout"))


def work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current steps without a closing status, i.e. those still open on the shop floor."""
    feeds = Feeds.read(spark, data_dir)
    is_open = none_of_ignoring_case(F.col("status"), feeds.rules.closing_statuses)
    return feeds.named_current_steps.where(is_open)


def shop_floor_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units considered present on the shop floor."""
    return evidence.floor_units.build(Feeds.read(spark, data_dir)).select(*UNIT_KEY)


def last_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parameter entry timestamp for each step with a non-null serial number."""
    entries = evidence.step_entries.build(Feeds.read(spark, data_dir))
    return entries.where(F.isnotnull("serial_number")).drop("has_entries")


def latest_repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest repair status event per portal record, including out-of-scope records."""
    return get_latest_events(Feeds.read(spark, data_dir).repairs)


def portal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal records for all sites and origins, with their raw portal serial numbers."""
    serials = read_table(spark, data_dir, "serialship").withColumnRenamed(
        "id", "serial_detail_id"
    )
    records = read_table(spark, data_dir, "rma_dim")
    join_key = ["serial_detail_id"]
    return lookup_one_to_many(
        records, serials, join_key, find_hot_keys(records, join_key)
    )


def steps_of_closed_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full step history of units whose repair is closed in the portal."""
    feeds = Feeds.read(spark, data_dir)
    closed_units = evidence.closed_units.build(feeds)
    return with_match(
        feeds.named_steps, closed_units, UNIT_KEY, find_hot_keys(feeds.steps, UNIT_KEY)
    )


def stray_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan entries with no matching step, which may explain a step's missing entries."""
    feeds = Feeds.read(spark, data_dir)
    return without_match(
        feeds.entries, feeds.steps, STEP_KEY, find_hot_keys(feeds.entries, STEP_KEY)
    )


def entries_after_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries recorded after their step's last checkout, regardless of operation."""
    feeds = Feeds.read(spark, data_dir)
    grouped_steps = feeds.steps.where(F.isnotnull("serial_number")).groupBy(*STEP_KEY)
    last_checkouts = grouped_steps.agg(
        F.max("datetime_checkout").alias("last_checkout")
    )
    entries = inner_join(
        feeds.entries, last_checkouts, STEP_KEY, find_hot_keys(feeds.entries, STEP_KEY)
    )
    return entries.where(F.col("datetime_script") > F.col("last_checkout"))
