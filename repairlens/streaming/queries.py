"""Streaming jobs that process all available data in a folder and return their stored result.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
Without an ``output_dir``, the job starts from scratch in a new shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repairlens import period
from repairlens.cases.ledgers import DatedLedger
from repairlens.rules import Rules
from repairlens.settings import load_options
from repairlens.sources.extracts import read_table
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import make_scratch_path
from repairlens.streaming import checks, monitors
from repairlens.streaming.ingest import build_ingest_job
from repairlens.streaming.runner import read_stream


def stream_landed_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert parameter records as they land, and quarantine invalid ones."""
    job = build_ingest_job(
        read_stream(spark, data_dir, "landed_lines"),
        read_table(spark, data_dir, "landed_files"),
        "parameter_entries",
        output_dir or make_scratch_path(spark, "landed-parameters"),
    )
    return job.catch_up().drop("landed_at", "file_id")


def stream_step_checks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming steps against the operations mapping and the portal."""
    return checks.step_findings(
        read_stream(spark, data_dir, "process_steps"),
        Feeds.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "step-checks"),
    ).catch_up()


def stream_case_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = period.RUN_DATE,
    ledger_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Record each new case from the incoming steps exactly once in a dated ledger."""
    folder = output_dir or make_scratch_path(spark, "case-ledger")
    return checks.case_ledger(
        read_stream(spark, data_dir, "process_steps"),
        Feeds.read(spark, data_dir),
        DatedLedger(spark, ledger_dir or f"{folder}/ledger"),
        lambda: run_date,
        folder,
    ).catch_up()


def stream_late_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join incoming steps and entries, and store the entries made after diagnosis checkout."""
    return checks.build_late_entries_job(
        read_stream(spark, data_dir, "process_steps"),
        read_stream(spark, data_dir, "parameter_entries"),
        load_options(spark, Rules),
        output_dir or make_scratch_path(spark, "late-parameters"),
    ).catch_up()


def stream_current_repair_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track the latest repair status for each portal record, handling out-of-order events."""
    return monitors.current_repair_status(
        read_stream(spark, data_dir, "repair_status"),
        output_dir or make_scratch_path(spark, "repair-status"),
    ).catch_up()


def stream_open_rma_present(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track open units that are missing from the shop floor."""
    return monitors.build_open_rma_cases_job(
        read_stream(spark, data_dir, "process_steps"),
        read_stream(spark, data_dir, "repair_status"),
        Feeds.read(spark, data_dir),
        output_dir or make_scratch_path(spark, "open-rmas"),
    ).catch_up()


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report duplicate step keys as they arrive."""
    return monitors.duplicate_keys(
        read_stream(spark, data_dir, "process_steps"),
        output_dir or make_scratch_path(spark, "duplicate-keys"),
    ).catch_up()


def stream_feed_activity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor the parameter feed's hourly volume and null counts."""
    return monitors.feed_activity(
        read_stream(spark, data_dir, "parameter_entries"),
        output_dir or make_scratch_path(spark, "feed-activity"),
    ).catch_up()
