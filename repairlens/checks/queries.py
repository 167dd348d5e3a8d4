"""Queries that run the checks.

A standalone check publishes a CSV report to ``output_dir`` or a new shared directory,
overwriting the previous report, and returns the report's rows.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from repairlens import period
from repairlens.checks import integrity, standard
from repairlens.checks.framework import Check, run_checks
from repairlens.checks.suite import Suite
from repairlens.schemas import STEP_FINDING_SCHEMA
from repairlens.sources.csv_files import publish_csv
from repairlens.sources.extracts import Extracts
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize, make_scratch_path

log = logging.getLogger(__name__)


def _run_and_publish_check(
    check: Check, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    report_dir = output_dir or make_scratch_path(spark, "reports")
    return publish_csv(
        check.run(Feeds.read(spark, data_dir)), f"{report_dir}/{check.name}"
    )


def check_unknown_operation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report steps whose operation code has no mapped name."""
    return _run_and_publish_check(
        standard.check_unknown_operation, spark, data_dir, output_dir
    )


def check_rma_portal_match(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report steps whose (serial, RMA number) pair has no match in the portal."""
    return _run_and_publish_check(
        standard.check_rma_portal_match, spark, data_dir, output_dir
    )


def check_workorder_format(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report steps whose work order is malformed or references another unit."""
    return _run_and_publish_check(
        standard.check_workorder_format, spark, data_dir, output_dir
    )


def check_repair_close_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report units that are closed in the portal but not on the shop floor."""
    return _run_and_publish_check(
        standard.check_repair_close_status, spark, data_dir, output_dir
    )


def check_missing_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report diagnosis steps with no parameter entries."""
    return _run_and_publish_check(
        standard.check_missing_parameters, spark, data_dir, output_dir
    )


def check_late_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report diagnosis steps with a parameter entry recorded after checkout."""
    return _run_and_publish_check(
        standard.check_late_parameters, spark, data_dir, output_dir
    )


def check_shipped_in_wip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report steps that remain in the shop-floor extract after their unit has shipped."""
    return _run_and_publish_check(
        standard.check_shipped_in_wip, spark, data_dir, output_dir
    )


def check_open_rma_present(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report units that are under repair in the portal but have no steps."""
    return _run_and_publish_check(
        standard.check_open_rma_present, spark, data_dir, output_dir
    )


def check_checkin_present(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report steps without a check-in. This check is not part of the daily run."""
    return _run_and_publish_check(
        standard.check_checkin_present, spark, data_dir, output_dir
    )


def check_open_rma_grace(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = period.RUN_TIME,
    grace_hours: int = 72,
) -> DataFrame:
    """Return open units with no steps whose grace period after receipt has expired."""
    check = standard.open_rma_received_by(run_time - timedelta(hours=grace_hours))
    return check.run(Feeds.read(spark, data_dir))


def check_repair_close_exempt(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed: Sequence[tuple[str, str]] = (("RMA11", "CHECKIN"),),
) -> DataFrame:
    """Return incorrectly closed units not at an allowed step (default: module replacement)."""
    return standard.repair_close_except(allowed).run(Feeds.read(spark, data_dir))


def step_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings of all seven step checks in one DataFrame."""
    return Suite().step_findings(Feeds.read(spark, data_dir))


def rma_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for portal units, using the RMA ledger's columns."""
    return Suite().rma_findings(Feeds.read(spark, data_dir))


def chosen_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("check_missing_parameters", "check_late_parameters"),
) -> DataFrame:
    """Return the findings of the named step checks a team owns (default: the parameter checks)."""
    return run_checks(
        Feeds.read(spark, data_dir), Suite().named(names), STEP_FINDING_SCHEMA
    )


def findings_as_of(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = period.PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return the findings of all eight checks as of a past cutoff."""
    return Suite().findings(Feeds.read(spark, data_dir).as_of(cutoff)).combined()


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps with a duplicate key and log the critical-error flag."""
    duplicates_df = materialize(
        integrity.find_duplicate_key_steps(Extracts.read(spark, data_dir))
    )
    is_critical = not duplicates_df.isEmpty()
    log.log(
        logging.WARNING if is_critical else logging.INFO,
        "Critical error: %s",
        is_critical,
    )
    return duplicates_df


def check_current_operation_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal units that are missing from the current-step feed."""
    return integrity.find_units_without_current_step(Feeds.read(spark, data_dir))


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.NEXT_RUN_DATE,
) -> DataFrame:
    """Return daily activity per feed, flagging days with no rows as stale."""
    return integrity.compute_daily_activity(
        Extracts.read(spark, data_dir), first_day, last_day
    )


def feed_volume_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.NEXT_RUN_DATE,
) -> DataFrame:
    """Return days on which a feed's row count was below half its baseline for that weekday."""
    activity_df = check_freshness(
        spark, data_dir, first_day=first_day, last_day=last_day
    )
    return integrity.detect_volume_drops(activity_df)
