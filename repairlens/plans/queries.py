"""Jobs that write output and return a DataFrame describing what was written.

If ``output_dir`` is not given, each job writes to a new scratch directory on shared storage.
"""

import logging
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens import period
from repairlens.cases.compare import compute_case_aging, compute_change_impact
from repairlens.cases.findings import count_by_label
from repairlens.cases.ledgers import DatedLedger
from repairlens.checks.suite import Suite
from repairlens.operators.frames import literal_table, union_by_name
from repairlens.plans.backfill import backfill
from repairlens.plans.daily import get_snapshot_ledger
from repairlens.plans.gate import (
    DESTINATIONS,
    publish_validated_steps,
    read_validated_steps,
)
from repairlens.plans.merge import (
    merge_deliveries,
    summarize_deliveries,
    merge_and_load_feeds,
    with_merge_outcome,
)
from repairlens.plans.run_folder import RunFolder, write_reports
from repairlens.schemas import LABEL_COLUMN
from repairlens.sources.extracts import Extracts
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import make_scratch_path

log = logging.getLogger(__name__)


def _publish_reports(
    spark: SparkSession, data_dir: str, run_date: date, output_dir: str | None
) -> RunFolder:
    run_folder = RunFolder(
        spark, output_dir or make_scratch_path(spark, "reports"), run_date
    )
    suite = Suite()
    with run_folder.next_reports() as path:
        write_reports(suite.findings(Feeds.read(spark, data_dir)), suite, path)
    return run_folder


def report_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = period.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one CSV report per check and return all rows, tagged with their report name."""
    run_folder = _publish_reports(spark, data_dir, run_date, output_dir)
    return run_folder.report_rows().withColumnRenamed("check_name", "report")


def check_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = period.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one CSV report per check to the dated run folder and return row and unit counts."""
    suite = Suite()
    run_folder = _publish_reports(spark, data_dir, run_date, output_dir)
    report_paths = run_folder.report_paths()
    report_statuses = [
        {
            "check_name": check.name,
            LABEL_COLUMN: check.label,
            "written": check.name in report_paths,
        }
        for check in suite.checks
    ]
    counts = count_by_label(run_folder.report_rows(), suite.labels)
    return counts.join(literal_table(spark, report_statuses), LABEL_COLUMN).select(
        "check_name",
        LABEL_COLUMN,
        "written",
        F.col("finding_count").alias("row_count"),
        "unit_count",
    )


def accept_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = period.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save current findings as known cases without publishing them, and return counts by label.

    Run this once before the first daily run, which would otherwise report the whole backlog as new.
    """
    suite = Suite()
    ledger = get_snapshot_ledger(
        spark, output_dir or make_scratch_path(spark, "ledgers")
    )
    ledger.save(suite.findings(Feeds.read(spark, data_dir)), run_date)
    return count_by_label(ledger.load(up_to=run_date).combined(), suite.labels)


def backfill_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = period.WEEKLY_RUN_DATES,
    cutoff_time: time = period.RUN_TIME.time(),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill ledger snapshots and return the found, new and cleared case counts for each run."""
    ledger = get_snapshot_ledger(
        spark, output_dir or make_scratch_path(spark, "backfill")
    )
    return backfill(Feeds.read(spark, data_dir), ledger, run_dates, cutoff_time)


def update_dated_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = period.RUN_DATE,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Append the run's new step cases to a dated ledger and return the full ledger."""
    ledger = DatedLedger(spark, ledger_dir or make_scratch_path(spark, "dated-ledger"))
    ledger.append(Suite().step_findings(Feeds.read(spark, data_dir)), run_date)
    return ledger.load()


def dated_ledger_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger_dir: str,
    run_date: date = period.RUN_DATE,
) -> DataFrame:
    """Summarize a dated ledger's cases by age, including how many are still failing."""
    findings = Suite().step_findings(Feeds.read(spark, data_dir))
    return compute_case_aging(DatedLedger(spark, ledger_dir).load(), findings, run_date)


def merge_landed_steps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered steps into the stored step history and return the updated history."""
    target_dir = output_dir or make_scratch_path(spark, "steps")
    table = merge_deliveries(
        Extracts.read(spark, data_dir), "process_steps", target_dir
    )
    return table.read().drop("landed_at", "line_id")


def merge_landed_rmas(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered portal records by id and return every record with its merge outcome."""
    extracts = Extracts.read(spark, data_dir)
    table = merge_deliveries(
        extracts, "rma_dim", output_dir or make_scratch_path(spark, "rmas")
    )
    return with_merge_outcome(table, extracts["rma_dim"])


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merges and return record counts per delivered file, without writing anything."""
    return summarize_deliveries(Extracts.read(spark, data_dir))


def findings_after_delivery(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered steps, entries and portal records, and run all checks on the result."""
    target_dir = output_dir or make_scratch_path(spark, "merged")
    scratch_dir = make_scratch_path(spark, "extracts")
    feeds = merge_and_load_feeds(Feeds.read(spark, data_dir), target_dir, scratch_dir)
    return Suite().findings(feeds.with_units_stored(f"{scratch_dir}/units")).combined()


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into a copy and report the cases opened and cleared per check."""
    baseline_findings = Suite().findings(Feeds.read(spark, data_dir)).combined()
    return compute_change_impact(
        baseline_findings, findings_after_delivery(spark, data_dir), Suite().labels
    )


def publish_trusted_steps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated valid steps and quarantine the rest with their failure reasons."""
    target_dir = output_dir or make_scratch_path(spark, "gated-steps")
    result = publish_validated_steps(Feeds.read(spark, data_dir), target_dir)
    log.log(
        logging.WARNING if result.critical_error else logging.INFO,
        "Published: %s",
        result,
    )
    return union_by_name(
        read_validated_steps(spark, target_dir, destination)
        for destination in DESTINATIONS
    )
