"""Daily batch job: validate the extracts, report findings and publish new cases."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.cases.compare import compute_case_turnover, new_cases
from repairlens.cases.findings import GRAIN_SCHEMAS, Findings
from repairlens.cases.ledgers import (
    DatedLedger,
    SnapshotLedger,
    add_parquet_copy,
    write_findings,
)
from repairlens.checks.integrity import has_critical_error
from repairlens.checks.suite import Suite
from repairlens.functions.predicates import holds
from repairlens.plans.merge import merge_and_load_feeds
from repairlens.plans.run_folder import RunFolder, write_reports
from repairlens.rules import Rules
from repairlens.schemas import DELIVERED_FEEDS, EXTRACT_SCHEMAS, LABEL_COLUMN
from repairlens.session import run_concurrently
from repairlens.sources.csv_files import CsvOptions
from repairlens.sources.extracts import STEP_TABLES, is_parquet
from repairlens.sources.feeds import Feeds
from repairlens.storage import versions
from repairlens.storage.scratch import stage, stage_tables, temporary_folder

log = logging.getLogger(__name__)

_MULTI_SCAN_TABLES = (*STEP_TABLES, "rma_dim", "serialship", "repair_status")


@dataclass(frozen=True)
class RunResult:
    """The output location and check results of a completed run."""

    output: RunFolder
    critical_error: bool
    finding_counts: Mapping[str, int]


def get_snapshot_ledger(spark: SparkSession, output_dir: str) -> SnapshotLedger:
    """Return the snapshot ledger of known cases shared by all runs in ``output_dir``."""
    return SnapshotLedger(spark, f"{output_dir}/ledgers")


def get_dated_ledger(spark: SparkSession, output_dir: str) -> DatedLedger:
    """Return the cumulative ledger of step cases in ``output_dir``."""
    return DatedLedger(spark, f"{output_dir}/step_ledger")


def run_history(
    spark: SparkSession, output_dir: str, suite: Suite = Suite()
) -> DataFrame:
    """Count found, new and cleared cases per check for each completed run in ``output_dir``."""
    ledger = get_snapshot_ledger(spark, output_dir)
    dates = ledger.run_dates()
    if not dates:
        raise FileNotFoundError(f"No run has finished in {output_dir}")
    snapshots = run_concurrently(spark, [partial(ledger.load, day) for day in dates])
    return compute_case_turnover(
        dict(zip(dates, map(Findings.combined, snapshots))), suite.labels
    )


def superseded_output(spark: SparkSession, output_dir: str) -> list[str]:
    """List unused folders left by interrupted runs or reruns, which are safe to delete."""
    patterns = (
        f"{output_dir}/*/{{reports,new_cases}}",
        f"{get_snapshot_ledger(spark, output_dir).folder}/*",
    )
    return [
        path
        for pattern in patterns
        for path in versions.list_superseded_versions(spark, pattern)
    ]


def prepare_feeds(
    spark: SparkSession,
    feeds: Feeds,
    expensive_tables: Collection[str],
    scratch_dir: str,
) -> Feeds:
    """Open all extracts to fail fast on a missing file or column before any check runs.

    Any ``expensive_tables`` that the checks scan multiple times are staged as Parquet.
    """

    def load_extract(name: str) -> DataFrame:
        df = feeds.extracts[name]
        if name in _MULTI_SCAN_TABLES and name in expensive_tables:
            return stage(df, f"{scratch_dir}/{name}")
        return df

    tables = run_concurrently(
        spark, [partial(load_extract, name) for name in EXTRACT_SCHEMAS]
    )
    return feeds.replacing(**dict(zip(EXTRACT_SCHEMAS, tables))).with_units_stored(
        f"{scratch_dir}/units"
    )


def _stage_findings(feeds: Feeds, suite: Suite, folder: str) -> Findings:
    """Run all checks in one job so that the evidence shared by both grains is computed once."""
    return Findings(
        *stage_tables(dict(zip(GRAIN_SCHEMAS, suite.findings(feeds))), folder)
    )


def _count_findings(findings: Findings, suite: Suite) -> dict[str, int]:
    counts_by_label = dict(findings.combined().groupBy(LABEL_COLUMN).count().collect())
    return {check.name: counts_by_label.get(check.label, 0) for check in suite.checks}


def _load_known_findings(
    spark: SparkSession, output_dir: str, run_date: date, growing_ledger: bool
) -> Findings:
    known_findings = get_snapshot_ledger(spark, output_dir).load(
        run_date - timedelta(days=1), prefer_typed=True
    )
    if not growing_ledger:
        return known_findings
    is_earlier = ~holds(F.col("file_date") >= F.lit(run_date))
    steps_df = (
        get_dated_ledger(spark, output_dir).load().where(is_earlier).drop("file_date")
    )
    return Findings(steps_df, known_findings.rmas)


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    *,
    rules: Rules | None = None,
    suite: Suite = Suite(),
    csv: CsvOptions | None = None,
    merged_dir: str | None = None,
    growing_ledger: bool = False,
    progress: Callable[[str], None] = log.info,
) -> RunResult:
    """Run all checks on the extracts in ``input_dir`` and publish the reports and new cases.

    Known cases come from the latest completed run before ``run_date``. Outputs are published only
    after all writes succeed, and the ledgers are published last. The job is therefore idempotent:
    a rerun produces the same cases, even after an interruption at any point. Duplicate step keys
    set the critical-error flag but do not abort the run.

    If ``merged_dir`` is set, the delivered files in ``input_dir`` are first upserted into the
    extract tables stored in ``merged_dir``, and the checks run on those tables.

    If ``growing_ledger`` is set, a step case is known if any earlier run found it, even if it has
    since cleared, and new step cases are appended to a cumulative ledger under the run date.
    """
    output = RunFolder(spark, output_dir, run_date)
    ledger = get_snapshot_ledger(spark, output_dir)

    def on_ledger_written(grain: str) -> None:
        progress(f"Wrote the ledger of {grain}")

    with temporary_folder(spark, "daily-run") as scratch_dir:
        feeds = Feeds.read(spark, input_dir, rules, csv)
        expensive_tables = [
            name for name in EXTRACT_SCHEMAS if not is_parquet(spark, input_dir, name)
        ]
        if merged_dir:
            feeds = merge_and_load_feeds(feeds, merged_dir, f"{scratch_dir}/merged")
            expensive_tables = [
                name for name in expensive_tables if name not in DELIVERED_FEEDS
            ]
        feeds = prepare_feeds(spark, feeds, expensive_tables, scratch_dir)
        findings, critical_error, known_findings = run_concurrently(
            spark,
            [
                lambda: _stage_findings(feeds, suite, f"{scratch_dir}/findings"),
                lambda: has_critical_error(feeds),
                lambda: _load_known_findings(
                    spark, output_dir, run_date, growing_ledger
                ),
            ],
        )
        if critical_error:
            log.warning(
                "Critical error: some steps share a serial, trans_seq and sn_attr_code"
            )
        progress("Ran the checks")

        new_findings = Findings(*map(new_cases, findings, known_findings))
        with (
            ledger.next_snapshot(run_date) as ledger_path,
            output.next_new_cases() as cases_path,
            output.next_reports() as reports_path,
        ):
            finding_counts, *_ = run_concurrently(
                spark,
                [
                    lambda: _count_findings(findings, suite),
                    lambda: write_reports(findings, suite, reports_path),
                    lambda: write_findings(new_findings, cases_path),
                    lambda: write_findings(findings, ledger_path, on_ledger_written),
                ],
            )
            add_parquet_copy(findings, f"{scratch_dir}/findings", ledger_path)
        if growing_ledger:
            # These have already been compared against the cases from all earlier dates.
            new_steps_df = output.new_cases().steps
            get_dated_ledger(spark, output_dir).append(
                new_steps_df, run_date, since=run_date
            )
    progress("Published the reports, the new cases and the ledgers")
    return RunResult(output, critical_error, finding_counts)
