"""Queries that summarize and preview the findings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repairlens import period
from repairlens.cases import compare, findings
from repairlens.cases.ledgers import with_file_date
from repairlens.checks.queries import rma_findings, step_findings
from repairlens.checks.suite import Suite
from repairlens.operators.preview import first_rows, sample_rows
from repairlens.schemas import LABEL_COLUMN, STEP_FINDING_SCHEMA, UNIT_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize


def _compute_all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Suite().findings(Feeds.read(spark, data_dir)).combined()


def group_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failing step with all of its failure labels."""
    return findings.aggregate_labels(step_findings(spark, data_dir), Suite().labels)


def count_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and units flagged by each check."""
    return findings.count_by_label(
        _compute_all_findings(spark, data_dir), Suite().labels
    )


def fetch_limit(
    spark: SparkSession, data_dir: str, *, limit: int | None = 100
) -> DataFrame:
    """Return the first ``limit`` step findings in deterministic order; 0 returns all rows."""
    return first_rows(step_findings(spark, data_dir), limit)


def fetch_sample(
    spark: SparkSession, data_dir: str, *, size: int | None = 200, seed: int = 7
) -> DataFrame:
    """Return a reproducible random sample of step findings for manual review."""
    return sample_rows(step_findings(spark, data_dir), size, seed)


def case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct step cases with a stable key that tickets can reference across runs."""
    return findings.with_case_keys(step_findings(spark, data_dir))


def rma_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct RMA cases with a stable key that tickets can reference across runs."""
    return findings.with_case_keys(rma_findings(spark, data_dir))


def dated_findings(
    spark: SparkSession, data_dir: str, *, run_date: date = period.RUN_DATE
) -> DataFrame:
    """Return all findings with the run date, ready to append to an external warehouse table."""
    return with_file_date(_compute_all_findings(spark, data_dir), run_date)


def unit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the findings of both grains on their common columns: the unit key and the label."""
    common_schema = StructType(
        [STEP_FINDING_SCHEMA[name] for name in (*UNIT_KEY, LABEL_COLUMN)]
    )
    return findings.union_findings(
        Suite().findings(Feeds.read(spark, data_dir)), common_schema
    )


def worst_rmas(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return each check's top RMAs by flagged units, where one correction would clear the most."""
    return findings.rank_rmas(_compute_all_findings(spark, data_dir), places)


def case_changes(
    spark: SparkSession, data_dir: str, *, since: datetime = period.PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return the step cases opened, cleared or changed since the given timestamp."""
    feeds = Feeds.read(spark, data_dir)
    suite = Suite()
    return compare.case_changes(
        suite.step_findings(feeds.as_of(since)), suite.step_findings(feeds)
    )


def new_step_cases(
    spark: SparkSession, data_dir: str, *, since: datetime = period.PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return step cases that did not exist as of ``since``; no stored ledger is required."""
    feeds = Feeds.read(spark, data_dir)
    suite = Suite()
    current_findings = materialize(suite.step_findings(feeds))
    return compare.new_cases(current_findings, suite.step_findings(feeds.as_of(since)))


def new_rma_cases(
    spark: SparkSession, data_dir: str, *, since: datetime = period.PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return RMA cases that did not exist as of ``since``; no stored ledger is required."""
    feeds = Feeds.read(spark, data_dir)
    suite = Suite()
    current_findings = materialize(suite.rma_findings(feeds))
    return compare.new_cases(current_findings, suite.rma_findings(feeds.as_of(since)))
