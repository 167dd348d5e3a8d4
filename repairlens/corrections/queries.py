"""Queries that propose corrections and evaluate their impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repairlens.cases.compare import compute_change_impact
from repairlens.checks.suite import Suite
from repairlens.corrections import proposals
from repairlens.plans.daily import prepare_feeds
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import make_scratch_path


def workorder_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a replacement for each malformed or unknown work order, based on portal data."""
    return proposals.propose_workorders(Feeds.read(spark, data_dir))


def stray_entry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a step for each entry with no matching step, based on the entry's timestamp."""
    return proposals.propose_steps(Feeds.read(spark, data_dir))


def correction_impact(
    spark: SparkSession, data_dir: str, *, bases: Sequence[str] = proposals.SAFE_BASES
) -> DataFrame:
    """Report, per check, the cases that the proposed corrections would resolve or uncover."""
    feeds = Feeds.read(spark, data_dir)
    suite = Suite()
    tables = proposals.build_corrected_tables(feeds, bases)
    scratch_path = make_scratch_path(spark, "corrected")
    corrected_feeds = prepare_feeds(
        spark, feeds.replacing(**tables), tables, scratch_path
    )
    before, after = (
        suite.findings(inputs).combined() for inputs in (feeds, corrected_feeds)
    )
    return compute_change_impact(before, after, suite.labels)
