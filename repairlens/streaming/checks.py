"""Streaming data quality checks on process steps."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repairlens.cases.ledgers import DatedLedger
from repairlens.checks import standard
from repairlens.checks.evidence import step_entries
from repairlens.checks.framework import Check, get_required_evidence, run_checks
from repairlens.checks.suite import Suite
from repairlens.operators.frames import union_by_name
from repairlens.operators.inequality import inequality_join
from repairlens.operators.joins import prune_to_batch, without_match
from repairlens.rules import Rules
from repairlens.schemas import STEP_FINDING_SCHEMA, STEP_KEY
from repairlens.session import run_concurrently
from repairlens.sources.feeds import Feeds, with_clean_serial
from repairlens.storage.scratch import make_scratch_path, stage
from repairlens.storage.tables import BatchTable
from repairlens.streaming.runner import StreamJob

# The daily step history checks, and the subset that does not depend on parameter entries and can
# therefore be evaluated as soon as a step arrives.
STEP_HISTORY_CHECKS = Suite().history_checks
ARRIVAL_CHECKS = tuple(
    check for check in STEP_HISTORY_CHECKS if step_entries not in check.needs
)


def _build_batch_checker(
    spark: SparkSession, static_feeds: Feeds, checks: Sequence[Check]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that maps raw steps to findings. Static evidence is staged once up front."""
    evidence = get_required_evidence(checks)
    tasks = [
        partial(stage, item.build(static_feeds), make_scratch_path(spark, "evidence"))
        for item in evidence
    ]
    staged_tables = dict(zip(evidence, run_concurrently(spark, tasks)))

    def check_batch(raw_steps: DataFrame) -> DataFrame:
        feeds = static_feeds.replacing(process_steps=raw_steps)
        tables = {
            item: prune_to_batch(df, feeds.steps, item.keys)
            for item, df in staged_tables.items()
        }
        return run_checks(feeds, checks, STEP_FINDING_SCHEMA, tables)

    return check_batch


def step_findings(
    raw_steps: DataFrame,
    static_feeds: Feeds,
    folder: str,
    checks: Sequence[Check] = ARRIVAL_CHECKS,
) -> StreamJob:
    """Build a job that appends each micro-batch's findings to a table exactly once."""
    spark = raw_steps.sparkSession
    check_batch = _build_batch_checker(spark, static_feeds, checks)
    table = BatchTable(spark, f"{folder}/table", STEP_FINDING_SCHEMA)
    writer = raw_steps.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append(check_batch(batch_df), batch_id)
    )
    return StreamJob(spark, folder, writer, table.read)


def case_ledger(
    raw_steps: DataFrame,
    static_feeds: Feeds,
    ledger: DatedLedger,
    get_run_date: Callable[[], date],
    folder: str,
    checks: Sequence[Check] = STEP_HISTORY_CHECKS,
) -> StreamJob:
    """Build a job that adds each new case to a ledger once, dated per batch by ``get_run_date``.

    Cases are deduplicated against the ledger itself, so replaying a batch is idempotent.
    """
    spark = raw_steps.sparkSession
    check_batch = _build_batch_checker(spark, static_feeds, checks)
    writer = raw_steps.writeStream.foreachBatch(
        lambda batch_df, _: ledger.append(
            check_batch(batch_df).distinct(), get_run_date(), batch_df
        )
    )
    return StreamJob(spark, folder, writer, ledger.load)


def _join_late_entries(steps: DataFrame, entries: DataFrame) -> DataFrame:
    steps = steps.select(*STEP_KEY, "step_id", "datetime_checkout").dropna()
    entries = entries.select(*STEP_KEY, "parameter_id", "datetime_script").dropna()
    return inequality_join(
        steps, "datetime_checkout", entries, "datetime_script", STEP_KEY
    )


def build_late_entries_job(
    raw_steps: DataFrame, raw_entries: DataFrame, rules: Rules, folder: str
) -> StreamJob:
    """Build a job that stores entries made after their diagnosis checkout, in any arrival order.

    Either side may be arbitrarily late, so both must be retained indefinitely. A stream-stream join
    would hold every row in its state store, where a hot key cannot be split. This job writes them
    to a narrow Parquet table instead, and each micro-batch prunes the scan by its serial numbers.
    """
    spark = raw_steps.sparkSession
    steps = with_clean_serial(raw_steps.where(standard.is_diagnosis(rules)))
    events_df = union_by_name([steps, with_clean_serial(raw_entries)]).select(
        "step_id", "parameter_id", *STEP_KEY, "datetime_checkout", "datetime_script"
    )
    sort_columns = [*STEP_KEY, "step_id", "parameter_id"]
    events_table = BatchTable(spark, f"{folder}/seen", events_df.schema, sort_columns)
    output_table = BatchTable(spark, f"{folder}/table", events_df.schema, sort_columns)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_df, batch_id)
        new_df = events_table.read(range(batch_id, batch_id + 1))
        prior_batch_ids = range(batch_id)
        prior_df = prune_to_batch(events_table.read(prior_batch_ids), new_df, STEP_KEY)
        matches_df = _join_late_entries(union_by_name([prior_df, new_df]), new_df)
        if prior_batch_ids:
            candidates_df = union_by_name(
                [matches_df, _join_late_entries(new_df, prior_df)]
            ).distinct()
            existing_df = prune_to_batch(
                output_table.read(prior_batch_ids), new_df, STEP_KEY
            )
            matches_df = without_match(candidates_df, existing_df, events_df.columns)
        output_table.append(matches_df, batch_id)

    return StreamJob(
        spark, folder, events_df.writeStream.foreachBatch(join_batch), output_table.read
    )
