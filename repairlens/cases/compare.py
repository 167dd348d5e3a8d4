"""Compare findings with known cases.

A case is identified by the entire finding row, using null-safe equality. A step whose checkout was
populated since the last run therefore counts as a new case.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.keys import row_key
from repairlens.operators.frames import (
    conform_to_schema,
    literal_table,
    estimate_input_bytes,
    record,
    explode_records,
    union_by_name,
)
from repairlens.operators.joins import without_match, dense_anti_join
from repairlens.operators.skew import HotKeyHashes, find_hot_keys, is_large
from repairlens.schemas import LABEL_COLUMN

log = logging.getLogger(__name__)

# With 128 bits, the probability of any hash collision among a billion cases is below 1 in 10**20.
_CASE_KEY_BYTES = 16
# Each run in a batch adds a count column to every case.
_RUNS_PER_BATCH = 8


class Guard(StrEnum):
    """The guard condition that determined the result of :func:`guarded_new_cases`."""

    EMPTY_BATCH = "the batch is empty"
    EMPTY_LEDGER = "the ledger is empty, so every case is new"
    LABELS_DIFFER = "the ledger holds other checks' labels, so nothing is reported"
    NONE = "batch and ledger were compared row by row"


class GuardedCases(NamedTuple):
    """New cases and the guard condition that applied."""

    rows: DataFrame
    guard: Guard


def new_cases(
    findings: DataFrame,
    known: DataFrame,
    ignore: Sequence[str] = (),
    hot: HotKeyHashes | None = None,
) -> DataFrame:
    """Anti-join findings to known cases on all columns except ``ignore``, preserving duplicates.

    Unless ``hot`` is provided, the findings are sampled for hot keys, so materialize them first.
    In that mode, two large tables are joined on the first 128 bits of their SHA-256 case keys.
    """
    cases = findings.drop(*ignore)
    join_keys = cases.columns
    if not estimate_input_bytes(known):
        # Spark optimizes away a join with an empty table, so salting is unnecessary.
        hot = ()
    if hot is None and is_large(findings) and is_large(known):
        case_hash = F.unhex(
            F.substring(row_key(join_keys), 1, 2 * _CASE_KEY_BYTES)
        ).alias("_case")
        hashed = findings.select("*", case_hash)
        known_hashes = conform_to_schema(known, cases.schema).select(case_hash)
        unmatched = dense_anti_join(
            hashed, known_hashes, ["_case"], find_hot_keys(hashed, ["_case"])
        )
        return unmatched.drop("_case")
    return without_match(
        findings,
        known,
        join_keys,
        find_hot_keys(findings, join_keys) if hot is None else hot,
    )


def _count_before_and_after(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the rows in ``before`` and ``after``, grouped by ``columns``."""
    combined = union_by_name(
        df.select(*columns, F.lit(is_after).alias("is_after"))
        for df, is_after in ((before, False), (after, True))
    )
    return combined.groupBy(*columns).agg(
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    )


def compare_labels(findings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report whether each label occurs in the findings and the ledger, and flag mismatches."""
    in_ledger = F.col("before") > 0
    in_findings = F.col("after") > 0
    return _count_before_and_after(ledger, findings, [LABEL_COLUMN]).select(
        LABEL_COLUMN,
        in_findings.alias("in_findings"),
        in_ledger.alias("in_ledger"),
        (in_findings != in_ledger).alias("differs"),
    )


def _apply_guards(
    batch: DataFrame, ledger: DataFrame, ignore: Sequence[str]
) -> GuardedCases:
    if batch.isEmpty():
        return GuardedCases(batch, Guard.EMPTY_BATCH)
    if ledger.isEmpty():
        return GuardedCases(batch, Guard.EMPTY_LEDGER)
    batch_cols, ledger_cols = (set(df.columns) - set(ignore) for df in (batch, ledger))
    if batch_cols != ledger_cols:
        raise ValueError(
            f"The batch does not fit the ledger: extra columns {sorted(batch_cols - ledger_cols)}, "
            f"missing columns {sorted(ledger_cols - batch_cols)}"
        )
    if not compare_labels(batch, ledger).where("differs").isEmpty():
        return GuardedCases(batch.limit(0), Guard.LABELS_DIFFER)
    return GuardedCases(new_cases(batch, ledger, ignore), Guard.NONE)


def guarded_new_cases(
    batch: DataFrame, ledger: DataFrame, ignore: Sequence[str] = ()
) -> GuardedCases:
    """Run :func:`new_cases` with guards against comparing a batch with the wrong ledger.

    The guards trigger Spark actions on both inputs, so pass stored or materialized DataFrames.
    """
    result = _apply_guards(batch, ledger, ignore)
    log.info("New cases: %s", result.guard)
    return result


def guarded_dated_cases(batch: DataFrame, ledger: DataFrame) -> GuardedCases:
    """Run :func:`guarded_new_cases` against a dated ledger, ignoring ``file_date``.

    The batch is projected to the ledger's columns first, so it may include evidence columns.
    """
    columns = [name for name in ledger.columns if name in batch.columns]
    return guarded_new_cases(batch.select(*columns), ledger, ignore=["file_date"])


def case_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify differences per step and label as ``opened``, ``cleared`` or ``changed``."""
    per_step = (
        _count_before_and_after(before, after, after.columns)
        .groupBy("step_id", LABEL_COLUMN)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.bool_or(F.least("before", "after") == 0).alias("differs"),
        )
    )
    outcome = (
        F.when(F.col("rows_before") == 0, "opened")
        .when(F.col("rows_after") == 0, "cleared")
        .otherwise("changed")
    )
    return per_step.where("differs").select(
        "step_id", LABEL_COLUMN, outcome.alias("outcome"), "rows_before", "rows_after"
    )


def _summarize_turnover(
    case_counts: DataFrame, expected_groups: DataFrame
) -> DataFrame:
    """Aggregate per-case ``before`` and ``after`` counts, zero-filling missing expected groups."""
    before, after = F.col("before"), F.col("after")
    return (
        union_by_name([case_counts, expected_groups])
        .groupBy(*expected_groups.columns)
        .agg(
            F.zeroifnull(F.sum(after)).alias("found_rows"),
            F.zeroifnull(F.sum(F.when(before == 0, after))).alias("new_rows"),
            F.zeroifnull(F.sum(F.when(after == 0, before))).alias("cleared_rows"),
        )
    )


def compute_change_impact(
    before: DataFrame, after: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Count the total, new and cleared findings per label after a data change."""
    expected_labels = literal_table(
        after.sparkSession, [{LABEL_COLUMN: label} for label in labels]
    )
    return _summarize_turnover(
        _count_before_and_after(before, after, after.columns), expected_labels
    )


def _count_cases_by_run(
    previous: DataFrame, runs: Mapping[date, DataFrame]
) -> DataFrame:
    """Count each case's rows in every run (``after``) and in the preceding run (``before``)."""
    inputs = [previous, *runs.values()]
    tagged = union_by_name(
        df.withColumn("_run", F.lit(i)) for i, df in enumerate(inputs)
    )
    counts = [
        F.count_if(F.col("_run") == i).alias(f"_rows_{i}") for i in range(len(inputs))
    ]
    pairs = explode_records(
        record(run_date=day, before=F.col(f"_rows_{i}"), after=F.col(f"_rows_{i + 1}"))
        for i, day in enumerate(runs)
    )
    return tagged.groupBy(*previous.columns).agg(*counts).select(LABEL_COLUMN, pairs)


def compute_case_turnover(
    runs: Mapping[date, DataFrame], labels: Sequence[str]
) -> DataFrame:
    """Count findings per run and label, along with those new or cleared since the previous run.

    Each batch of consecutive runs is compared in one shuffle that includes each run's cases once.
    """
    dates = sorted(runs)
    first_run = runs[dates[0]]
    case_counts = union_by_name(
        _count_cases_by_run(
            runs[dates[start - 1]] if start else first_run.limit(0),
            {day: runs[day] for day in dates[start : start + _RUNS_PER_BATCH]},
        )
        for start in range(0, len(dates), _RUNS_PER_BATCH)
    )
    expected_groups = literal_table(
        first_run.sparkSession, [{"run_date": day} for day in dates]
    ).withColumn(LABEL_COLUMN, F.explode(F.lit(list(labels))))
    return _summarize_turnover(case_counts, expected_groups)


def compute_case_aging(
    ledger: DataFrame, findings: DataFrame, as_of_date: date
) -> DataFrame:
    """Count a dated ledger's open and cleared cases by label and first-seen date."""
    combined = union_by_name([ledger, findings.withColumn("is_open", F.lit(True))])
    cases = combined.groupBy(*findings.columns).agg(
        F.min("file_date").alias("file_date"), (F.count("is_open") > 0).alias("is_open")
    )
    return (
        cases.where(F.isnotnull("file_date"))
        .groupBy(LABEL_COLUMN, "file_date")
        .agg(
            F.datediff(F.lit(as_of_date), "file_date").alias("age_days"),
            F.count_if("is_open").alias("open_cases"),
            F.count_if(~F.col("is_open")).alias("cleared_cases"),
        )
    )
