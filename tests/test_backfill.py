"""Tests that a backfill aggregates each history table once and matches separate daily runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from repairlens import Feeds, Suite
from repairlens.cases.ledgers import SnapshotLedger
from repairlens.checks import standard
from repairlens.checks.evidence import step_entries
from repairlens.checks.framework import check, evidence
from repairlens.operators import skew
from repairlens.period import RUN_TIME, WEEKLY_RUN_DATES
from repairlens.plans.backfill import backfill
from repairlens.plans.queries import backfill_runs
from repairlens.schemas import STEP_KEY
from tests.support import (
    collect_multiset,
    force_key_salting,
    count_scans,
    collect_tuples,
    capture_writes,
)

DATES = WEEKLY_RUN_DATES[1:]


@evidence(STEP_KEY)
def entry_counts(feeds):
    return feeds.entries.groupBy(*STEP_KEY).agg(
        F.count("parameter_id").alias("entry_count")
    )


@check(
    "Many entries", standard.STEPS, needs=(entry_counts,), scope=standard.is_diagnosis
)
def check_few_entries(rules):
    return F.col("entry_count") > 3


@check("No entry on any step", standard.STEPS, needs=(step_entries,))
def check_any_entry(rules):
    return F.isnull("has_entries")


def test_history_tables_are_scanned_and_sampled_once_for_all_dates(
    spark, small_dir, monkeypatch
):
    sampled_dfs, df_class = [], type(spark.range(0))

    def spy_sample(df, *args, original_sample=df_class.sample, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(skew, "MIN_INPUT_BYTES", 0)
    monkeypatch.setattr(df_class, "sample", spy_sample)
    written_dfs = capture_writes(monkeypatch)
    backfill_runs(spark, small_dir, run_dates=DATES)
    for table in ("parameter_entries", "repair_status", "rma_operations"):
        assert count_scans(written_dfs, f"{table}.parquet") == 1
    assert count_scans(written_dfs, "process_steps.parquet") == 2 + 2 * len(DATES)
    assert count_scans(sampled_dfs, "process_steps.parquet") == 1


@pytest.mark.parametrize("is_large", [False, True])
def test_snapshots_match_separate_runs_with_nulls_ties_and_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, is_large
):
    suite = Suite(
        step_checks=(*Suite().step_checks, check_few_entries, check_any_entry)
    )
    feeds = Feeds.read(spark, awkward_dir)
    ledger = SnapshotLedger(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        if is_large:
            force_key_salting(patch)
        backfill(feeds, ledger, DATES, RUN_TIME.time(), suite)
    for run_date in DATES:
        expected = suite.findings(
            feeds.as_of(datetime.combine(run_date, RUN_TIME.time()))
        )
        assert collect_multiset(ledger.load(run_date).combined()) == collect_multiset(
            expected.combined()
        )


def test_empty_extracts_produce_zero_counts_for_single_date(spark, empty_dir):
    counts_df = backfill_runs(spark, empty_dir, run_dates=DATES[:1])
    expected = [(DATES[0], label, 0, 0, 0) for label in Suite().labels]
    assert sorted(collect_tuples(counts_df)) == sorted(expected)
