"""Backfill historical runs from the current extracts."""

from collections.abc import Iterable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from repairlens.cases.compare import compute_case_turnover
from repairlens.cases.ledgers import SnapshotLedger
from repairlens.checks.replays import store_digest
from repairlens.checks.suite import Suite
from repairlens.session import run_concurrently
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import stage, temporary_folder


def backfill(
    feeds: Feeds,
    ledger: SnapshotLedger,
    run_dates: Iterable[date],
    cutoff_time: time,
    suite: Suite = Suite(),
) -> DataFrame:
    """Write a ledger snapshot for each run date and return counts of found, new and cleared cases.

    Each run depends only on its cutoff, not on the previous run, so all runs execute concurrently.
    Shared intermediate results are precomputed.
    """
    dates = sorted(set(run_dates))
    if not dates:
        raise ValueError("A backfill needs at least one run date")
    cutoffs = [datetime.combine(day, cutoff_time) for day in dates]

    def replay_run(cutoff: datetime) -> DataFrame:
        historical_feeds = feeds.as_of(cutoff).with_units(units_df)
        run_date = cutoff.date()
        run_suite = digest.suite_at(cutoff, suite)
        for check in run_suite.checks:
            historical_feeds.assume_hot(
                check.feed(historical_feeds), hot_keys_by_check[check.name]
            )
        ledger.save(run_suite.findings(historical_feeds), run_date)
        return ledger.load(up_to=run_date).combined()

    with temporary_folder(ledger.spark, "backfill-digest") as scratch_dir:
        # Portal units have no timestamp, so they are identical at every cutoff.
        units_df = stage(feeds.units, f"{scratch_dir}/units")
        # The latest run includes all rows of earlier runs, so its hot keys apply to every run.
        latest_feeds = feeds.as_of(cutoffs[-1]).with_units(units_df)
        hot_keys_by_check = {
            check.name: {
                dep.keys: latest_feeds.hot(check.feed(latest_feeds), dep.keys)
                for dep in check.needs
            }
            for check in suite.checks
        }
        digest = store_digest(latest_feeds, cutoffs, scratch_dir)
        snapshots = run_concurrently(
            ledger.spark, [partial(replay_run, cutoff) for cutoff in cutoffs]
        )
    return compute_case_turnover(dict(zip(dates, snapshots)), suite.labels)
