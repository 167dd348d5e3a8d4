"""Replay checks at multiple cutoffs without re-aggregating the full history for each one.

The standard evidence depends on a small subset of rows: each unit's first step, each step's latest
entry, and each portal record's latest status and shipments. These are staged once for all cutoffs.
Other evidence may depend on any row, so it still reads the full extracts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.checks import evidence
from repairlens.checks.framework import Check, Evidence
from repairlens.checks.standard import STEPS, is_diagnosis
from repairlens.checks.suite import Suite
from repairlens.functions.times import timestamp_literal
from repairlens.history.lookups import EVENT_ORDER
from repairlens.operators.joins import split_by_bloom_filter
from repairlens.operators.latest import latest_per_key
from repairlens.operators.skew import is_large
from repairlens.schemas import RECORD_KEY, STEP_KEY
from repairlens.session import run_concurrently
from repairlens.sources.extracts import row_timestamp
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import stage

_PORTAL_EVIDENCE = (
    evidence.portal_units,
    evidence.repair_statuses,
    evidence.closed_units,
)


def _first_visible_run(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the index of the first run that includes a row, or null for undated rows (in every run)."""
    runs = enumerate(sorted(cutoffs))
    return F.coalesce(
        *[
            F.when(F.col(timestamp_col) < timestamp_literal(cutoff), i)
            for i, cutoff in runs
        ]
    )


def _get_earliest_steps(feeds: Feeds) -> DataFrame:
    """Return the earliest check-in per serial and work order, plus one null check-in row if any exist."""
    steps = feeds.extracts["process_steps"]
    time_cols = ("datetime_checkin", "datetime_checkout")
    per_order = steps.groupBy("serial_no", "workorder", F.isnull("datetime_checkin"))
    earliest = per_order.agg(*[F.min(name).alias(name) for name in time_cols])
    return earliest.select("serial_no", "workorder", *time_cols)


def _get_latest_entries(feeds: Feeds, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the latest entry timestamp per step in each interval between cutoffs."""
    entries = feeds.entries
    if is_large(entries):
        entries = split_by_bloom_filter(entries, feeds.steps, STEP_KEY)[0]
    per_run = entries.groupBy(*STEP_KEY, _first_visible_run("datetime_script", cutoffs))
    return per_run.agg(F.max("datetime_script").alias("datetime_script")).select(
        F.col("serial_number").alias("serial_no"), "trans_seq", "datetime_script"
    )


def _get_latest_statuses(feeds: Feeds, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the latest repair event per portal record in each interval between cutoffs."""
    events = feeds.extracts["repair_status"]
    timestamped = events.withColumn("status_at", row_timestamp("repair_status"))
    per_run = timestamped.withColumn("_run", _first_visible_run("status_at", cutoffs))
    return latest_per_key(per_run, [*RECORD_KEY, "_run"], EVENT_ORDER).select(
        *events.columns
    )


def _bind_evidence(feeds: Feeds, *items: Evidence) -> dict[Evidence, Evidence]:
    return {
        item: Evidence(item.keys, lambda _, bound=item: bound.summarize(feeds))
        for item in items
    }


@dataclass(frozen=True)
class Digest:
    """Feeds reduced to the rows needed to compute the standard evidence at a set of cutoffs.

    ``arrivals`` contains the earliest steps of every unit. ``events`` contains the diagnosis steps,
    their latest entries, and the portal's shipments and latest repair statuses.
    """

    arrivals: Feeds
    events: Feeds
    units: DataFrame

    def suite_at(self, cutoff: datetime, suite: Suite) -> Suite:
        """Return the suite for one of the digest's cutoffs, reading from the digest where possible."""
        arrivals = self.arrivals.as_of(cutoff)
        events = self.events.as_of(cutoff).with_units(self.units)
        shared_overrides = _bind_evidence(events, *_PORTAL_EVIDENCE)
        shared_overrides |= _bind_evidence(arrivals, evidence.floor_units)
        diagnosis_overrides = shared_overrides | _bind_evidence(
            events, evidence.step_entries
        )

        def get_diagnosis_steps(_: Feeds) -> DataFrame:
            return events.named_steps

        def rebind_check(check: Check) -> Check:
            overrides = shared_overrides
            if check.feed == STEPS and check.scope == is_diagnosis:
                check, overrides = (
                    replace(check, feed=get_diagnosis_steps),
                    diagnosis_overrides,
                )
            elif check.feed == STEPS and check.needs == (evidence.portal_units,):
                check = replace(check, keys_from=lambda _: arrivals.steps)
            return replace(
                check, needs=tuple(overrides.get(item, item) for item in check.needs)
            )

        return reduce(Suite.replacing, map(rebind_check, suite.checks), suite)


def store_digest(feeds: Feeds, cutoffs: Sequence[datetime], staging_dir: str) -> Digest:
    """Stage the digest for the given cutoffs. ``feeds`` must already be filtered to the latest cutoff."""

    def stored(**tables: DataFrame) -> dict[str, DataFrame]:
        writes = [
            partial(stage, df, f"{staging_dir}/{name}") for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(feeds.steps.sparkSession, writes)))

    is_shipment = F.col("process_status") == feeds.rules.shipped
    tables = stored(
        first_steps=_get_earliest_steps(feeds),
        process_steps=feeds.extracts["process_steps"].where(is_diagnosis(feeds.rules)),
        rma_operations=feeds.extracts["rma_operations"].where(is_shipment),
        repair_status=_get_latest_statuses(feeds, cutoffs),
    )
    arrivals = feeds.replacing(process_steps=tables.pop("first_steps"))
    tables |= stored(
        parameter_entries=_get_latest_entries(feeds.replacing(**tables), cutoffs)
    )
    return Digest(arrivals, feeds.replacing(**tables), feeds.units)
