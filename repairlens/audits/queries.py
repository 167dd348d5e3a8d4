"""Queries that profile the extracts and explain the findings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repairlens import period
from repairlens.audits import estimates, profiles, rates, routines, steps, units
from repairlens.operators.frames import union_by_name
from repairlens.schemas import EXTRACT_SCHEMAS
from repairlens.sources.extracts import Extracts, read_table
from repairlens.sources.feeds import Feeds


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in the eight extracts."""
    return union_by_name(
        profiles.profile_columns(read_table(spark, data_dir, t), t)
        for t in EXTRACT_SCHEMAS
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and conflicts in each extract's id or lookup key, which cause join fan-out."""
    return union_by_name(
        profiles.audit_key_uniqueness(read_table(spark, data_dir, t), t)
        for t in EXTRACT_SCHEMAS
    )


def value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each code column, showing whether those the checks require are present."""
    return profiles.value_domain(Feeds.read(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching row in the referenced extract."""
    return profiles.orphan_references(Feeds.read(spark, data_dir))


def workorder_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the formats of non-numeric work order suffixes, with counts and an example of each."""
    return profiles.workorder_shapes(read_table(spark, data_dir, "process_steps"))


def repair_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month whether repair event times are present, parseable and in range."""
    return profiles.profile_event_times(read_table(spark, data_dir, "repair_status"))


def parameter_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable values and outliers in mostly numeric parameters."""
    return profiles.find_suspect_values(
        read_table(spark, data_dir, "parameter_entries")
    )


def unit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shop-floor and portal records, returning one row per unit."""
    return units.reconcile_units(Feeds.read(spark, data_dir))


def portal_mismatch_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each unmatched unit was not found in the portal, to identify who owns the fix."""
    return units.classify_mismatches(Feeds.read(spark, data_dir))


def serial_match_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest portal serial for each mistyped shop-floor serial."""
    return units.suggest_serials(Feeds.read(spark, data_dir), max_distance)


def current_operation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units for which the current-step feed is inconsistent with the step history."""
    return units.detect_current_step_drift(Feeds.read(spark, data_dir))


def mixed_up_serial_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serials linked by swapped work orders so that each group can be fixed together."""
    return units.group_cross_referenced_serials(Feeds.read(spark, data_dir).steps)


def unmapped_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped operation codes with usage statistics and a suggested name."""
    return steps.unmapped_operations(Feeds.read(spark, data_dir))


def steps_after_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that were left open or worked on after their unit had shipped."""
    return steps.steps_after_shipment(Feeds.read(spark, data_dir))


def step_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each serial's step sequence."""
    return steps.find_sequence_faults(Feeds.read(spark, data_dir).steps)


def diagnosis_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis step's latest symptom, cause, remedy and verdict (null if missing)."""
    return steps.diagnosis_sheet(Feeds.read(spark, data_dir))


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of steps that fail a check, by month and operation, with subtotals."""
    return rates.failure_rates(Feeds.read(spark, data_dir))


def failure_hotspots(
    spark: SparkSession, data_dir: str, *, min_lift: float = 1.5, min_score: float = 4.0
) -> DataFrame:
    """Find the operations, unit types and time periods where a check's failures are concentrated."""
    return rates.failure_hotspots(Feeds.read(spark, data_dir), min_lift, min_score)


def omitted_parameters(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.8
) -> DataFrame:
    """Find parameters usually recorded for an operation but missing from a partly populated step."""
    return routines.omitted_parameters(Feeds.read(spark, data_dir), min_share)


def unusual_routes(
    spark: SparkSession, data_dir: str, *, max_share: float = 0.01
) -> DataFrame:
    """Find rare transitions between operations, which suggest a missing step or a wrong code."""
    return routines.find_rare_transitions(Feeds.read(spark, data_dir).steps, max_share)


def parameter_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = period.PREVIOUS_RUN_TIME,
    false_alarm_rate: float = 0.001,
) -> DataFrame:
    """Detect recent drift in each parameter's numeric values, e.g. after a gauge or unit change."""
    entries_df = read_table(spark, data_dir, "parameter_entries")
    return routines.detect_value_drift(entries_df, since, false_alarm_rate)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct serial and step counts per shop-floor feed and month."""
    return estimates.estimate_key_counts(Extracts.read(spark, data_dir))


def approx_serial_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the serial overlap of each pair of extracts to catch mismatched exports early."""
    return estimates.estimate_serial_overlap(Extracts.read(spark, data_dir))


def approx_entry_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles for late parameter entries."""
    return estimates.estimate_entry_delays(Feeds.read(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find suspiciously frequent keys in a feed, such as placeholder serials and blanket RMAs."""
    return estimates.find_frequent_keys(Feeds.read(spark, data_dir), share)
