"""Verify that every query with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from repairlens.audits import sql as audits
from repairlens.cases import sql as cases
from repairlens.catalog import discover_queries
from repairlens.checks import sql as checks
from repairlens.corrections import sql as corrections
from repairlens.history import sql as history
from repairlens.plans import sql as plans
from repairlens.probes import sql as probes
from repairlens.sources import sql as sources
from repairlens.streaming import sql as streaming
from tests.support import assert_matches_sql, assert_same_rows, force_key_salting

QUERIES = discover_queries()
REFERENCE_SQL = {
    "load_process": sources.NAMED_STEPS_SQL,
    "load_current_operation": sources.NAMED_CURRENT_STEPS_SQL,
    "load_parameter": sources.ENTRIES_SQL,
    "load_rma_data": sources.UNITS_SQL,
    "load_rma_operations": sources.LOGISTICS_SQL,
    "load_repair_status": sources.REPAIRS_SQL,
    "export_table": sources.RAW_STEPS_SQL,
    "scan_csv_typed": sources.TYPED_STEP_RECORDS_SQL,
    "scan_csv_rejects": sources.REJECTED_RECORDS_SQL,
    "check_columns": sources.HEADER_AUDIT_SQL,
    "check_unknown_operation": checks.UNKNOWN_OPERATION_SQL,
    "check_rma_portal_match": checks.NOT_IN_PORTAL_SQL,
    "check_workorder_format": checks.BAD_WORKORDER_SQL,
    "check_repair_close_status": checks.WRONGLY_CLOSED_SQL,
    "check_missing_parameters": checks.MISSING_PARAMETERS_SQL,
    "check_late_parameters": checks.LATE_PARAMETERS_SQL,
    "check_shipped_in_wip": checks.SHIPPED_IN_WIP_SQL,
    "check_open_rma_present": checks.ABSENT_UNITS_SQL,
    "check_checkin_present": checks.MISSING_CHECKIN_SQL,
    "check_open_rma_grace": checks.ABSENT_PAST_GRACE_SQL,
    "check_repair_close_exempt": checks.WRONGLY_CLOSED_UNLESS_EXEMPT_SQL,
    "step_findings": checks.STEP_FINDINGS_SQL,
    "rma_findings": checks.RMA_FINDINGS_SQL,
    "chosen_findings": checks.PARAMETER_FINDINGS_SQL,
    "findings_as_of": checks.EARLIER_FINDINGS_SQL,
    "check_unique_key": checks.SHARED_KEYS_SQL,
    "check_current_operation_present": checks.UNITS_WITHOUT_CURRENT_STEP_SQL,
    "check_freshness": checks.DAILY_ACTIVITY_SQL,
    "feed_volume_drops": checks.VOLUME_DROPS_SQL,
    "group_failures": cases.FOLDED_FINDINGS_SQL,
    "count_findings": cases.FINDING_COUNTS_SQL,
    "fetch_limit": cases.FIRST_FINDINGS_SQL,
    "dated_findings": cases.DATED_FINDINGS_SQL,
    "unit_findings": cases.UNIT_FINDINGS_SQL,
    "worst_rmas": cases.WORST_RMAS_SQL,
    "case_changes": cases.CASE_CHANGES_SQL,
    "new_step_cases": cases.NEW_STEP_CASES_SQL,
    "new_rma_cases": cases.NEW_RMA_CASES_SQL,
    "current_repair_status": history.CURRENT_REPAIR_STATUS_SQL,
    "current_rma_status": history.CURRENT_RMA_STATUS_SQL,
    "status_date": history.SHIPPED_DATES_SQL,
    "status_by_unit_key": history.STATUS_BY_UNIT_KEY_SQL,
    "logistics_by_unit_key": history.LOGISTICS_BY_UNIT_KEY_SQL,
    "sort_history": history.SORTED_HISTORY_SQL,
    "status_at_checkin": history.STATUS_AT_CHECKIN_SQL,
    "unit_milestones": history.UNIT_MILESTONES_SQL,
    "repair_status_spans": history.STATUS_SPANS_SQL,
    "daily_open_backlog": history.DAILY_OPEN_BACKLOG_SQL,
    "repair_close_outlook": history.CLOSE_OUTLOOK_SQL,
    "overruled_repair_statuses": history.OVERRULED_STATUSES_SQL,
    "duplicate_portal_records": history.DUPLICATE_RECORDS_SQL,
    "profile_columns": audits.COLUMN_PROFILE_SQL,
    "key_audit": audits.KEY_AUDIT_SQL,
    "value_domain": audits.VALUE_DOMAIN_SQL,
    "orphan_references": audits.ORPHANS_SQL,
    "workorder_shapes": audits.WORKORDER_SHAPES_SQL,
    "repair_time_audit": audits.TIME_CLASSES_SQL,
    "parameter_value_audit": audits.SUSPECT_VALUES_SQL,
    "unit_reconciliation": audits.UNIT_RECONCILIATION_SQL,
    "portal_mismatch_reasons": audits.MISMATCH_REASONS_SQL,
    "serial_match_suggestions": audits.SERIAL_SUGGESTIONS_SQL,
    "current_operation_drift": audits.CURRENT_STEP_DRIFT_SQL,
    "mixed_up_serial_groups": audits.MIXED_UP_SERIALS_SQL,
    "unmapped_operations": audits.UNMAPPED_OPERATIONS_SQL,
    "steps_after_shipment": audits.STEPS_AFTER_SHIPMENT_SQL,
    "step_sequence_audit": audits.SEQUENCE_FAULTS_SQL,
    "diagnosis_sheet": audits.DIAGNOSIS_SHEET_SQL,
    "failure_rates": audits.FAILURE_RATES_SQL,
    "serial_readings": probes.PARSED_SERIALS_SQL,
    "workorder_rma_numbers": probes.WORKORDER_RMA_NUMBERS_SQL,
    "workorder_parts": probes.WORKORDER_PARTS_SQL,
    "non_numeric_workorders": probes.NON_NUMERIC_WORKORDERS_SQL,
    "repair_event_times": probes.REPAIR_EVENT_TIMES_SQL,
    "delivered_rma_numbers": probes.DELIVERED_RMA_NUMBERS_SQL,
    "delivered_timestamps": probes.DELIVERED_TIMESTAMPS_SQL,
    "diagnosis_steps": probes.DIAGNOSIS_STEPS_SQL,
    "return_records": probes.RETURN_RECORDS_SQL,
    "shipment_events": probes.SHIPMENT_EVENTS_SQL,
    "open_steps": probes.OPEN_STEPS_SQL,
    "reversed_steps": probes.REVERSED_STEPS_SQL,
    "work_in_progress": probes.WORK_IN_PROGRESS_SQL,
    "shop_floor_units": probes.SHOP_FLOOR_UNITS_SQL,
    "last_entry_times": probes.LAST_ENTRY_TIMES_SQL,
    "latest_repair_events": history.LATEST_REPAIR_EVENTS_SQL,
    "portal_records": probes.PORTAL_RECORDS_SQL,
    "steps_of_closed_repairs": probes.STEPS_OF_CLOSED_REPAIRS_SQL,
    "stray_entries": probes.ORPHAN_ENTRIES_SQL,
    "entries_after_checkout": probes.ENTRIES_AFTER_CHECKOUT_SQL,
    "report_rows": plans.REPORT_ROWS_SQL,
    "check_reports": plans.REPORT_LISTING_SQL,
    "accept_findings": cases.FINDING_COUNTS_SQL,
    "backfill_runs": plans.WEEKLY_TURNOVER_SQL,
    "update_dated_ledger": plans.FIRST_DATED_LEDGER_SQL,
    "merge_landed_steps": plans.MERGED_STEPS_SQL,
    "merge_landed_rmas": plans.MERGED_RMAS_SQL,
    "delivery_summary": plans.DELIVERY_SUMMARY_SQL,
    "findings_after_delivery": plans.MERGED_FINDINGS_SQL,
    "delivery_impact": plans.DELIVERY_IMPACT_SQL,
    "publish_trusted_steps": plans.GATED_STEPS_SQL,
    "workorder_corrections": corrections.PROPOSED_WORKORDERS_SQL,
    "stray_entry_corrections": corrections.PROPOSED_STEPS_SQL,
    "correction_impact": corrections.CORRECTION_IMPACT_SQL,
    "failure_hotspots": audits.FAILURE_HOTSPOTS_SQL,
    "omitted_parameters": audits.OMITTED_PARAMETERS_SQL,
    "unusual_routes": audits.UNUSUAL_MOVES_SQL,
    "parameter_drift": audits.VALUE_DRIFT_SQL,
    "returning_units": history.RETURNING_UNITS_SQL,
    "stream_landed_parameters": streaming.LATEST_DELIVERED_ENTRIES_SQL,
    "stream_step_checks": streaming.ARRIVAL_FINDINGS_SQL,
    "stream_case_ledger": streaming.STEP_HISTORY_CASES_SQL,
    "stream_late_parameters": streaming.LATE_ENTRIES_SQL,
    "stream_current_repair_status": history.LATEST_REPAIR_EVENTS_SQL,
    "stream_open_rma_present": streaming.DISTINCT_ABSENT_UNITS_SQL,
    "stream_duplicate_keys": streaming.DUPLICATE_KEYS_SQL,
    "stream_feed_activity": streaming.HOURLY_ACTIVITY_SQL,
}

# Queries that must still return rows, or terminate an iterative algorithm, on empty input.
EMPTY_INPUT_QUERIES = (
    "check_freshness",
    "count_findings",
    "profile_columns",
    "key_audit",
    "value_domain",
    "failure_rates",
    "failure_hotspots",
    "correction_impact",
    "check_reports",
    "report_rows",
    "sort_history",
    "mixed_up_serial_groups",
    "repair_close_outlook",
    "merge_landed_steps",
    "stream_open_rma_present",
    "publish_trusted_steps",
)
SALTED_JOIN_QUERIES = (
    "step_findings",
    "check_open_rma_grace",
    "check_unique_key",
    "status_date",
    "status_by_unit_key",
    "status_at_checkin",
    "step_sequence_audit",
    "repair_close_outlook",
    "merge_landed_steps",
    "stream_late_parameters",
    "serial_match_suggestions",
    "mixed_up_serial_groups",
    "portal_mismatch_reasons",
    "daily_open_backlog",
    "stray_entry_corrections",
    "workorder_corrections",
    "returning_units",
    "unusual_routes",
    "stream_open_rma_present",
)


def compare(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    selected_params = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in selected_params
        }


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        *product(REFERENCE_SQL, ["small_dir", "awkward_dir"]),
        *product(EMPTY_INPUT_QUERIES, ["empty_dir"]),
    ],
)
def test_query_matches_its_statement(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", SALTED_JOIN_QUERIES)
def test_key_salting_preserves_results(spark, awkward_dir, monkeypatch, name):
    force_key_salting(monkeypatch)
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "other", [[(None, 1.0)], [("", 1.0)] * 2, [(None, 1.000001)] * 2]
)
def test_assert_same_rows_detects_row_count_null_and_float_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(None, 1.0)] * 2, other)
