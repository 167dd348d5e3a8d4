"""Tests for correction proposals, using synthetic invalid records for a unit returned twice."""

from datetime import datetime

import pytest

from repairlens.corrections import queries
from repairlens.probes.queries import non_numeric_workorders
from tests.support import collect_tuples, values, write_tables


def at(month, day, hour=0):
    return datetime(2023, month, day, hour)


def step(seq, workorder, month, operation="RMA01"):
    return (
        seq,
        "1001",
        workorder,
        seq,
        1,
        operation,
        "PASS",
        at(month, seq, 8),
        at(month, seq, 10),
    )


def make_entry(parameter_id, seq, timestamp):
    return parameter_id, "1001.0", seq, 1, 501, "symptom", "no link", timestamp


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "operations_mapping": [("RMA01", "Receiving"), ("RMA08", "Debug")],
        "serialship": [(1, "1001")],
        "rma_dim": [(1, 70, "FBN", 1, "RMA"), (2, 80, "FBN", 1, "RMA")],
        "rma_operations": [(1, "Created", at(3, 1), 1), (2, "Created", at(6, 1), 2)],
        "process_steps": [
            step(1, "WO-1001", month=2),
            step(2, "RMA70-1001", month=3),
            step(3, "RMA71-1001", month=4),
            step(4, "RMA70T1-1001", month=7),
            step(5, None, month=7),
            step(6, "RMA80-1001", month=7, operation="RMA08"),
        ],
        "parameter_entries": [
            make_entry(1, 2, at(3, 2, 9)),
            make_entry(2, 0, at(7, 6, 10)),
            make_entry(3, 0, at(7, 6, 11)),
            make_entry(4, 0, at(1, 1)),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("two-visits"), tables)


def test_workorder_correction_uses_confirmed_rma_number_or_latest_prior_return(
    spark, data_dir
):
    proposals_df = queries.workorder_corrections(spark, data_dir)
    assert set(
        collect_tuples(proposals_df.select("workorder", "proposed_workorder", "basis"))
    ) == {
        ("WO-1001", None, None),
        ("RMA71-1001", "RMA70-1001", "latest_return"),
        ("RMA70T1-1001", "RMA70-1001", "own_number"),
        (None, "RMA80-1001", "latest_return"),
    }


def test_orphan_entry_matches_only_step_active_at_entry_time(spark, data_dir):
    proposals_df = queries.stray_entry_corrections(spark, data_dir)
    proposed_seqs = dict(
        collect_tuples(proposals_df.select("parameter_id", "proposed_trans_seq"))
    )
    assert proposed_seqs == {2: 6, 3: None, 4: None}


def test_applying_corrections_clears_findings_except_for_step_without_proposal(
    spark, data_dir
):
    impact_df = queries.correction_impact(spark, data_dir).where(
        "found_rows + cleared_rows > 0"
    )
    assert set(collect_tuples(impact_df)) == {
        ("RMA not found in Portal", 1, 0, 2),
        ("Incorrect workorder format", 1, 0, 2),
        ("trans_seq not found in Parameter", 0, 0, 1),
    }


def test_entry_corrections_handle_overlapping_steps_and_null_timestamp_or_serial(
    spark, tmp_path
):
    def make_timed_step(seq, start_hour, end_hour):
        return *step(seq, None, 8)[:-2], at(8, 1, start_hour), at(8, 1, end_hour)

    tables = {
        "process_steps": [make_timed_step(1, 8, 16), make_timed_step(2, 9, 10)],
        "parameter_entries": [
            make_entry(1, 0, at(8, 1, 12)),
            make_entry(2, 0, at(8, 1, 9)),
            make_entry(3, 0, at(8, 1, 17)),
            make_entry(4, 0, None),
            (5, None, *make_entry(5, 0, at(8, 1, 12))[2:]),
        ],
    }
    proposals_df = queries.stray_entry_corrections(
        spark, write_tables(tmp_path, tables)
    )
    proposed_seqs = dict(
        collect_tuples(proposals_df.select("parameter_id", "proposed_trans_seq"))
    )
    assert proposed_seqs == {1: 1, 2: 2, 3: None, 4: None, 5: None}


def test_shipped_return_is_proposed_but_not_applied_by_default(spark, tmp_path):
    tables = {
        "serialship": [(1, "1001")],
        "rma_dim": [(1, 70, "FBN", 1, "RMA")],
        "rma_operations": [(1, "Created", at(3, 1), 1), (2, "Shipped", at(3, 9), 1)],
        "process_steps": [step(1, "RMA71-1001", month=4)],
    }
    input_dir = write_tables(tmp_path, tables)
    proposals_df = queries.workorder_corrections(spark, input_dir).select(
        "proposed_workorder", "basis"
    )
    assert collect_tuples(proposals_df) == [("RMA70-1001", "shipped_return")]
    assert (
        queries.correction_impact(spark, input_dir).where("cleared_rows > 0").isEmpty()
    )
    opt_in_impact_df = queries.correction_impact(
        spark, input_dir, bases=["shipped_return"]
    )
    assert not opt_in_impact_df.where("cleared_rows > 0").isEmpty()


def test_workorder_with_missing_serial_or_non_numeric_rma_is_flagged(spark, tmp_path):
    workorders = ["RMA7", "RMA7-1001", "RMA7-1002", "RMAX-1001"]
    tables = {
        "process_steps": [step(1, workorder, month=4) for workorder in workorders]
    }
    invalid_df = non_numeric_workorders(spark, write_tables(tmp_path, tables))
    assert values(invalid_df, "workorder") == ["RMA7", "RMAX-1001"]
