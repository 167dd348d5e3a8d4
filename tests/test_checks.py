"""Tests for the data quality checks on the worked example, with hand-derived expected rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from repairlens import Feeds, Rules, Suite
from repairlens.cases.findings import aggregate_labels
from repairlens.checks import integrity, queries, standard
from repairlens.checks.framework import check
from repairlens.schemas import STEP_FINDING_SCHEMA
from repairlens.sources.csv_files import read_csv
from repairlens.storage import versions
from tests.support import collect_tuples, values
from tests.worked_example import write_exports


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("checks") / "in")


@pytest.fixture(scope="module")
def feeds(spark, exports):
    return Feeds.read(spark, exports)


@pytest.mark.parametrize(
    ("rule", "step_ids"),
    [
        (standard.check_unknown_operation, [5, 9]),
        (standard.check_rma_portal_match, [5, 9, 10]),
        (standard.check_workorder_format, [4, 5, 6, 10, 11]),
        (standard.check_repair_close_status, [11, 13]),
        (standard.check_missing_parameters, [4]),
        (standard.check_late_parameters, [3]),
        (standard.check_shipped_in_wip, [7, 8]),
        (standard.repair_close_except([]), [11, 13]),
        (standard.repair_close_except([("RMA20", "scrapped")]), [11]),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_step_check_flags_expected_steps(feeds, rule, step_ids):
    assert values(rule.run(feeds), "step_id") == step_ids


def test_unit_checks_flag_expected_records(feeds):
    assert values(feeds.units, "rma_dim_id") == [1, 2, 3, 6, 7, 8, 9, 10]
    assert values(standard.check_open_rma_present.run(feeds), "rma_dim_id") == [3, 9]
    lenient_check = standard.open_rma_received_by(datetime(2023, 8, 21, 15, 17))
    assert values(lenient_check.run(feeds), "rma_dim_id") == [3]
    assert values(integrity.find_units_without_current_step(feeds), "rma_dim_id") == [
        3,
        8,
        9,
        10,
    ]


def test_serial_number_variants_are_flagged_as_duplicate_keys(feeds):
    assert values(integrity.find_duplicate_key_steps(feeds.extracts), "step_id") == [
        12,
        13,
    ]
    assert integrity.has_critical_error(feeds)
    deduplicated_feeds = feeds.replacing(
        process_steps=feeds.extracts["process_steps"].where("step_id < 13")
    )
    assert not integrity.has_critical_error(deduplicated_feeds)


def test_aggregate_labels_preserves_check_order_and_records_with_nulls(feeds):
    aggregated_df = aggregate_labels(Suite().step_findings(feeds), Suite().labels)
    labels = dict(collect_tuples(aggregated_df.select("step_id", "dh_failure")))
    assert len(labels) == 10
    assert (
        labels[5]
        == "Unknown operation | RMA not found in Portal | Incorrect workorder format"
    )


def test_custom_rules_change_scope(spark, exports):
    feeds = Feeds.read(spark, exports, Rules(sites=("OTH",)))
    assert values(feeds.units, "rma_dim_id") == [4]


def test_suite_runs_custom_check(feeds):
    @check("Never checked out", standard.STEPS)
    def check_checkout(rules):
        return F.isnull("datetime_checkout")

    suite = Suite(step_checks=(standard.check_unknown_operation, check_checkout))
    assert sorted(
        collect_tuples(suite.step_findings(feeds).select("step_id", "dh_failure"))
    ) == [
        (5, "Unknown operation"),
        (6, "Never checked out"),
        (9, "Unknown operation"),
    ]


def test_suite_rejects_result_missing_finding_columns(feeds):
    @check("Unnamed", lambda feeds: feeds.steps)
    def check_raw_steps(rules):
        return F.lit(True)

    with pytest.raises(ValueError, match=r"lacks the columns \['opn_map'\]"):
        Suite(step_checks=(check_raw_steps,)).step_findings(feeds)


def test_suite_rejects_duplicate_labels():
    with pytest.raises(ValueError, match="its own label"):
        Suite(step_checks=(standard.check_unknown_operation,) * 2)


def test_standalone_check_rerun_replaces_report(spark, exports, tmp_path):
    corrected_exports = write_exports(tmp_path / "in", ("RMA30,\n", "RMA30,Sorting\n"))
    for input_dir in (exports, corrected_exports):
        queries.check_unknown_operation(
            spark, input_dir, output_dir=str(tmp_path / "out")
        )
    report_path = versions.current(
        spark, str(tmp_path / "out" / "check_unknown_operation")
    )
    assert values(read_csv(spark, report_path, STEP_FINDING_SCHEMA), "step_id") == [5]


def test_critical_error_flag_is_logged(spark, exports, caplog):
    queries.check_unique_key(spark, exports)
    assert "Critical error: True" in caplog.text
