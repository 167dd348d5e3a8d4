"""Test status lookups and history query behaviour not covered by the reference SQL."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from repairlens import Feeds
from repairlens.history import queries, sql
from repairlens.history.lookups import (
    by_unit_key,
    with_current_status,
    with_milestone_date,
)
from repairlens.settings import overriding
from tests.support import (
    NO_COALESCE_CONFIG,
    assert_matches_sql,
    force_key_salting,
    frame,
    collect_tuples,
    values,
    write_tables,
)
from tests.worked_example import write_exports


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return Feeds.read(spark, write_exports(tmp_path_factory.mktemp("history") / "in"))


def test_latest_event_is_ranked_by_time_then_id_with_nulls_last(feeds):
    repairs = with_current_status(feeds.units, feeds.repairs)
    assert values(repairs.where("current_status = 'Repair Close'"), "rma_dim_id") == [
        2,
        6,
        7,
    ]
    logistics = with_current_status(feeds.units, feeds.logistics)
    assert values(logistics.where("current_status = 'Shipped'"), "rma_dim_id") == [2, 7]


def test_status_columns_can_be_renamed_or_omitted(feeds):
    def get_added_columns(*names):
        return with_current_status(feeds.units, feeds.repairs, *names).columns[3:]

    assert get_added_columns("state", "since") == ["state", "since"]
    assert get_added_columns("state", None) == ["state"]
    assert get_added_columns(None, "since") == ["since"]


@pytest.mark.parametrize(
    "names", [(None, None), ("RMA_number", None), ("same", "same")]
)
def test_rejects_missing_or_conflicting_column_names(feeds, names):
    with pytest.raises(ValueError):
        with_current_status(feeds.units, feeds.repairs, *names)


def test_rejects_tables_without_common_join_key(feeds):
    with pytest.raises(ValueError, match="share neither"):
        with_current_status(feeds.steps, feeds.repairs)


def test_spreadsheet_unit_key_is_normalized_before_lookup(spark, feeds):
    spreadsheet_df = frame(
        spark, [("1002.0", 3000010002.0)], "serial_number string, rma_number double"
    )
    history = by_unit_key(feeds.repairs, feeds.distinct_units)
    assert collect_tuples(with_current_status(spreadsheet_df, history)) == [
        ("1002", 3000010002, "Repair Close")
    ]


def test_milestone_lookup_returns_one_row_per_event(feeds):
    milestones_df = with_milestone_date(
        feeds.units, feeds.logistics, "Shipped", "left"
    ).dropna()
    assert sorted(collect_tuples(milestones_df.select("rma_dim_id", "left"))) == [
        (2, datetime(2023, 8, 22)),
        (2, datetime(2023, 8, 23)),
    ]


def test_rejects_unknown_milestone_or_existing_column_name(feeds):
    with pytest.raises(ValueError, match=r"\['Created', 'Receipt', 'Shipped'\]"):
        with_milestone_date(feeds.units, feeds.logistics, "shipped", "left")
    with pytest.raises(ValueError, match="already has"):
        with_milestone_date(feeds.units, feeds.logistics, "Shipped", "serial_number")


def test_exported_history_is_sorted_across_part_files(spark, small_dir, tmp_path):
    with overriding(spark, NO_COALESCE_CONFIG):
        sorted_df = queries.sort_history(spark, small_dir, output_dir=str(tmp_path))
    part_files = sorted(Path(tmp_path).glob("v*/part-*.parquet"))
    positions = [
        n
        for path in part_files
        for n in pq.read_table(path)["sort_position"].to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, sorted_df.count() + 1))
    assert_matches_sql(sorted_df, sql.SORTED_HISTORY_SQL, small_dir)


def test_status_spans_are_not_split_at_range_boundaries(
    spark, awkward_dir, monkeypatch
):
    force_key_salting(monkeypatch)
    with overriding(spark, NO_COALESCE_CONFIG):
        spans = queries.repair_status_spans(spark, awkward_dir)
        assert_matches_sql(spans, sql.STATUS_SPANS_SQL, awkward_dir)


def test_max_changes_returns_prefix_of_full_outlook(spark, awkward_dir):
    outlook_df = queries.repair_close_outlook(spark, awkward_dir, max_changes=4)
    assert_matches_sql(
        outlook_df,
        f"FROM ({sql.CLOSE_OUTLOOK_SQL}) WHERE max_changes <= 4",
        awkward_dir,
    )


def test_unknown_milestone_error_lists_all_statuses(spark, feeds):
    statuses = [f"Status {index:03}" for index in range(150)]
    history = frame(
        spark, [(1, status, None, 1) for status in statuses], feeds.logistics.schema
    )
    with pytest.raises(ValueError) as exc_info:
        with_milestone_date(feeds.units, history, "Shipped", "left")
    assert str(statuses) in str(exc_info.value)


def test_duplicate_unit_on_same_rma_is_not_a_repeat_return(spark, tmp_path):
    def make_event(record_id, status, day):
        return day, status, datetime(2023, 8, day), record_id

    tables = {
        "serialship": [(1, "1001")],
        "rma_dim": [
            (record_id, rma, "FBN", 1, "RMA")
            for record_id, rma in ((1, 70), (2, 70), (3, 80))
        ],
        "rma_operations": [
            make_event(1, "Receipt", 1),
            make_event(2, "Receipt", 2),
            make_event(2, "Shipped", 5),
            make_event(3, "Receipt", 9),
        ],
    }
    returns = queries.returning_units(spark, write_tables(tmp_path, tables))
    assert collect_tuples(returns) == [
        (3, "1001", 80, datetime(2023, 8, 9), 1, 4.0, False)
    ]
