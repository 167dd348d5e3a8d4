"""Streaming tests covering incremental input, out-of-order records and crash recovery."""

import random
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from repairlens.history.sql import LATEST_REPAIR_EVENTS_SQL
from repairlens.operators import joins
from repairlens.schemas import TABLE_SCHEMAS
from repairlens.sources.sql import REJECTED_RECORDS_SQL
from repairlens.storage import versions
from repairlens.streaming import monitors, queries, sql
from repairlens.streaming.ingest import get_quarantine_table
from repairlens.streaming.runner import read_stream
from tests.awkward import generate_edge_case_tables
from tests.support import to_arrow_table, assert_matches_sql, collect_tuples, values
from tests.worked_example import write_exports

JOBS = {
    queries.stream_landed_parameters: (
        ["landed_lines"],
        sql.LATEST_DELIVERED_ENTRIES_SQL,
    ),
    queries.stream_step_checks: (["process_steps"], sql.ARRIVAL_FINDINGS_SQL),
    queries.stream_case_ledger: (["process_steps"], sql.STEP_HISTORY_CASES_SQL),
    queries.stream_late_parameters: (
        ["process_steps", "parameter_entries"],
        sql.LATE_ENTRIES_SQL,
    ),
    queries.stream_current_repair_status: (["repair_status"], LATEST_REPAIR_EVENTS_SQL),
    queries.stream_open_rma_present: (
        ["process_steps", "repair_status"],
        sql.DISTINCT_ABSENT_UNITS_SQL,
    ),
    queries.stream_duplicate_keys: (["process_steps"], sql.DUPLICATE_KEYS_SQL),
    queries.stream_feed_activity: (["parameter_entries"], sql.HOURLY_ACTIVITY_SQL),
}


class LandingZone:
    """An input directory with one append-only Parquet subdirectory per table."""

    def __init__(self, folder):
        self.folder = folder
        for name in TABLE_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[name]), part_path)


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(tmp_path / "in")


@contextmanager
def crash_after_first_write():
    """Fail a micro-batch after its first write, before Spark commits it to the checkpoint."""
    original_publish = versions.publish

    @contextmanager
    def publish_then_crash(*args):
        with original_publish(*args) as path:
            yield path
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versions, "publish", publish_then_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, inbox, tmp_path, monkeypatch, query
):
    # Treat every stored table as large, so each micro-batch must filter it to the batch's keys.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_NARROWING_RATIO", 0)
    streamed_tables, expected_sql = JOBS[query]
    data_dir = str(inbox.folder)
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables(seed=2)
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        inbox.add(name, rows[::2] if name in streamed_tables else rows)
    query(spark, data_dir, output_dir=output_dir)

    for name in streamed_tables:
        inbox.add(name, tables[name][1::2])
    with crash_after_first_write():
        query(spark, data_dir, output_dir=output_dir)
    result_df = query(spark, data_dir, output_dir=output_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, expected_sql, data_dir)

    if query is queries.stream_landed_parameters:
        rejected_sql = f"""SELECT r.* FROM ({REJECTED_RECORDS_SQL}) r NATURAL JOIN landed_files
            WHERE feed = 'parameter_entries'"""
        assert_matches_sql(
            get_quarantine_table(spark, output_dir).read(), rejected_sql, data_dir
        )


def test_stream_opens_updates_and_retracts_case(spark, inbox, tmp_path):
    inbox.add("rma_dim", [(1, 7, "FBN", 1, "RMA")])
    inbox.add("serialship", [(1, "1001")])

    def ingest_and_get_statuses(table_name, row):
        inbox.add(table_name, [row])
        cases_df = queries.stream_open_rma_present(
            spark, str(inbox.folder), output_dir=str(tmp_path / "out")
        )
        return [
            status
            for (status,) in collect_tuples(cases_df.select("current_repair_status"))
        ]

    def make_event(day, status):
        return "repair_status", (day, status, datetime(2023, 8, day), None, 1)

    step = "process_steps", (
        1,
        "1001.0",
        "RMA7-1001",
        1,
        1,
        "RMA01",
        "PASS",
        None,
        None,
    )
    assert ingest_and_get_statuses(*make_event(2, "Debug")) == ["Debug"]
    assert ingest_and_get_statuses(*make_event(4, "Repair Close")) == []
    assert ingest_and_get_statuses(*make_event(3, "In Repair")) == []
    assert ingest_and_get_statuses(*make_event(5, "Reopened")) == ["Reopened"]
    assert ingest_and_get_statuses(*step) == []
    assert ingest_and_get_statuses(*make_event(6, "Debug")) == []


def test_running_query_processes_files_on_arrival(spark, inbox, tmp_path):
    original_conf = dict(spark.conf.getAll)
    steps_df = read_stream(spark, str(inbox.folder), "process_steps")
    job = monitors.duplicate_keys(steps_df, str(tmp_path / "out"))
    query = job.start(processingTime="100 milliseconds")
    try:
        counts = []
        for step_id in (1, 2, 3):
            inbox.add(
                "process_steps", [(step_id, None, None, 1, 1, None, None, None, None)]
            )
            query.processAllAvailable()
            counts.append(
                collect_tuples(job.result().select("key_count", "max_step_id"))
            )
    finally:
        query.stop()
    assert counts == [[], [(2, 2)], [(3, 3)]]
    assert dict(spark.conf.getAll) == original_conf


def test_stream_reads_source_system_exports(spark, tmp_path):
    late_entries_df = queries.stream_late_parameters(
        spark, write_exports(tmp_path / "in")
    )
    assert collect_tuples(late_entries_df.select("step_id", "parameter_id")) == [(3, 4)]


def test_csv_stream_reads_new_files_and_rejects_header_mismatch(spark, tmp_path):
    csv_dir = tmp_path / "repair_status.csv"
    csv_dir.mkdir()
    header = "id,status,date,time,RMA_dim_id\n"
    (csv_dir / "1.csv").write_text(header + "1,Debug,2023-08-20,,7\n")
    history_df = read_stream(spark, str(tmp_path), "repair_status")
    job = monitors.current_repair_status(history_df, str(tmp_path / "out"))
    assert values(job.catch_up(), "status") == ["Debug"]

    (csv_dir / "2.csv").write_text(
        header + '2,"On hold,\nno parts",2023-08-20,08:00:00,7\n'
    )
    assert values(job.catch_up(), "status") == ["On hold,\nno parts"]

    (csv_dir / "3.csv").write_text(
        "RMA_dim_id,status,date,time,id\n7,Debug,2023-08-21,,3\n"
    )
    with pytest.raises(StreamingQueryException, match="3.csv"):
        job.catch_up()
