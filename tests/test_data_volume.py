"""Optimizations for large inputs reduce shuffles and writes without changing the results."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repairlens import Feeds, Suite, run_daily
from repairlens.cases.compare import compute_case_turnover, new_cases
from repairlens.cases.findings import GRAIN_SCHEMAS, Findings
from repairlens.cases.ledgers import SnapshotLedger, add_parquet_copy
from repairlens.checks import evidence, integrity
from repairlens.checks.sql import ALL_FINDINGS_SQL
from repairlens.corrections.proposals import build_corrected_tables
from repairlens.operators import bloom, joins, skew
from repairlens.operators.frames import empty, estimate_input_bytes
from repairlens.period import RUN_DATE
from repairlens.plans.daily import get_snapshot_ledger
from repairlens.plans.queries import findings_after_delivery
from repairlens.plans.sql import MERGED_FINDINGS_SQL
from repairlens.settings import CONFIG_PREFIX, overriding
from repairlens.sources.csv_files import read_csv, write_csv
from repairlens.storage import tables
from repairlens.storage.scratch import stage, stage_tables
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    frame,
    get_physical_plan,
    count_scans,
    collect_tuples,
    capture_writes,
    write_tables,
)


@pytest.fixture
def large(monkeypatch):
    """Treat every input as large."""
    monkeypatch.setattr(skew, "MIN_INPUT_BYTES", 0)


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the left DataFrame of each join that shuffles by slot, at planning time."""
    left_dfs = []

    def with_slot_spy(df, keys, hot):
        left_dfs.append(df)
        return skew.with_slot(df, keys, hot)

    monkeypatch.setattr(joins, "with_slot", with_slot_spy)
    return left_dfs


def test_portal_checks_avoid_shuffling_most_steps(
    spark, small_dir, large, shuffled, monkeypatch
):
    monkeypatch.setattr(Feeds, "hot", lambda *_: [0])
    feeds = Feeds.read(spark, small_dir)
    Suite().step_findings(feeds)
    shuffled_steps = next(df for df in shuffled if "workorder" in df.columns)
    assert shuffled_steps.count() < feeds.steps.count() / 10


@pytest.mark.parametrize("blocks", [1, 16, 2**18])
def test_flags_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(bloom, "BLOCKS", blocks)
    keys = [
        (None, "x"),
        ("x", None),
        (None, None),
        *((str(n), "y") for n in range(600)),
    ]
    totals_by_key = {key: index for index, key in enumerate(keys) if index % 3 != 1}
    df = frame(spark, keys * 2, "a string, b string")
    totals_df = frame(
        spark,
        [(*key, n) for key, n in totals_by_key.items()],
        "a string, b string, n int",
    )
    flags = {"is_absent": F.isnull("n"), "is_even": F.col("n") % 2 == 0}
    expected = {
        (*key, key not in totals_by_key, totals_by_key.get(key, 1) % 2 == 0): 2
        for key in keys
    }
    assert (
        collect_multiset(joins.with_flags(df, totals_df, ["a", "b"], (), flags))
        == expected
    )


def test_materialized_units_produce_same_findings(
    spark, awkward_dir, tmp_path, large, monkeypatch
):
    monkeypatch.setattr(bloom, "BLOCKS", 2)
    feeds = Feeds.read(spark, awkward_dir).with_units_stored(str(tmp_path / "units"))
    findings = Suite().findings(feeds).combined()
    assert not any("serialship" in path for path in findings.inputFiles())
    assert_matches_sql(findings, ALL_FINDINGS_SQL, awkward_dir)


def test_daily_run_builds_shared_evidence_once(
    spark, awkward_dir, tmp_path, large, monkeypatch
):
    writes = capture_writes(monkeypatch)
    run_daily(spark, awkward_dir, str(tmp_path), RUN_DATE)
    expected = {"repair_status.parquet": 1, "process_steps.parquet": 5, "/units": 2}
    assert {path: count_scans(writes, path) for path in expected} == expected
    for prefer_typed in (False, True):
        snapshot = get_snapshot_ledger(spark, str(tmp_path)).load(
            prefer_typed=prefer_typed
        )
        assert_matches_sql(snapshot.combined(), ALL_FINDINGS_SQL, awkward_dir)


def test_step_check_appears_once_in_physical_plan(spark, small_dir):
    plan = get_physical_plan(Suite().step_findings(Feeds.read(spark, small_dir)))
    assert plan.count("THEN Incorrect workorder format") == 1


def test_closed_units_require_closed_in_scope_record_with_id(spark, tmp_path, large):
    history = [
        (1, "Repair Close", None, None, record_id) for record_id in (None, 1, 1, 2, 9)
    ]
    data_dir = write_tables(
        tmp_path, {"repair_status": [*history, (1, None, None, None, 3)]}
    )
    records = [
        (None, "a", 1),
        (1, "b", 1),
        (1, "b", 1),
        (2, None, 1),
        (3, "c", 1),
        (4, "d", 1),
    ]
    units_df = frame(
        spark, records, "rma_dim_id long, serial_number string, rma_number long"
    )
    closed_df = evidence.closed_units.build(
        Feeds.read(spark, data_dir).with_units(units_df)
    )
    assert collect_multiset(closed_df) == {("b", 1, True): 1, (None, 1, True): 1}


def test_stage_tables_preserves_schema_and_rows_of_each_table(spark, tmp_path):
    source_dfs = {
        "one": frame(spark, [(1, ""), (1, ""), (None, None)], "a int, b string"),
        "other": frame(spark, [(None,), ("x",)], "b string"),
        "none": frame(spark, [], "c date"),
    }
    staged_dfs = stage_tables(source_dfs, str(tmp_path / "staged"))
    for staged_df, source_df in zip(staged_dfs, source_dfs.values(), strict=True):
        assert (staged_df.dtypes, collect_multiset(staged_df)) == (
            source_df.dtypes,
            collect_multiset(source_df),
        )


def test_new_cases_skips_sampling_without_known_cases(spark, monkeypatch):
    findings = frame(spark, [(None,), ("a",), ("a",)], "a string")
    monkeypatch.setattr(skew, "MIN_INPUT_BYTES", 1)
    monkeypatch.setattr(
        type(findings), "sample", lambda *_, **__: pytest.fail("Sampled")
    )
    assert collect_multiset(
        new_cases(findings, empty(spark, findings.schema))
    ) == collect_multiset(findings)


@pytest.mark.parametrize("one_in", [1, 2**62])
def test_duplicate_key_is_detected_in_either_search_pass(
    spark, small_dir, monkeypatch, one_in
):
    monkeypatch.setattr(integrity, "_FIRST_SEARCH", one_in)
    feeds = Feeds.read(spark, small_dir)
    step_df = feeds.extracts["process_steps"].limit(1)
    assert not integrity.has_critical_error(feeds.replacing(process_steps=step_df))
    assert integrity.has_critical_error(
        feeds.replacing(process_steps=step_df.union(step_df))
    )


@pytest.mark.parametrize(
    ("size", "settings", "suffix"),
    [
        (10, {}, ".csv"),
        (10**6, {}, ".gz"),
        (10**6, {CONFIG_PREFIX + "compression": "none"}, ".csv"),
    ],
)
def test_large_csv_output_is_compressed_unless_disabled(
    spark, tmp_path, size, settings, suffix
):
    df, path = spark.range(size), tmp_path / "out"
    with overriding(spark, settings):
        write_csv(df, str(path))
    assert {part_file.suffix for part_file in path.glob("part-*")} == {suffix}
    assert read_csv(spark, str(path), df.schema).agg(F.sum("id")).first()[0] == sum(
        range(size)
    )


def test_staged_ids_use_less_than_one_byte_per_row(spark, tmp_path):
    staged_df = stage(spark.range(0, 100_000, 1, 1), str(tmp_path / "ids"))
    assert estimate_input_bytes(staged_df) < staged_df.distinct().count() == 100_000


@pytest.mark.parametrize("is_movable", [True, False])
def test_add_parquet_copy_moves_or_copies_staged_findings(
    spark, small_dir, tmp_path, is_movable
):
    findings = Suite().findings(Feeds.read(spark, small_dir))
    staging_dir = tmp_path / "staged"
    staged_findings = Findings(
        *(
            stage(df, f"{staging_dir}/{grain}")
            for grain, df in zip(GRAIN_SCHEMAS, findings)
        )
    )
    expected = collect_multiset(staged_findings.combined())
    ledger = SnapshotLedger(spark, str(tmp_path / "ledger"))
    with ledger.next_snapshot(RUN_DATE) as path:
        add_parquet_copy(
            staged_findings,
            str(staging_dir) if is_movable else "elsewhere:/staged",
            path,
        )
    assert staging_dir.exists() != is_movable
    assert collect_multiset(ledger.load(prefer_typed=True).combined()) == expected


def test_known_cases_are_excluded_before_shuffle(spark, large, shuffled):
    known_rows = [
        (None, "x"),
        ("a", "bc"),
        ("", None),
        *((str(n), "late") for n in range(100)),
    ]
    new_rows = [("x", None), ("ab", "c"), (None, None), ("null", "x")]
    findings_df, known_df = (
        frame(spark, rows * 2, "a string, b string")
        for rows in (known_rows + new_rows, known_rows)
    )
    assert collect_multiset(new_cases(findings_df, known_df)) == dict.fromkeys(
        new_rows, 2
    )
    assert [df.count() for df in shuffled] == [2 * len(new_rows)]


def test_case_turnover_avoids_shuffling_cases_by_run_date(spark):
    run_dates = [date(2023, 8, day) for day in range(1, 11)]
    runs = {
        day: frame(
            spark,
            [(None, "late"), *[(index % 2, "late")] * 2],
            "id int, dh_failure string",
        )
        for index, day in enumerate(run_dates)
    }
    expected = [
        (run_dates[0], "late", 3, 3, 0),
        *((day, "late", 3, 2, 2) for day in run_dates[1:]),
    ]
    turnover = compute_case_turnover(runs, ["late"])
    assert not re.search(
        r"hashpartitioning\(run_date#\d+, id#", get_physical_plan(turnover)
    )
    assert sorted(collect_tuples(turnover)) == expected


@pytest.mark.parametrize(("blocks", "most_shuffled"), [(1, 1_000), (2**18, 110)])
def test_merge_avoids_shuffling_unchanged_rows(
    spark, tmp_path, large, shuffled, monkeypatch, blocks, most_shuffled
):
    monkeypatch.setattr(bloom, "BLOCKS", blocks)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    changed_rows = [(key, 1) for key in (None, -1, *range(100))]
    changes_df = frame(spark, changed_rows, "k int, n int")
    table = tables.KeyedTable(spark, str(tmp_path), changes_df.schema, ["k"], ["n"])
    table.load(frame(spark, [(key,) for key in (None, *range(500))] * 2, "k int"))
    table.merge(changes_df)
    unchanged_counts = {(key, None): 2 for key in range(100, 500)}
    assert (
        collect_multiset(table.read())
        == dict.fromkeys(changed_rows, 1) | unchanged_counts
    )
    assert shuffled[0].distinct().count() < most_shuffled


def test_corrections_shuffle_few_entries(spark, small_dir, large, shuffled):
    feeds = Feeds.read(spark, small_dir)
    assert (
        build_corrected_tables(feeds)["parameter_entries"].count()
        == feeds.entries.count()
    )
    shuffled_count = sum(df.count() for df in shuffled if "parameter_id" in df.columns)
    assert 0 < shuffled_count < feeds.entries.count() / 4


def test_merged_tables_use_zstd_and_produce_same_findings(
    spark, awkward_dir, tmp_path, large
):
    findings = findings_after_delivery(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(findings, MERGED_FINDINGS_SQL, awkward_dir)
    part_metadata = [
        pq.read_metadata(part) for part in tmp_path.rglob("initial/*/*.parquet")
    ]
    assert {part.row_group(0).column(0).compression for part in part_metadata} == {
        "ZSTD"
    }
