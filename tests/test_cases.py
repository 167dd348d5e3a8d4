"""Tests for new-case detection and the snapshot and dated ledgers."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repairlens.cases.compare import (
    Guard,
    compute_case_aging,
    compare_labels,
    guarded_dated_cases,
    guarded_new_cases,
)
from repairlens.cases.findings import Findings, aggregate_labels
from repairlens.cases.ledgers import DatedLedger, SnapshotLedger, read_cases
from repairlens.schemas import RMA_FINDING_SCHEMA, STEP_FINDING_SCHEMA
from repairlens.settings import overriding
from repairlens.storage import versions
from tests.support import (
    collect_multiset,
    frame,
    collect_tuples,
    values,
    capture_writes,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 8, day) for day in (21, 22, 23))


def make_step_case(step_id, label="late", status=None):
    checkin = datetime(2023, 3, 12, 2, 30, 0, 1)
    return (
        step_id,
        " 7",
        None,
        'RMA, "x"\n',
        1,
        1,
        "",
        None,
        status,
        checkin,
        None,
        label,
    )


@pytest.fixture
def cases(spark):
    return lambda *rows: frame(spark, rows, STEP_FINDING_SCHEMA)


def test_known_case_filters_out_all_exact_matches_and_keeps_other_rows(cases):
    batch_df = cases(
        make_step_case(1),
        make_step_case(1),
        make_step_case(2),
        make_step_case(2),
        make_step_case(1, status=""),
    )
    new_cases_df, guard = guarded_new_cases(batch_df, cases(make_step_case(1)))
    assert guard is Guard.NONE
    assert collect_multiset(new_cases_df) == Counter(
        [make_step_case(2), make_step_case(2), make_step_case(1, status="")]
    )


def test_guards_apply_in_precedence_order(cases):
    batch_df = cases(make_step_case(1))
    extra_label_df = cases(make_step_case(2), make_step_case(2, "lost"))
    results = [
        guarded_new_cases(cases(), extra_label_df),
        guarded_new_cases(batch_df, cases().drop("status")),
        guarded_new_cases(batch_df, extra_label_df),
    ]
    assert [(df.count(), guard) for df, guard in results] == [
        (0, Guard.EMPTY_BATCH),
        (1, Guard.EMPTY_LEDGER),
        (0, Guard.LABELS_DIFFER),
    ]
    assert sorted(collect_tuples(compare_labels(batch_df, extra_label_df))) == [
        ("late", True, True, False),
        ("lost", False, True, True),
    ]


def test_schema_mismatch_reports_columns_unless_ignored(cases):
    batch_df = cases(make_step_case(1), make_step_case(2))
    ledger_df = cases(make_step_case(1)).withColumn("file_date", F.lit(MONDAY))
    with pytest.raises(
        ValueError, match=r"extra columns \['status'\].*missing columns \['file_"
    ):
        guarded_new_cases(batch_df, ledger_df.drop("status"))
    assert values(
        guarded_new_cases(batch_df, ledger_df, ignore=["file_date"]).rows, "step_id"
    ) == [2]


def test_dated_filter_ignores_evidence_columns(cases):
    batch_df = cases(make_step_case(1), make_step_case(2)).withColumn(
        "last_entry", F.lit("late")
    )
    ledger_df = cases(make_step_case(1)).withColumn("file_date", F.lit(MONDAY))
    assert collect_tuples(guarded_dated_cases(batch_df, ledger_df).rows) == [
        make_step_case(2)
    ]
    with pytest.raises(ValueError, match=r"missing columns \['status'\]"):
        guarded_dated_cases(batch_df.drop("status"), ledger_df)


def test_aggregate_labels_raises_on_unlisted_label(cases):
    with pytest.raises(Exception, match="Unlisted failure label: lost"):
        aggregate_labels(
            cases(make_step_case(1), make_step_case(1, "lost")), ["late"]
        ).collect()


def test_snapshot_supersedes_previous_and_round_trips(spark, cases, tmp_path):
    ledger = SnapshotLedger(spark, str(tmp_path / "ledgers"))
    assert [df.columns for df in ledger.load()] == [
        STEP_FINDING_SCHEMA.names,
        RMA_FINDING_SCHEMA.names,
    ]
    assert ledger.load().combined().isEmpty()

    rmas_df = frame(spark, [(1, "", None, "absent")], RMA_FINDING_SCHEMA)
    monday_findings = Findings(
        cases(make_step_case(1), make_step_case(1), make_step_case(2, status="NA")),
        rmas_df,
    )
    ledger.save(monday_findings, MONDAY)
    ledger.save(Findings(cases(), rmas_df.limit(0)), TUESDAY)
    assert ledger.load().combined().isEmpty()
    assert collect_multiset(ledger.load(up_to=MONDAY).combined()) == collect_multiset(
        monday_findings.combined()
    )


def test_snapshot_load_detects_compression(spark, cases, tmp_path):
    ledger = SnapshotLedger(spark, str(tmp_path))
    with overriding(spark, {"spark.repairlens.compression": "gzip"}):
        ledger.save(
            Findings(cases(make_step_case(1)), frame(spark, [], RMA_FINDING_SCHEMA)),
            MONDAY,
        )
    assert {part_file.suffix for part_file in tmp_path.rglob("part-*")} == {".gz"}
    assert [collect_tuples(df) for df in ledger.load()] == [[make_step_case(1)], []]


def test_corrupt_snapshot_raises_instead_of_loading_as_empty(spark, tmp_path):
    version_dir = tmp_path / "20230821" / "v00000001-0"
    version_dir.mkdir(parents=True)
    (version_dir / "_COMPLETE").touch()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        SnapshotLedger(spark, str(tmp_path)).load()


def test_reads_manually_maintained_case_file(spark, tmp_path):
    path = tmp_path / "known.csv"
    path.write_text(
        "dh_failure,RMA_dim_id,serial_number,rma_number\nabsent,3,1003.0,30.0\n"
    )
    assert collect_tuples(read_cases(spark, str(path), "rmas")) == [
        (3, "1003", 30, "absent")
    ]


def test_dated_ledger_preserves_first_seen_date(spark, cases, tmp_path):
    ledger = DatedLedger(spark, str(tmp_path))
    assert ledger.append(cases(make_step_case(1), make_step_case(1)), MONDAY)
    assert ledger.append(cases(make_step_case(2)), TUESDAY)
    assert ledger.append(cases(make_step_case(1), make_step_case(3)), WEDNESDAY)
    assert sorted(collect_tuples(ledger.load().select("step_id", "file_date"))) == [
        (1, MONDAY),
        (1, MONDAY),
        (2, TUESDAY),
        (3, WEDNESDAY),
    ]
    aging_df = compute_case_aging(
        ledger.load(),
        cases(make_step_case(1), make_step_case(3), make_step_case(4)),
        WEDNESDAY,
    )
    assert sorted(collect_tuples(aging_df)) == [
        ("late", MONDAY, 2, 1, 0),
        ("late", TUESDAY, 1, 0, 1),
        ("late", WEDNESDAY, 0, 1, 0),
    ]


@pytest.mark.parametrize(("is_movable", "writes"), [(True, 1), (False, 2)])
def test_first_batch_is_moved_into_ledger_with_copy_fallback(
    spark, cases, tmp_path, monkeypatch, is_movable, writes
):
    def fail_move(*_):
        raise OSError("Another file system")

    if not is_movable:
        monkeypatch.setattr("repairlens.storage.files.move", fail_move)
    ledger = DatedLedger(spark, str(tmp_path))
    assert not ledger.append(cases(), MONDAY)
    assert not list(tmp_path.iterdir())

    batch_df = cases(
        make_step_case(1), make_step_case(1), make_step_case(2, status=None)
    )
    written_dfs = capture_writes(monkeypatch)
    assert ledger.append(batch_df, MONDAY)
    assert len(written_dfs) == writes
    assert collect_multiset(ledger.load().drop("file_date")) == collect_multiset(
        batch_df
    )


def test_empty_or_duplicate_batch_writes_nothing(spark, cases, tmp_path):
    ledger = DatedLedger(spark, str(tmp_path))
    ledger.append(
        cases(make_step_case(1)).withColumn("file_date", F.lit(MONDAY)), MONDAY
    )
    files_before = set(Path(tmp_path).rglob("*"))
    assert not ledger.append(cases(), TUESDAY)
    assert not ledger.append(cases(make_step_case(1)), MONDAY)
    assert set(Path(tmp_path).rglob("*")) == files_before


@pytest.mark.parametrize("file_date", [MONDAY, None])
def test_append_rejects_mismatched_file_date(spark, cases, tmp_path, file_date):
    batch_df = cases(make_step_case(1)).withColumn("file_date", F.lit(file_date))
    with pytest.raises(ValueError, match="other than the run date"):
        DatedLedger(spark, str(tmp_path)).append(batch_df, TUESDAY)


def test_dated_ledger_appends_to_existing_directory_per_day_layout(
    spark, cases, tmp_path
):
    with versions.publish(spark, str(tmp_path / "20230821")) as path:
        cases(make_step_case(1)).withColumn("file_date", F.lit(MONDAY)).write.parquet(
            path
        )
    ledger = DatedLedger(spark, str(tmp_path))
    assert ledger.append(cases(make_step_case(1), make_step_case(2)), TUESDAY)
    assert dict(collect_tuples(ledger.load().select("step_id", "file_date"))) == {
        1: MONDAY,
        2: TUESDAY,
    }
