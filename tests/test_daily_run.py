"""Tests for the daily run from CSV exports to published cases, including reruns and crashes."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repairlens import Feeds, Suite, cli, run_daily
from repairlens.cases import ledgers
from repairlens.plans import gate
from repairlens.plans.daily import get_dated_ledger, get_snapshot_ledger
from repairlens.plans.gate import publish_validated_steps, read_validated_steps
from repairlens.plans.run_folder import RunFolder
from repairlens.plans.sql import MERGED_FINDINGS_SQL
from repairlens.plans.takeover import import_ledgers
from repairlens.sources.csv_files import write_csv
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_tuples,
    values,
    capture_writes,
)
from tests.worked_example import write_exports

THURSDAY, FRIDAY, SATURDAY = (date(2023, 8, day) for day in (24, 25, 26))
CHECKOUT_FILLED_IN = (
    "2023-08-23 08:00:00,\n",
    "2023-08-23 08:00:00,2023-08-23 10:00:00\n",
)
ENTRY_ON_TIME = ("13:00:01", "13:00:00")


class SimulatedCrash(BaseException):
    """Abort a run, bypassing its ``except Exception`` handlers."""


def read_raw_csv_rows(directory):
    """Count the rows in all CSV files under ``directory``, as an external reader would see them."""
    texts = [part_file.read_text() for part_file in directory.rglob("*.csv")]
    return sum(
        len(list(csv.DictReader(text.splitlines(keepends=True)))) for text in texts
    )


def test_each_run_publishes_cases_new_since_previous_run(spark, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    first_run = run_daily(spark, write_exports(tmp_path / "a"), output_dir, THURSDAY)
    assert first_run.critical_error
    assert sum(first_run.finding_counts.values()) == 18
    assert [df.count() for df in first_run.output.new_cases()] == [16, 2]
    assert set(first_run.output.reports()) == set(first_run.finding_counts)

    updated_exports = write_exports(tmp_path / "b", CHECKOUT_FILLED_IN)

    def crash_between_ledger_writes(message):
        if message == "Wrote the ledger of steps":
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_daily(
            spark,
            updated_exports,
            output_dir,
            FRIDAY,
            progress=crash_between_ledger_writes,
        )
    known_df = get_snapshot_ledger(spark, output_dir).load().steps
    assert collect_tuples(
        known_df.where("step_id = 6").select("datetime_checkout")
    ) == [(None,)]
    assert not list(Path(output_dir).rglob("20230825"))
    with pytest.raises(FileNotFoundError):
        RunFolder(spark, output_dir, FRIDAY).new_cases()

    expected_counts = {
        "20230825/reports": 18,
        "20230825/new_cases": 1,
        "ledgers/20230825": 18,
    }
    run_daily(spark, updated_exports, output_dir, FRIDAY)
    assert {
        subdir: read_raw_csv_rows(Path(output_dir, subdir))
        for subdir in expected_counts
    } == expected_counts

    rerun = run_daily(spark, updated_exports, output_dir, FRIDAY)
    assert values(rerun.output.new_cases().combined(), "step_id") == [6]
    for subdir, row_count in expected_counts.items():
        current_version = Path(output_dir, subdir, "_CURRENT").read_text()
        assert current_version.startswith("v00000002")
        assert read_raw_csv_rows(Path(output_dir, subdir, current_version)) == row_count
    assert get_snapshot_ledger(spark, output_dir).load().combined().count() == 18
    assert (
        run_daily(spark, updated_exports, output_dir, SATURDAY)
        .output.new_cases()
        .combined()
        .isEmpty()
    )

    cli.main(["run_history", output_dir], spark)
    history = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [
        (row["run_date"], row["found_rows"], row["new_rows"], row["cleared_rows"])
        for row in history
        if row["dh_failure"] == "Incorrect workorder format"
    ] == [("2023-08-24", 5, 5, 0), ("2023-08-25", 5, 1, 1), ("2023-08-26", 5, 0, 0)]

    cli.main(["superseded_output", output_dir], spark)
    superseded_paths = capsys.readouterr().out.splitlines()
    assert all("/20230825/" in path for path in superseded_paths)
    assert sorted(Path(path).name[:9] for path in superseded_paths) == ["v00000001"] * 3


def test_rerun_drops_empty_step_report_but_keeps_empty_rma_report(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    run_daily(spark, write_exports(tmp_path / "a"), output_dir, THURSDAY)
    corrected_exports = write_exports(
        tmp_path / "b", ENTRY_ON_TIME, (",Debug,", ",Repair Close,")
    )
    reports = run_daily(spark, corrected_exports, output_dir, THURSDAY).output.reports()
    assert "check_late_parameters" not in reports
    assert reports["check_open_rma_present"].isEmpty()
    assert values(reports["check_missing_parameters"], "step_id") == [4]


# The corruption in these exports is synthetic.
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ((",attribute_code,", ",attribute,"), "lacks the columns"),
        ((",503,", ",5o3,"), "attribute_code is not a valid bigint"),
    ],
)
def test_malformed_extract_fails_run_before_publishing(
    spark, tmp_path, damage, complaint
):
    with pytest.raises(Exception, match=complaint):
        run_daily(
            spark,
            write_exports(tmp_path / "in", damage),
            str(tmp_path / "out"),
            THURSDAY,
        )
    assert not (tmp_path / "out").exists()


def test_daily_command_applies_options(spark, tmp_path, capsys):
    args = [
        "daily",
        write_exports(tmp_path / "in"),
        str(tmp_path / "out"),
        "2023-08-24",
    ]
    exemption_args = ["--received-by", "2023-08-21", "--allowed", "RMA20:SCRAPPED"]
    cli.main([*args, *exemption_args, "--diagnosis-operations", "RMA09,RMA77"], spark)
    summary = json.loads(capsys.readouterr().out)
    counts = summary["findings"]
    assert set(summary["reports"]) == {name for name, count in counts.items() if count}
    assert counts["check_missing_parameters"] == 0
    assert counts["check_open_rma_present"] == 1
    assert counts["check_repair_close_status"] == 1
    assert list(Path(tmp_path, "out", "20230824", "new_cases").glob("v*/steps/*.csv"))


def test_daily_run_checks_extracts_merged_with_deliveries(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    merged_dir = str(tmp_path / "merged")
    for run_date in (THURSDAY, FRIDAY):
        cli.main(
            [
                "daily",
                awkward_dir,
                output_dir,
                str(run_date),
                "--merged-dir",
                merged_dir,
            ],
            spark,
        )
    thursday_cases, friday_cases = (
        RunFolder(spark, output_dir, run_date).new_cases()
        for run_date in (THURSDAY, FRIDAY)
    )
    assert_matches_sql(thursday_cases.combined(), MERGED_FINDINGS_SQL, awkward_dir)
    assert friday_cases.combined().isEmpty()


def test_query_command_accepts_typed_options_and_writes_parquet(
    spark, small_dir, tmp_path
):
    date_range_args = ["--first-day", "2023-08-01", "--last-day", "2023-08-02"]
    cli.main(
        [
            "check_freshness",
            small_dir,
            *date_range_args,
            "--to-parquet",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_list_and_pair_options_are_parsed():
    parse = cli.build_parser().parse_args
    assert parse(["backfill_runs", "in", "--run-dates", "2023-08-24"]).run_dates == [
        THURSDAY
    ]
    assert parse(["check_repair_close_exempt", "in", "--allowed", "A:B"]).allowed == [
        ("A", "B")
    ]


def test_cases_imported_into_dated_ledger_are_not_reported_as_new(spark, tmp_path):
    exports = write_exports(tmp_path / "a")
    output_dir = str(tmp_path / "out")
    steps_df, rmas_df = Suite().findings(Feeds.read(spark, exports))
    first_seen = F.date_sub(F.lit(THURSDAY), F.col("step_id").cast("int"))
    legacy_steps_df = steps_df.withColumn("file_date", first_seen)
    legacy_paths = [str(tmp_path / name) for name in ("steps.csv", "rmas.csv")]
    write_csv(legacy_steps_df, legacy_paths[0])
    write_csv(rmas_df.withColumn("dh_failure", F.lit("Not here")), legacy_paths[1])
    label_args = ["--labels", "Not here:Absent from shop floor"]

    updated_exports = write_exports(tmp_path / "b", CHECKOUT_FILLED_IN)
    for _ in ("first", "repeated"):
        cli.main(
            ["import_ledgers", output_dir, *legacy_paths, str(THURSDAY), *label_args],
            spark,
        )
        cli.main(
            ["daily", updated_exports, output_dir, str(FRIDAY), "--growing-ledger"],
            spark,
        )
        new_cases = RunFolder(spark, output_dir, FRIDAY).new_cases()
        assert values(new_cases.combined(), "step_id") == [6]
        appended_rows = collect_multiset(
            new_cases.steps.withColumn("file_date", F.lit(FRIDAY))
        )
        assert (
            collect_multiset(get_dated_ledger(spark, output_dir).load())
            == collect_multiset(legacy_steps_df) + appended_rows
        )

    reverted_run = run_daily(spark, exports, output_dir, SATURDAY, growing_ledger=True)
    assert reverted_run.output.new_cases().combined().isEmpty()


def test_ledger_migration_avoids_redundant_writes_and_comparisons(
    spark, awkward_dir, tmp_path, monkeypatch
):
    findings_df = Suite().step_findings(Feeds.read(spark, awkward_dir))
    bucket = F.col("step_id") % 4
    first_seen = F.when(bucket == 1, F.lit(THURSDAY)).when(bucket == 2, F.lit(SATURDAY))
    legacy_steps_df = findings_df.where(bucket > 0).withColumn("file_date", first_seen)
    legacy_path = str(tmp_path / "steps.csv")
    output_dir = str(tmp_path / "out")
    write_csv(legacy_steps_df.union(legacy_steps_df), legacy_path)

    written_dfs = capture_writes(monkeypatch)
    import_ledgers(
        spark, output_dir, legacy_path, str(tmp_path / "missing.csv"), THURSDAY
    )
    assert sum("file_date" in df.columns for df in written_dfs) == 2

    compared_dates = set()

    def spy_new_cases(batch, known, ignore, original_new_cases=ledgers.new_cases):
        compared_dates.update(collect_tuples(known.select("file_date")))
        return original_new_cases(batch, known, ignore)

    monkeypatch.setattr(ledgers, "new_cases", spy_new_cases)
    run_daily(spark, awkward_dir, output_dir, FRIDAY, growing_ledger=True)
    assert compared_dates == {(SATURDAY,)}
    legacy_rows = collect_multiset(legacy_steps_df)
    appended_rows = collect_multiset(
        findings_df.where(bucket == 0).withColumn("file_date", F.lit(FRIDAY))
    )
    assert (
        collect_multiset(get_dated_ledger(spark, output_dir).load())
        == legacy_rows + legacy_rows + appended_rows
    )


def test_missing_legacy_ledgers_are_imported_as_empty(spark, tmp_path):
    output_dir = str(tmp_path)
    missing_path = str(tmp_path / "missing.csv")
    import_ledgers(spark, output_dir, missing_path, missing_path, THURSDAY)
    assert get_snapshot_ledger(spark, output_dir).run_dates() == [THURSDAY]
    assert get_dated_ledger(spark, output_dir).load().isEmpty()


def test_quality_gate_crash_preserves_both_published_tables(
    spark, tmp_path, monkeypatch
):
    feeds = Feeds.read(spark, write_exports(tmp_path / "a"))
    output_dir = str(tmp_path / "gate")

    def count_published_rows():
        return {
            name: read_validated_steps(spark, output_dir, name).count()
            for name in gate.DESTINATIONS
        }

    first_run = publish_validated_steps(feeds, output_dir)
    assert first_run.critical_error and first_run.row_counts == count_published_rows()

    def crash_on_quarantine_write(df, path, original_stage=gate.stage):
        if path.endswith(gate.QUARANTINE):
            raise SimulatedCrash
        return original_stage(df, path)

    feeds_without_steps = feeds.replacing(
        process_steps=feeds.extracts["process_steps"].limit(0)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gate, "stage", crash_on_quarantine_write)
        publish_validated_steps(feeds_without_steps, output_dir)
    assert count_published_rows() == first_run.row_counts
    assert not publish_validated_steps(feeds_without_steps, output_dir).critical_error
    assert set(count_published_rows().values()) == {0}
