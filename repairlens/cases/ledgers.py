"""Ledgers that persist cases between runs.

A snapshot ledger uses the latest run's findings, so a case that clears and recurs is new again.
A dated ledger stores the full case history, with the date each case was first seen.
"""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.cases.compare import new_cases
from repairlens.cases.findings import GRAIN_SCHEMAS, Findings
from repairlens.functions.keys import clean_serial
from repairlens.functions.predicates import differs
from repairlens.operators.frames import conform_to_schema, empty, estimate_input_bytes
from repairlens.operators.joins import prune_to_batch
from repairlens.schemas import DATED_CASE_SCHEMA
from repairlens.sources.csv_files import read_csv, write_csv
from repairlens.storage import files, versions
from repairlens.storage.scratch import stage, temporary_folder, write_compressed_parquet
from repairlens.storage.tables import BatchTable, read_parquet

log = logging.getLogger(__name__)

# Manually maintained case files use the header names from the source systems' exports.
_HEADER_ALIASES = {"OPN_Map": "opn_map", "RMA_dim_id": "rma_dim_id"}
# Subdirectory for a snapshot's Parquet copy. CSV readers skip underscore-prefixed names.
_PARQUET_COPY_DIR = "_parquet"


def format_run_folder(day: date) -> str:
    """Return the folder name for a run date."""
    return f"{day:%Y%m%d}"


def read_case_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a case CSV with the given schema, removing spreadsheet artifacts from serials."""
    cases = read_csv(spark, path, schema, aliases=_HEADER_ALIASES)
    return cases.withColumn("serial_number", clean_serial(F.col("serial_number")))


def read_cases(spark: SparkSession, path: str, grain: str) -> DataFrame:
    """Read a CSV of ``steps`` or ``rmas`` cases."""
    return read_case_file(spark, path, GRAIN_SCHEMAS[grain])


def add_parquet_copy(findings: Findings, staging_dir: str, path: str) -> None:
    """Add a Parquet copy to a snapshot so the next run can skip CSV parsing.

    ``staging_dir`` is the run's own scratch folder with the findings by grain. It is moved into
    place if the file system allows, so ``findings`` must not be read after this call.
    """
    if files.try_move(
        findings.steps.sparkSession, staging_dir, f"{path}/{_PARQUET_COPY_DIR}"
    ):
        return
    for grain, df in zip(GRAIN_SCHEMAS, findings):
        write_compressed_parquet(
            conform_to_schema(df, GRAIN_SCHEMAS[grain]),
            f"{path}/{_PARQUET_COPY_DIR}/{grain}",
        )


def write_findings(
    findings: Findings,
    path: str,
    on_written: Callable[[str], None] = lambda grain: None,
) -> None:
    """Write both grains as CSV tables under a path, each with a header even if it is empty."""
    for grain, df in zip(GRAIN_SCHEMAS, findings):
        write_csv(conform_to_schema(df, GRAIN_SCHEMAS[grain]), f"{path}/{grain}")
        on_written(grain)


def read_findings(spark: SparkSession, path: str) -> Findings:
    """Read findings written by :func:`write_findings`."""
    return Findings(
        *(read_cases(spark, f"{path}/{grain}", grain) for grain in GRAIN_SCHEMAS)
    )


@dataclass(frozen=True)
class SnapshotLedger:
    """A ledger that stores each run's findings as two CSV tables, published atomically."""

    spark: SparkSession
    folder: str

    def next_snapshot(self, run_date: date) -> AbstractContextManager[str]:
        """Return a context manager that yields an output path and publishes it on success."""
        staging_dir = f"{self.folder}/{versions.STAGING_DIR}"
        return versions.publish_from(
            self.spark, staging_dir, f"{self.folder}/{format_run_folder(run_date)}"
        )

    def save(self, findings: Findings, run_date: date) -> None:
        """Publish the findings as the snapshot for ``run_date``, even if they are empty."""
        with self.next_snapshot(run_date) as path:
            write_findings(findings, path)

    def run_dates(self) -> list[date]:
        """Return the dates that have a complete snapshot, oldest first."""
        return sorted(
            map(
                date.fromisoformat,
                versions.get_current_versions_by_name(self.spark, self.folder),
            )
        )

    def load(self, up_to: date | None = None, prefer_typed: bool = False) -> Findings:
        """Load the latest snapshot (on or before ``up_to``, if given), or empty findings if none.

        With ``prefer_typed``, read the Parquet copy when available.
        """
        snapshots = versions.get_current_versions_by_name(self.spark, self.folder)
        days = [
            day for day in snapshots if up_to is None or day <= format_run_folder(up_to)
        ]
        if not days:
            return Findings(
                *(empty(self.spark, schema) for schema in GRAIN_SCHEMAS.values())
            )
        parquet_dir = f"{snapshots[max(days)]}/{_PARQUET_COPY_DIR}"
        if prefer_typed and files.exists(self.spark, parquet_dir):
            return Findings(
                *(
                    read_parquet(self.spark, [f"{parquet_dir}/{g}"], GRAIN_SCHEMAS[g])
                    for g in GRAIN_SCHEMAS
                )
            )
        return read_findings(self.spark, snapshots[max(days)])


def with_file_date(batch: DataFrame, run_date: date) -> DataFrame:
    """Add the run date as ``file_date``; raise ``ValueError`` if an existing value differs."""
    if "file_date" not in batch.columns:
        return batch.withColumn("file_date", F.lit(run_date))
    if not batch.where(
        differs(F.col("file_date").try_cast("date"), F.lit(run_date))
    ).isEmpty():
        raise ValueError(
            f"The batch carries a file_date other than the run date {run_date}"
        )
    return batch


@dataclass(frozen=True)
class DatedLedger:
    """An append-only Parquet table of step cases."""

    spark: SparkSession
    folder: str

    def load(self) -> DataFrame:
        """Load all cases with their ``file_date``, or an empty DataFrame if there are none."""
        # Ledgers created by earlier releases also have one folder per day.
        legacy_paths = versions.list_complete_versions(
            self.spark, f"{self.folder}/[0-9]*"
        )
        return (
            self._additions()
            .read()
            .union(read_parquet(self.spark, legacy_paths, DATED_CASE_SCHEMA))
        )

    def append(
        self,
        findings: DataFrame,
        run_date: date,
        steps: DataFrame | None = None,
        *,
        since: date | None = None,
    ) -> bool:
        """Append findings that are not yet in the ledger and return whether any were added.

        Idempotent: cases already added for this date are skipped too. If the findings come from a
        small set of ``steps``, pass it to compare against only those steps' cases. Pass ``since``
        to skip undated cases and those before that date, provided no finding can match them.
        """
        batch = conform_to_schema(
            with_file_date(findings, run_date), DATED_CASE_SCHEMA, "The batch"
        )
        known = self.load()
        if since is not None:
            known = known.where(F.col("file_date") >= F.lit(since))
        if steps is not None:
            known = prune_to_batch(known, steps, ["step_id"])
        if not (any_added := self._add_unknown(batch, known, ignore=["file_date"])):
            log.info("No new cases on %s", run_date)
        return any_added

    def take_over(self, cases: DataFrame) -> bool:
        """Import another ledger's cases with their dates, skipping existing (case, date) pairs."""
        return self._add_unknown(
            conform_to_schema(cases, DATED_CASE_SCHEMA, "The ledger"),
            self.load(),
            ignore=[],
        )

    def _additions(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/additions", DATED_CASE_SCHEMA, ["step_id"]
        )

    def _add_unknown(
        self, batch: DataFrame, known: DataFrame, ignore: list[str]
    ) -> bool:
        with temporary_folder(self.spark, "ledger-batch") as scratch_dir:
            if estimate_input_bytes(known):
                # Materialize the batch so that sampling it for hot keys is cheap.
                batch = stage(batch, f"{scratch_dir}/batch")
            new_rows = stage(new_cases(batch, known, ignore), f"{scratch_dir}/unknown")
            if any_added := not new_rows.isEmpty():
                self._additions().append(
                    new_rows, self._additions().next_id(), f"{scratch_dir}/unknown"
                )
        return any_added
