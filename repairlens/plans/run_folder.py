"""Per-run CSV output for data remediation. Republishing replaces the previous output atomically."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from repairlens.cases.findings import GRAIN_SCHEMAS, Findings
from repairlens.cases.ledgers import format_run_folder, read_cases, read_findings
from repairlens.checks.suite import Suite
from repairlens.operators.frames import conform_to_schema, empty, union_by_name
from repairlens.schemas import LABEL_COLUMN, RMA_FINDING_SCHEMA, STEP_FINDING_SCHEMA
from repairlens.session import run_concurrently
from repairlens.sources.csv_files import read_csv, write_csv
from repairlens.storage import files, versions


def write_reports(findings: Findings, suite: Suite, path: str) -> None:
    """Write one report per check. Skip empty step reports, but always write RMA reports."""
    names_by_label = suite.names_by_label
    check_name_map = F.map_from_arrays(
        F.lit(list(names_by_label)), F.lit(list(names_by_label.values()))
    )
    steps = conform_to_schema(findings.steps, STEP_FINDING_SCHEMA, "The step report")
    steps = steps.withColumn("check_name", check_name_map[F.col(LABEL_COLUMN)])
    rmas = conform_to_schema(findings.rmas, RMA_FINDING_SCHEMA, "The RMA report")
    write_actions = [partial(write_csv, steps, f"{path}/steps", ["check_name"])]
    for check in suite.rma_checks:
        check_findings = rmas.where(F.col(LABEL_COLUMN) == check.label)
        write_actions.append(
            partial(write_csv, check_findings, f"{path}/rmas/check_name={check.name}")
        )
    run_concurrently(steps.sparkSession, write_actions)


@dataclass(frozen=True)
class RunFolder:
    """The published output for one run date, stored under ``<output>/<yyyyMMdd>``."""

    spark: SparkSession
    output_dir: str
    run_date: date

    def next_reports(self) -> AbstractContextManager[str]:
        """Yield a staging path whose contents replace the published reports on exit."""
        return self._next("reports")

    def next_new_cases(self) -> AbstractContextManager[str]:
        """Yield a staging path whose contents replace the published new cases on exit."""
        return self._next("new_cases")

    def report_paths(self, grain: str = "*") -> dict[str, str]:
        """Return published report directories by check name, for one grain or both (default)."""
        paths = files.matching(
            self.spark, f"{self._current('reports')}/{grain}/check_name=*"
        )
        return {path.rpartition("=")[2]: path for path in paths}

    def reports(self) -> dict[str, DataFrame]:
        """Read the published reports, keyed by check name."""
        readers = {
            check_name: partial(read_cases, self.spark, path, grain)
            for grain in GRAIN_SCHEMAS
            for check_name, path in self.report_paths(grain).items()
        }
        return dict(zip(readers, run_concurrently(self.spark, readers.values())))

    def report_rows(self) -> DataFrame:
        """Return the union of all published reports, with ``check_name`` as the first column."""

        def read_grain_reports(grain: str) -> DataFrame:
            schema = StructType(
                [StructField("check_name", StringType()), *GRAIN_SCHEMAS[grain]]
            )
            if not self.report_paths(grain):
                return empty(self.spark, schema)
            return read_csv(self.spark, f"{self._current('reports')}/{grain}", schema)

        return union_by_name(map(read_grain_reports, GRAIN_SCHEMAS))

    def new_cases_path(self) -> str:
        """Return the directory containing the published new cases for both grains."""
        return self._current("new_cases")

    def new_cases(self) -> Findings:
        """Read the published new cases."""
        return read_findings(self.spark, self.new_cases_path())

    def _folder(self, subdir: str) -> str:
        return f"{self.output_dir}/{format_run_folder(self.run_date)}/{subdir}"

    def _next(self, subdir: str) -> AbstractContextManager[str]:
        staging_dir = f"{self.output_dir}/{versions.STAGING_DIR}"
        return versions.publish_from(self.spark, staging_dir, self._folder(subdir))

    def _current(self, subdir: str) -> str:
        version_path = versions.current(self.spark, self._folder(subdir))
        if version_path is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._folder(subdir)}"
            )
        return version_path
