"""Migrate ledgers from a previous installation so its known cases are not reported as new."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repairlens.cases.findings import Findings
from repairlens.cases.ledgers import read_case_file
from repairlens.operators.frames import empty
from repairlens.plans.daily import get_dated_ledger, get_snapshot_ledger
from repairlens.schemas import DATED_CASE_SCHEMA, LABEL_COLUMN, RMA_FINDING_SCHEMA
from repairlens.storage import files
from repairlens.storage.scratch import stage, temporary_folder


def import_ledgers(
    spark: SparkSession,
    output_dir: str,
    steps_csv: str,
    rmas_csv: str,
    last_run: date,
    labels: Mapping[str, str] | None = None,
) -> None:
    """Import the step and RMA CSV ledgers as known cases for daily runs after ``last_run``.

    The step ledger seeds the dated ledger, preserving each case's ``file_date``. Both ledgers are
    also saved as the snapshot for ``last_run``, so later runs can use either ledger type.
    ``labels`` maps legacy failure labels to current ones; unmapped labels are unchanged. A missing
    file is treated as an empty ledger, duplicate rows are preserved, and the import is idempotent.
    """

    def read_ledger(path: str, schema: StructType) -> DataFrame:
        if not files.exists(spark, path):
            return empty(spark, schema)
        return read_case_file(spark, path, schema).replace(
            dict(labels or {}), subset=[LABEL_COLUMN]
        )

    with temporary_folder(spark, "ledger-import") as scratch_dir:
        steps = stage(read_ledger(steps_csv, DATED_CASE_SCHEMA), f"{scratch_dir}/steps")
        rmas = stage(read_ledger(rmas_csv, RMA_FINDING_SCHEMA), f"{scratch_dir}/rmas")
        get_dated_ledger(spark, output_dir).take_over(steps)
        get_snapshot_ledger(spark, output_dir).save(Findings(steps, rmas), last_run)
