"""Data quality gate: publish valid steps for downstream consumers and quarantine the rest."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.cases.findings import LABEL_SEPARATOR
from repairlens.checks.framework import with_check_results
from repairlens.checks.suite import Suite
from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import lookup
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import STEP_SCHEMA, STEP_ROW_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage import versions
from repairlens.storage.scratch import stage, temporary_folder

TRUSTED, QUARANTINE = DESTINATIONS = ("trusted", "quarantine")
CONFLICT_LABEL = "Conflicting key"

_RECORD_COLUMNS = [name for name in STEP_SCHEMA.names if name != "opn_map"]


@dataclass(frozen=True)
class QualityGateResult:
    """A flag for duplicate step keys (including exact duplicates) and row counts per table."""

    critical_error: bool
    row_counts: Mapping[str, int]


def _validate_records(feeds: Feeds, suite: Suite) -> DataFrame:
    """Deduplicate steps, adding row counts (``copies``) and failed check labels (``faults``)."""
    checks = suite.history_checks
    # A step has one check result per mapping row, so count duplicates from the original steps.
    combined_df = union_by_name(
        [
            with_check_results(feeds, checks),
            feeds.steps.withColumn("is_copy", F.lit(True)),
        ]
    )
    return combined_df.groupBy(*_RECORD_COLUMNS).agg(
        F.min("opn_map").alias("opn_map"),
        F.count("is_copy").alias("copies"),
        F.array(
            *[F.when(F.bool_or(check.name), check.label) for check in checks]
        ).alias("faults"),
    )


def publish_validated_steps(
    feeds: Feeds, folder: str, suite: Suite = Suite()
) -> QualityGateResult:
    """Atomically replace the trusted and quarantine tables in ``folder``.

    An interrupted run leaves the previous version in place. A step is trusted if it passes all
    step history checks and no conflicting record has the same key.
    """
    spark = feeds.steps.sparkSession
    with temporary_folder(spark, "gate") as scratch_dir, versions.publish(
        spark, folder
    ) as path:
        records_df = stage(_validate_records(feeds, suite), f"{scratch_dir}/records")
        key_counts_df = records_df.groupBy(*STEP_ROW_KEY).agg(
            F.count("*").alias("key_records"), F.sum("copies").alias("key_rows")
        )
        duplicate_keys_df = stage(
            key_counts_df.where("key_rows > 1"), f"{scratch_dir}/shared_keys"
        )
        conflict_label = F.when(F.col("key_records") > 1, CONFLICT_LABEL)
        reasons = F.nullif(
            F.concat_ws(LABEL_SEPARATOR, "faults", conflict_label), F.lit("")
        )
        routed_df = lookup(
            records_df,
            duplicate_keys_df,
            STEP_ROW_KEY,
            find_hot_keys(records_df, STEP_ROW_KEY),
        ).select(
            *STEP_SCHEMA.names,
            "copies",
            F.when(reasons.isNull(), TRUSTED)
            .otherwise(QUARANTINE)
            .alias("destination"),
            reasons.alias("reasons"),
        )
        row_counts = {
            name: stage(
                routed_df.where(F.col("destination") == name), f"{path}/{name}"
            ).count()
            for name in DESTINATIONS
        }
        return QualityGateResult(not duplicate_keys_df.isEmpty(), row_counts)


def read_validated_steps(
    spark: SparkSession, folder: str, destination: str
) -> DataFrame:
    """Read the published ``trusted`` or ``quarantine`` table."""
    version = versions.current(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return spark.read.parquet(f"{version}/{destination}")
