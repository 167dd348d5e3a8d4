"""A run's findings and their aggregations. A finding is a source row with a failure label."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.functions.keys import row_key
from repairlens.operators.frames import conform_to_schema, literal_table, union_by_name
from repairlens.schemas import (
    LABEL_COLUMN,
    RMA_FINDING_SCHEMA,
    STEP_FINDING_SCHEMA,
    UNIT_KEY,
)

# Finding schema for each grain. Keys match the Findings fields and the storage folder names.
GRAIN_SCHEMAS = {"steps": STEP_FINDING_SCHEMA, "rmas": RMA_FINDING_SCHEMA}
LABEL_SEPARATOR = " | "


class Findings(NamedTuple):
    """Findings at the step grain and the portal unit (RMA) grain."""

    steps: DataFrame
    rmas: DataFrame

    def combined(self) -> DataFrame:
        """Union both grains by column name, filling missing columns with null."""
        return union_by_name(self)


def union_findings(results: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Conform check results to ``schema`` and union them; raise if a column is missing."""
    return union_by_name(
        conform_to_schema(df, schema, "A check's result") for df in results
    )


def count_by_label(findings: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count findings and distinct units per label, zero-filling ``labels`` with no findings."""
    labeled_units = findings.select(LABEL_COLUMN, F.struct(*UNIT_KEY).alias("unit"))
    expected_labels = literal_table(
        findings.sparkSession, [{LABEL_COLUMN: label} for label in labels]
    )
    grouped = union_by_name([labeled_units, expected_labels]).groupBy(LABEL_COLUMN)
    return grouped.agg(
        F.count("unit").alias("finding_count"),
        F.count_distinct("unit").alias("unit_count"),
        (F.count("unit") == 0).alias("is_empty"),
    )


def aggregate_labels(findings: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Concatenate each record's labels into one row, in the given order and including duplicates.

    Labels are counted instead of collected, so duplicates are combined before the shuffle. The job
    fails if a finding's label is not in ``labels``.
    """
    label = F.col(LABEL_COLUMN)
    error_message = F.concat_ws(" ", F.lit("Unlisted failure label:"), label)
    validated_label = F.when(label.isin(*labels), label).otherwise(
        F.raise_error(error_message)
    )
    label_arrays = [
        F.array_repeat(F.lit(text), F.count_if(label == text).cast("int"))
        for text in labels
    ]
    grouped = findings.withColumn(LABEL_COLUMN, validated_label).groupBy(
        *findings.drop(LABEL_COLUMN).columns
    )
    return grouped.agg(
        F.array_join(F.concat(*label_arrays), LABEL_SEPARATOR).alias(LABEL_COLUMN)
    )


def with_case_keys(findings: DataFrame) -> DataFrame:
    """Deduplicate findings, adding a row count (``copies``) and a stable ``case_key``."""
    cases = findings.groupBy(*findings.columns).agg(F.count("*").alias("copies"))
    return cases.withColumn("case_key", row_key(findings.columns))


def rank_rmas(findings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` RMAs per label, ranked by number of flagged units.

    Spark applies the rank limit before the window's shuffle, keeping each label's partition small.
    """
    per_rma = (
        findings.where(F.isnotnull("rma_number"))
        .groupBy(LABEL_COLUMN, "rma_number")
        .agg(
            F.count_distinct("serial_number").alias("serial_count"),
            F.count("*").alias("finding_count"),
        )
    )
    rank_window = Window.partitionBy(LABEL_COLUMN).orderBy(
        F.desc("serial_count"), F.desc("finding_count"), "rma_number"
    )
    ranked = per_rma.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top_n).select(
        LABEL_COLUMN, "place", "rma_number", "serial_count", "finding_count"
    )
