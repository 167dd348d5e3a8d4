"""Step audits: unmapped operations, sequence faults and diagnoses."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.checks import standard
from repairlens.functions.predicates import holds
from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import lookup
from repairlens.operators.ordered import OrderedRows, max_of
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import LABEL_COLUMN, STEP_KEY
from repairlens.sources.feeds import Feeds

# The parameters that make up a diagnosis.
DIAGNOSIS_PARAMETERS = ("symptom", "cause", "remedy", "verdict")


def unmapped_operations(feeds: Feeds) -> DataFrame:
    """Summarize unmapped operation codes and suggest names by matching on the normalized code."""
    mapping = feeds.extracts["operations_mapping"]
    normalized_code = F.upper(F.trim("operation")).alias("spelling")
    usage = (
        standard.check_unknown_operation.run(feeds)
        .groupBy("operation")
        .agg(
            F.count("*").alias("finding_count"),
            F.count_distinct("serial_number").alias("serial_count"),
            F.min("datetime_checkin").alias("first_checkin"),
            F.max("datetime_checkin").alias("last_checkin"),
        )
    )
    known_codes = (
        mapping.select("operation").distinct().withColumn("in_mapping", F.lit(True))
    )
    names = (
        mapping.groupBy(normalized_code)
        .agg(F.min("opn_map").alias("suggested_name"))
        .dropna()
    )
    enriched = lookup(usage, known_codes, ["operation"]).fillna({"in_mapping": False})
    return lookup(enriched.select("*", normalized_code), names, ["spelling"]).drop(
        "spelling"
    )


def steps_after_shipment(feeds: Feeds) -> DataFrame:
    """Return steps of shipped units that started or ended after shipment, or are still open."""
    shipped_at = F.col("shipped_at")
    problem = (
        F.when(F.col("datetime_checkin") > shipped_at, "started_after")
        .when(F.isnull("datetime_checkout"), "still_open")
        .when(F.col("datetime_checkout") > shipped_at, "ended_after")
    )
    check = replace(
        standard.check_shipped_in_wip,
        shows=lambda: [shipped_at, problem.alias("problem")],
    )
    return check.run(feeds).where(F.isnotnull("problem")).drop(LABEL_COLUMN)


def get_step_time_ranges(steps: DataFrame) -> DataFrame:
    """Return each step's earliest check-in and latest checkout, excluding null serials."""
    return (
        steps.where(F.isnotnull("serial_number"))
        .groupBy(*STEP_KEY)
        .agg(
            F.min("datetime_checkin").alias("began"),
            F.max("datetime_checkout").alias("ended"),
        )
    )


def find_sequence_faults(steps: DataFrame) -> DataFrame:
    """Return steps that follow a gap in their serial's sequence or overlap the previous step."""
    partition_keys = ["serial_number"]
    ordered = OrderedRows.of(
        get_step_time_ranges(steps),
        partition_keys,
        ["trans_seq"],
        find_hot_keys(steps, partition_keys),
    )
    with_previous = ordered.with_preceding(
        previous=max_of(F.struct("trans_seq", "ended"))
    ).rows()
    previous_seq = F.col("previous.trans_seq")
    compared = with_previous.select(
        *STEP_KEY,
        previous_seq.alias("previous_seq"),
        (F.col("trans_seq") - previous_seq - 1).alias("missing_steps"),
        holds(F.col("began") < F.col("previous.ended")).alias("overlaps_previous"),
    )
    return compared.where((F.col("missing_steps") > 0) | F.col("overlaps_previous"))


def diagnosis_sheet(
    feeds: Feeds, parameters: Sequence[str] = DIAGNOSIS_PARAMETERS
) -> DataFrame:
    """Pivot entries to one row per diagnosis step with each parameter's latest non-null value."""
    name = F.col("parameter_name")
    is_answer = name.isin(*parameters) & F.isnotnull("parameter_value")
    answer = F.when(
        is_answer, F.struct("datetime_script", "parameter_id", "parameter_value")
    )
    entries = feeds.entries.select(
        *STEP_KEY, "parameter_id", name, answer.alias("answer")
    )
    steps = feeds.steps.where(standard.is_diagnosis(feeds.rules)).select(
        *STEP_KEY, "step_id"
    )

    def get_latest_value(parameter: str) -> Column:
        return F.max(F.when(name == parameter, F.col("answer")))[
            "parameter_value"
        ].alias(parameter)

    pivoted = (
        union_by_name([entries, steps])
        .where(F.isnotnull("serial_number"))
        .groupBy(*STEP_KEY)
        .agg(
            F.count("step_id").alias("step_rows"),
            F.count("parameter_id").alias("entry_count"),
            *map(get_latest_value, parameters),
        )
    )
    return pivoted.where(F.col("step_rows") > 0).drop("step_rows")
