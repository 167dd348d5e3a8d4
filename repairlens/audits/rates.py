"""Check failure rates and hotspots in the step history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.checks.framework import with_check_results
from repairlens.checks.suite import Suite
from repairlens.functions.predicates import any_of
from repairlens.functions.times import month_start
from repairlens.operators.frames import (
    literal_table,
    record,
    explode_records,
    union_by_name,
)
from repairlens.operators.joins import join_small_summary
from repairlens.schemas import LABEL_COLUMN
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize


def failure_rates(feeds: Feeds, suite: Suite = Suite()) -> DataFrame:
    """Compute the share of steps that fail a check, by month and operation, with subtotals."""
    checked_df = with_check_results(feeds, suite.history_checks)
    is_flagged = any_of(F.col(check.name) for check in suite.history_checks)
    counts_df = checked_df.groupBy(
        month_start(F.col("datetime_checkin")).alias("month"), "operation"
    ).agg(F.count("*").alias("rows"), F.count_if(is_flagged).alias("flagged"))
    month = F.col("month")
    operation = F.col("operation")
    grains = explode_records(
        [
            record(grain="month_operation", month_start=month, operation=operation),
            record(grain="month", month_start=month, operation=None),
            record(grain="operation", month_start=None, operation=operation),
            record(grain="total", month_start=None, operation=None),
        ]
    )
    default_total_df = literal_table(counts_df.sparkSession, [{"grain": "total"}])
    return (
        union_by_name([counts_df.select(grains, "rows", "flagged"), default_total_df])
        .groupBy("grain", "month_start", "operation")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("step_rows"),
            F.zeroifnull(F.sum("flagged")).alias("flagged_rows"),
            F.try_divide(F.sum("flagged"), F.sum("rows")).alias("flagged_share"),
        )
    )


def _count_by_dimension(feeds: Feeds, suite: Suite) -> DataFrame:
    """Count in-scope and flagged steps per check and dimension value; totals have null ``trait``."""
    checkin = F.col("datetime_checkin")
    dimensions = {
        "operation": F.col("operation"),
        "unit_kind": F.col("sn_attr_code"),
        "month": month_start(checkin),
        "weekday": F.dayname(checkin.cast("date")),
        "hour": F.hour(checkin),
    }
    check_counts = [
        record(
            dh_failure=c.label,
            step_rows=F.count(c.name),
            flagged_rows=F.count_if(c.name),
        )
        for c in suite.history_checks
    ]
    checked_df = with_check_results(feeds, suite.history_checks).withColumns(dimensions)
    grouped_df = checked_df.groupingSets(
        [[], *[[name] for name in dimensions]], *dimensions
    ).agg(
        F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in dimensions]).alias(
            "trait"
        ),
        F.array(*check_counts).alias("counts"),
    )
    dimension_value = F.coalesce(*[F.col(name).cast("string") for name in dimensions])
    return grouped_df.select(
        "trait", dimension_value.alias("trait_value"), F.inline("counts")
    )


def failure_hotspots(
    feeds: Feeds, min_lift: float, min_score: float, suite: Suite = Suite()
) -> DataFrame:
    """Find the operations, unit types and time periods where a check's failure rate is elevated.

    ``lift`` is the slice's failure rate divided by the overall rate. ``score`` is its z-score
    against a random sample of the same size, which keeps small slices from standing out by chance.
    """
    slices_df = materialize(_count_by_dimension(feeds, suite))
    step_count = F.col("step_rows")
    flagged_count = F.col("flagged_rows")
    rate = F.col("overall_rate")
    totals_df = slices_df.where(F.isnull("trait")).select(
        LABEL_COLUMN,
        step_count.alias("all_rows"),
        F.try_divide(flagged_count, step_count).alias("overall_rate"),
    )
    expected_count = step_count * rate
    stddev = F.sqrt(
        expected_count * (1 - rate) * (1 - F.try_divide(step_count, "all_rows"))
    )
    scored_df = join_small_summary(
        slices_df.where(F.isnotnull("trait")), totals_df, [LABEL_COLUMN]
    ).select(
        LABEL_COLUMN,
        "trait",
        "trait_value",
        step_count,
        flagged_count,
        F.try_divide(flagged_count, expected_count).alias("lift"),
        F.try_divide(flagged_count - expected_count, stddev).alias("score"),
    )
    return scored_df.where((F.col("lift") >= min_lift) & (F.col("score") >= min_score))
