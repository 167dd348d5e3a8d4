"""Anomaly detection. Baselines are computed from the feeds, as no reference table defines them."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.parsing import parse_decimal
from repairlens.functions.times import timestamp_literal
from repairlens.operators.frames import evaluate_once
from repairlens.operators.joins import inner_join, join_small_summary, without_match
from repairlens.operators.ordered import OrderedRows, max_of, sum_of
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import STEP_KEY, UNIT_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize


def _compute_group_shares(
    items_df: DataFrame, groups_df: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Compute ``usual_share``: each (group, item) count over the group's size in ``groups_df``."""
    sizes_df = groups_df.groupBy(group_col).agg(F.count("*").alias("size"))
    counts_df = inner_join(
        items_df.groupBy(group_col, item_col).count(), sizes_df, [group_col]
    )
    return counts_df.select(
        group_col, item_col, (F.col("count") / F.col("size")).alias("usual_share")
    )


def omitted_parameters(feeds: Feeds, min_share: float) -> DataFrame:
    """Return one row per completed step and missing attribute that its operation usually records.

    Steps with no entries are excluded, since that is a separate failure type.
    """
    completed_df = feeds.steps.dropna(
        subset=["serial_number", "operation", "datetime_checkout"]
    )
    recorded_df = materialize(
        inner_join(
            feeds.entries.select(*STEP_KEY, "attribute_code").distinct(),
            completed_df.select(*STEP_KEY, "operation").distinct(),
            STEP_KEY,
        )
    )
    steps_df = recorded_df.drop("attribute_code").distinct()
    shares_df = _compute_group_shares(
        recorded_df, steps_df, "operation", "attribute_code"
    )
    expected_df = join_small_summary(
        steps_df, shares_df.where(F.col("usual_share") >= min_share), ["operation"]
    )
    return without_match(expected_df, recorded_df, recorded_df.columns)


def find_rare_transitions(steps_df: DataFrame, max_share: float) -> DataFrame:
    """Find steps whose operation rarely follows the unit's previous operation."""
    deduped_df = (
        steps_df.dropna(subset=["serial_number", "operation"])
        .groupBy(*UNIT_KEY, "trans_seq")
        .agg(F.min("operation").alias("operation"))
    )
    ordered = OrderedRows.of(
        deduped_df, UNIT_KEY, ["trans_seq"], find_hot_keys(steps_df, UNIT_KEY)
    )
    lagged_df = ordered.with_preceding(
        previous=max_of(F.struct("trans_seq", "operation"))
    ).rows()
    transitions_df = materialize(
        lagged_df.where(F.isnotnull("previous")).select(
            *deduped_df.columns,
            F.col("previous.trans_seq").alias("previous_seq"),
            F.col("previous.operation").alias("previous_operation"),
        )
    )
    transition_cols = ["previous_operation", "operation"]
    rare_df = _compute_group_shares(
        transitions_df, transitions_df, *transition_cols
    ).where(F.col("usual_share") < max_share)
    return join_small_summary(transitions_df, rare_df, transition_cols)


def detect_value_drift(
    entries_df: DataFrame, since: datetime, false_alarm_rate: float
) -> DataFrame:
    """Test whether each parameter's numeric distribution differs before and after ``since``.

    This is the two-sample Kolmogorov-Smirnov test on all values: ``distance`` is the maximum
    difference between the empirical CDFs, from 0 for identical ones to 1 for disjoint ranges.
    """
    group_cols = ["parameter_name"]
    is_recent = F.col("datetime_script") >= timestamp_literal(since)
    numeric_value = evaluate_once(number=parse_decimal(F.col("parameter_value")))
    counts_df = (
        entries_df.select(*group_cols, "datetime_script", numeric_value)
        .dropna()
        .groupBy(*group_cols, "number")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
    )
    ordered = OrderedRows.of(counts_df, group_cols, ["number"])
    cumulative = ordered.with_preceding(
        earlier_below=sum_of(F.col("earlier")), recent_below=sum_of(F.col("recent"))
    )
    sizes_df = (
        ordered.rows()
        .groupBy(*group_cols)
        .agg(
            F.sum("earlier").alias("earlier_values"),
            F.sum("recent").alias("recent_values"),
        )
    )
    earlier_count = F.col("earlier_values")
    recent_count = F.col("recent_values")
    ks_statistic = F.max(
        F.abs(
            F.col("earlier_below") / earlier_count
            - F.col("recent_below") / recent_count
        )
    )
    critical_value = F.sqrt(
        (1 / earlier_count + 1 / recent_count) * math.log(2 / false_alarm_rate) / 2
    )
    return (
        join_small_summary(
            cumulative.rows(),
            sizes_df.where(F.least(earlier_count, recent_count) > 0),
            group_cols,
        )
        .groupBy(*sizes_df.columns)
        .agg(
            ks_statistic.alias("distance"),
            (ks_statistic > critical_value).alias("has_drifted"),
        )
    )
