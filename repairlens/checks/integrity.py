"""Feed-level integrity checks, which raise alerts instead of opening cases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions.keys import clean_serial
from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import find_duplicate_key_rows, without_match
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import STEP_ROW_KEY, UNIT_KEY
from repairlens.sources.extracts import (
    STEP_TABLES,
    TIMED_TABLES,
    Extracts,
    row_timestamp,
)
from repairlens.sources.feeds import Feeds

_BASELINE_LAG_DAYS = (7, 14, 21, 28)
# A 1-in-N hash sample of the keys is checked for duplicates before the remaining keys.
_FIRST_SEARCH = 16


def find_duplicate_key_steps(extracts: Extracts) -> DataFrame:
    """Return steps with a duplicate (serial, step number, unit type) key."""
    steps_df = extracts["process_steps"].withColumn(
        "serial_number", clean_serial(F.col("serial_no"))
    )
    step_keys_df = steps_df.select("step_id", "serial_no", *STEP_ROW_KEY)
    return find_duplicate_key_rows(step_keys_df, STEP_ROW_KEY, "key_count")


def has_critical_error(feeds: Feeds) -> bool:
    """Return whether any step key is duplicated, without fetching the duplicate rows.

    One duplicate is enough, so a small sample of the keys is checked first to allow an early exit.
    """
    in_sample = F.xxhash64(*STEP_ROW_KEY) % _FIRST_SEARCH == 0
    splits = (
        feeds.steps.where(predicate).groupBy(*STEP_ROW_KEY)
        for predicate in (in_sample, ~in_sample)
    )
    return any(
        not split.count().where(F.col("count") > 1).isEmpty() for split in splits
    )


def find_units_without_current_step(feeds: Feeds) -> DataFrame:
    """Return portal units that are missing from the current-step feed."""
    hot_keys = find_hot_keys(feeds.units, UNIT_KEY)
    return without_match(feeds.units, feeds.current_steps, UNIT_KEY, hot_keys)


def _select_activity(extracts: Extracts, table: str) -> DataFrame:
    event_time = row_timestamp(table)
    if table in STEP_TABLES:
        event_time = F.greatest(event_time, "datetime_checkout")
    return extracts[table].select(
        F.lit(table).alias("feed"),
        event_time.cast("date").alias("run_date"),
        event_time.alias("time"),
    )


def compute_daily_activity(
    extracts: Extracts, first_day: date, last_day: date
) -> DataFrame:
    """Return the row count, latest activity to date and stale flag per timestamped feed and day."""
    activity_df = union_by_name(
        _select_activity(extracts, table) for table in TIMED_TABLES
    )
    day_offsets_df = activity_df.sparkSession.range(
        0, (last_day - first_day).days + 1, 1, 1
    )
    calendar_df = day_offsets_df.select(
        F.explode(F.lit(list(TIMED_TABLES))).alias("feed"),
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("run_date"),
    )
    # Clamp all earlier activity to the day before the period to bound the window below.
    run_date = F.col("run_date")
    padded_df = union_by_name([activity_df, calendar_df]).where(
        run_date <= F.lit(last_day)
    )
    padded_df = padded_df.withColumn(
        "run_date", F.greatest(run_date, F.date_sub(F.lit(first_day), 1))
    )
    cumulative_window = Window.partitionBy("feed").orderBy("run_date")
    daily_df = padded_df.groupBy("feed", "run_date").agg(
        F.count("time").alias("rows_on_day"),
        F.max(F.max("time")).over(cumulative_window).alias("last_activity"),
        (F.count("time") == 0).alias("is_stale"),
    )
    return daily_df.where(run_date >= F.lit(first_day))


def detect_volume_drops(activity_df: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Return days from :func:`compute_daily_activity` below ``min_ratio`` of the baseline volume.

    The baseline is the median for the same weekday over the previous four weeks, so the first four
    weeks are never reported.
    """
    feed_window = Window.partitionBy("feed").orderBy("run_date")
    lagged_counts = [
        F.lag("rows_on_day", days).over(feed_window) for days in _BASELINE_LAG_DAYS
    ]
    median = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    ) / 2
    baseline_df = activity_df.select(
        "feed", "run_date", "rows_on_day", median.alias("usual_rows")
    )
    return baseline_df.where(F.col("rows_on_day") < F.col("usual_rows") * min_ratio)
