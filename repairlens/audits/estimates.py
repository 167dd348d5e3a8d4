"""Approximate metrics from mergeable sketches, each computed in one scan without shuffling keys."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.checks.standard import check_late_parameters
from repairlens.functions.keys import clean_serial
from repairlens.functions.times import month_start, seconds_between
from repairlens.operators.frames import record, explode_records, union_by_name
from repairlens.sources.extracts import Extracts, row_timestamp
from repairlens.sources.feeds import Feeds

SHOP_FLOOR_TABLES = ("process_steps", "current_operations", "parameter_entries")

# 2**15 buckets give distinct counts a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The count error of a frequent key is at most about 3.5 * total rows / _MAX_ITEMS_TRACKED.
_MAX_ITEMS_TRACKED = 10_000


def _hash_serial_key(serial: Column, *extra_cols: Column | str) -> Column:
    # Hash the key because sketches ignore empty strings, which count as valid serials here.
    return F.when(serial.isNotNull(), F.xxhash64(clean_serial(serial), *extra_cols))


def estimate_key_counts(extracts: Extracts) -> DataFrame:
    """Count rows and estimate distinct serials and steps per shop-floor feed, monthly and overall."""
    keys_df = union_by_name(
        extracts[table].select(
            F.lit(table).alias("feed"),
            month_start(row_timestamp(table)).alias("month"),
            _hash_serial_key(F.col("serial_no")).alias("serial"),
            _hash_serial_key(F.col("serial_no"), "trans_seq").alias("step"),
        )
        for table in SHOP_FLOOR_TABLES
    )
    key_cols = ("serial", "step")
    monthly_df = keys_df.groupBy("feed", "month").agg(
        F.count("*").alias("rows"),
        *[F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(key) for key in key_cols],
    )
    month_label = F.coalesce(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("undated")
    )
    periods_df = monthly_df.withColumn(
        "period_name", F.explode(F.array(month_label, F.lit("all")))
    )
    return periods_df.groupBy("feed", "period_name").agg(
        F.sum("rows").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(key)).alias(f"{key}_estimate")
            for key in key_cols
        ],
    )


def estimate_serial_overlap(extracts: Extracts) -> DataFrame:
    """Estimate the union and intersection sizes of the serials in each pair of tables."""
    serial_cols = dict.fromkeys(SHOP_FLOOR_TABLES, "serial_no") | {
        "serialship": "serial_number"
    }
    serials_df = union_by_name(
        extracts[table].select(_hash_serial_key(F.col(column)).alias(table))
        for table, column in serial_cols.items()
    )
    sketches_df = serials_df.agg(
        *[F.theta_sketch_agg(t, _HLL_LG_CONFIG_K).alias(t) for t in serial_cols]
    )

    def estimate_overlap(left: str, right: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(left, right, _HLL_LG_CONFIG_K)
        )
        overlap = F.least(
            F.theta_sketch_estimate(F.theta_intersection(left, right)), union_size
        )
        return record(
            feed_a=left,
            feed_b=right,
            union_estimate=union_size,
            shared_estimate=overlap,
        )

    return sketches_df.select(
        explode_records(
            estimate_overlap(*pair) for pair in combinations(sorted(serial_cols), 2)
        )
    )


def estimate_entry_delays(feeds: Feeds) -> DataFrame:
    """Estimate quantiles of the delay from checkout to late entry, per diagnosis operation."""
    percentiles = (50, 90, 99)
    delay = seconds_between(
        F.col("datetime_checkout"), F.col("max_parameter_entry_datetime")
    )
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        check_late_parameters.run(feeds)
        .groupBy("operation")
        .agg(
            F.count("*").alias("finding_count"),
            *[
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def _find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    # A threshold at 75% of the requested share allows for sketch error in both directions.
    threshold = share * 0.75
    max_items = int(1 / threshold) + 2
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(_MAX_ITEMS_TRACKED)
    )
    items_df = df.agg(F.count("*").alias("rows"), top_k.alias("top")).select(
        "rows", F.inline("top")
    )
    frequent_df = items_df.where(
        F.isnotnull("item") & (F.col("count") >= F.col("rows") * threshold)
    )
    return frequent_df.select(
        F.col("item").cast("string").alias("key_value"),
        F.col("count").alias("row_estimate"),
    )


def find_frequent_keys(feeds: Feeds, share: float) -> DataFrame:
    """Return every key with at least ``share`` of its feed's rows, and none below ``share / 2``."""
    if share < 20 / _MAX_ITEMS_TRACKED:
        raise ValueError(
            f"The sketch cannot resolve a share below {20 / _MAX_ITEMS_TRACKED}"
        )
    key_sources = {
        "entry_serial": (feeds.entries, "serial_number"),
        "step_serial": (feeds.steps, "serial_number"),
        "step_rma": (feeds.steps, "rma_number"),
        "repair_record": (feeds.repairs, "rma_dim_id"),
    }
    return union_by_name(
        _find_frequent_values(df, column, share).select(
            F.lit(name).alias("key_name"), "*"
        )
        for name, (df, column) in key_sources.items()
    )
