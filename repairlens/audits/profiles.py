"""Data profiling of the raw extracts: columns, codes, keys, references and value formats."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions.keys import workorder_suffix
from repairlens.functions.parsing import parse_decimal, parse_duration_seconds
from repairlens.functions.predicates import is_digits
from repairlens.functions.times import SECONDS_PER_DAY, month_start
from repairlens.operators.frames import (
    evaluate_once,
    literal_table,
    record,
    explode_records,
    union_by_name,
)
from repairlens.operators.joins import join_small_summary
from repairlens.operators.quantiles import exact_quantiles
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the data type, row count and non-null count of each column."""
    counts_df = df.agg(
        F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in df.columns]
    )
    return counts_df.select(
        explode_records(
            record(
                table_name=table_name,
                column_name=name,
                data_type=data_type.removesuffix("_ntz"),
                row_count=F.col("_rows"),
                non_null_count=F.col(name),
            )
            for name, data_type in df.dtypes
        )
    )


def audit_key_uniqueness(df: DataFrame, table_name: str) -> DataFrame:
    """Count duplicate keys in the first column, distinguishing exact duplicates from conflicts."""
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(df.columns[0]).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    return key_counts_df.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(F.sum("_versions")).alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
        F.zeroifnull(F.max("_rows")).alias("max_rows_per_key"),
    )


def value_domain(feeds: Feeds) -> DataFrame:
    """Count the values of each code column, including absent values that the rules require."""
    rules = feeds.rules
    required_values = {
        "process_steps": {"operation": rules.diagnosis_operations, "status": ()},
        "rma_dim": {"fa_location": rules.sites, "created_from": ()},
        "rma_operations": {
            "process_status": (rules.created, rules.received, rules.shipped)
        },
        "repair_status": {"status": (rules.repair_closed,)},
    }
    observed_df = union_by_name(
        feeds.extracts[table].select(
            explode_records(
                record(
                    table_name=table,
                    column_name=name,
                    code_value=F.col(name),
                    wanted=False,
                )
                for name in columns
            )
        )
        for table, columns in required_values.items()
    )
    required_rows = [
        {"table_name": table, "column_name": name, "code_value": value, "wanted": True}
        for table, columns in required_values.items()
        for name, values in columns.items()
        for value in values
    ]
    return (
        union_by_name(
            [observed_df, literal_table(observed_df.sparkSession, required_rows)]
        )
        .groupBy("table_name", "column_name", "code_value")
        .agg(
            F.count_if(~F.col("wanted")).alias("row_count"),
            F.bool_or("wanted").alias("is_required"),
        )
    )


def orphan_references(feeds: Feeds) -> DataFrame:
    """Find foreign keys with no matching row in the referenced extract."""
    rma_df = feeds.extracts["rma_dim"]

    def select_step_key(df: DataFrame) -> DataFrame:
        return df.select("serial_number", F.col("trans_seq").alias("key_value"))

    def select_id(df: DataFrame, column: str = "id") -> DataFrame:
        return df.select(F.col(column).alias("key_value"))

    relations = {
        "entry_step": (select_step_key(feeds.entries), select_step_key(feeds.steps)),
        "unit_serial": (
            select_id(rma_df, "serial_detail_id"),
            select_id(feeds.extracts["serialship"]),
        ),
        "logistics_unit": (select_id(feeds.logistics, "rma_dim_id"), select_id(rma_df)),
        "repair_unit": (select_id(feeds.repairs, "rma_dim_id"), select_id(rma_df)),
    }
    keys_df = union_by_name(
        side_df.withColumns(
            {"relation": F.lit(relation), "is_target": F.lit(is_target)}
        )
        for relation, sides in relations.items()
        for side_df, is_target in zip(sides, (False, True))
    )
    key_counts_df = keys_df.groupBy("relation", "serial_number", "key_value").agg(
        F.count("*").alias("row_count"), F.bool_or("is_target").alias("has_target")
    )
    return key_counts_df.where(~F.col("has_target")).drop("has_target")


def workorder_shapes(steps_df: DataFrame) -> DataFrame:
    """Group work orders whose suffix after ``RMA`` is not purely numeric by format pattern.

    In a pattern, ``9`` stands for a run of digits and ``A`` for a run of letters.
    """
    suffix = F.col("suffix")
    workorders_df = steps_df.groupBy("workorder").count()
    non_numeric_df = workorders_df.select(
        "*", evaluate_once(suffix=workorder_suffix(F.col("workorder")))
    ).where(suffix.isNotNull() & ~is_digits(suffix))
    pattern = F.regexp_replace(
        F.regexp_replace(suffix, "[0-9]+", "9"), "[A-Za-z]+", "A"
    )
    return non_numeric_df.groupBy(pattern.alias("shape")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("workorder_count"),
        F.min("workorder").alias("example"),
    )


def profile_event_times(raw_history_df: DataFrame) -> DataFrame:
    """Count repair events per month with a missing, unparseable, valid or out-of-range time."""
    seconds = parse_duration_seconds(F.col("event_time"))
    time_class = (
        F.when(F.isnull("event_time"), "missing")
        .when(seconds < SECONDS_PER_DAY - 1, "within_day")
        .when(seconds.isNull(), "unreadable")
        .otherwise("past_limit")
    )
    return raw_history_df.groupBy(
        month_start(F.col("event_date")).alias("month_start"),
        time_class.alias("time_class"),
    ).agg(F.count("*").alias("row_count"))


def find_suspect_values(
    entries_df: DataFrame,
    min_numeric_share: Fraction = Fraction(9, 10),
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Find non-numeric values and outliers in the entries of mostly numeric parameters.

    An outlier lies more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    group_cols = ["parameter_name"]
    numeric_value = F.col("number")
    non_null_df = entries_df.select(
        "parameter_id", *group_cols, "parameter_value"
    ).dropna()
    parsed_df = non_null_df.select(
        "*", evaluate_once(number=parse_decimal(F.col("parameter_value")))
    )
    counts_df = materialize(parsed_df.groupBy(*group_cols, "number").count())
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(numeric_value.isNotNull(), F.col("count"))).alias("numbers"),
    )
    numeric_params_df = totals_df.where(
        F.col("numbers") * min_numeric_share.denominator
        >= F.col("rows") * min_numeric_share.numerator
    )
    quartiles_df = exact_quantiles(
        join_small_summary(
            counts_df.where(numeric_value.isNotNull()), numeric_params_df, group_cols
        ),
        group_cols,
        value="number",
        weight="count",
        quantiles={"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    problem = F.when(numeric_value.isNull(), "not_a_number").when(
        ~numeric_value.between(q1 - margin, q3 + margin), "outlier"
    )
    classified_df = join_small_summary(parsed_df, quartiles_df, group_cols).select(
        *non_null_df.columns,
        q1.cast("double"),
        q3.cast("double"),
        problem.alias("problem")
    )
    return classified_df.where(F.isnotnull("problem"))
