"""Deterministic previews of a large DataFrame: the first N rows or a fixed-size random sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions.keys import row_text

_DOUBLE_BITS = 53


def first_rows(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first ``limit`` rows, sorted ascending by all columns with nulls last.

    Returns the input unchanged if ``limit`` is None or 0.
    """
    if not limit:
        return df
    return df.orderBy(*[F.asc_nulls_last(name) for name in df.columns]).limit(limit)


def sample_rows(df: DataFrame, size: int | None = None, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if it is None or 0.

    Each occurrence of a row gets an exponentially distributed sort key from a hash of its values,
    and the smallest keys are selected, so the sample is independent of input order and
    partitioning. At most ``size`` duplicates of a row can be selected. Their keys are generated
    directly as the smallest order statistics over all its duplicates (Renyi's representation), so
    a heavily duplicated row is never fully exploded.
    """
    if not size:
        return df
    columns = df.columns
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates_df = counts_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1))
    )
    row_hash = F.xxhash64(F.lit(seed), row_text(columns), "_copy")
    uniform = (
        F.shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) + 1
    ) / 2.0**_DOUBLE_BITS
    spacing = -F.log(uniform) / (F.col("_copies") - F.col("_copy"))
    scored_df = candidates_df.withColumn(
        "_wait", F.sum(spacing).over(Window.partitionBy(*columns).orderBy("_copy"))
    )
    return scored_df.orderBy("_wait", *columns).limit(size).select(*columns)
