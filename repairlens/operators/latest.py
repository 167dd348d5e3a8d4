"""Deduplicate rows by keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_record(order: Sequence[str], columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the last row by ``order`` (nulls last) as a struct.

    Ties are broken by the remaining column values, so the result never depends on input order.
    """
    sort_fields = [field for name in order for field in (F.isnull(name), F.col(name))]
    return F.max(
        F.struct(*sort_fields, *[name for name in columns if name not in order])
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order``, treating null as the greatest value.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per input partition
    before the shuffle, and streaming DataFrames are supported.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        latest_record(order, value_columns).alias("_latest")
    )
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )
