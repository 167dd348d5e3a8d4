"""Salted joins between rows and their group aggregates, for any number of skewed keys.

Every fingerprint of a heavily duplicated text is a hot key, so there are too many to list. Instead,
all rows are salted and each group's summary records its salts in a bitmask. The summary is
replicated only for those salts: a single-row group needs one copy, while a very large group is
spread over 64 tasks, which adaptive query execution can split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS = 64


def salted(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` that can vary even among duplicate rows. Materialize the result before use."""
    return df.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *columns), F.lit(_SALTS))
    )


def summarize(
    df: DataFrame, group_keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate salted rows by key, adding a ``salts`` bitmask of the salts in each group."""
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(*group_keys).agg(
        *agg_columns, F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    few: bool = False,
) -> DataFrame:
    """Join salted rows to their group aggregates from :func:`summarize`.

    Spark estimates the summary's size before it is exploded by salt and may greatly underestimate
    it. A broadcast join is therefore allowed only if the caller expects ``few`` groups.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
    group_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    exploded_df = summary_df.withColumn("salt", F.explode(group_salts)).drop("salts")
    return df.join(
        exploded_df if few else exploded_df.hint("merge"), [*join_keys, "salt"], how
    )
