"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.operators.joins import join_small_summary
from repairlens.operators.ordered import OrderedRows, sum_of


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per key: the value at rank ceil(q * n) of n ascending values.

    ``counts_df`` must have one row per key and non-null value, with its frequency in ``weight``.
    Unlike ``percentile``, this never collects a group's values in a single task.
    """
    ordered = OrderedRows.of(counts_df.select(*keys, value, weight), keys, [value])
    sizes_df = ordered.rows().groupBy(*keys).agg(F.sum(weight).alias("_size"))
    ranked_df = join_small_summary(
        ordered.with_preceding(_below=sum_of(F.col(weight))).rows(), sizes_df, keys
    )
    cumulative_weight = F.col("_below") + F.col(weight)
    return ranked_df.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    cumulative_weight * q.denominator >= F.col("_size") * q.numerator,
                    F.col(value),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ]
    )
