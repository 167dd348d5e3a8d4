"""Join on equal keys plus one inequality, at a cost proportional to the output size.

Applying the inequality as a join filter would compare every pair within a key, even if none match.
Instead, each side is first filtered to rows with at least one match. The earlier rows of each key
are then ranked by time, so a later row matches a prefix of that ranking and is replicated only to
the rank blocks that cover the prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import inner_join
from repairlens.operators.ordered import OrderedRows, sum_of
from repairlens.operators.skew import Keys, find_hot_keys
from repairlens.storage.scratch import materialize

# Each later row is compared with fewer than this many non-matching rows.
RANKS_PER_BLOCK = 256


def _with_bound(
    df: DataFrame, other_df: DataFrame, keys: Keys, bound: Column
) -> DataFrame:
    bounds_df = other_df.groupBy(*keys).agg(bound.alias("_bound"))
    return inner_join(df, bounds_df, keys, find_hot_keys(df, keys))


def _build_timeline(
    earlier_df: DataFrame, start: str, later_df: DataFrame, end: str, keys: Keys
) -> DataFrame:
    """Union the distinct rows from both sides that have at least one match."""
    bound = F.col("_bound")
    later_df = _with_bound(later_df, earlier_df, keys, F.min(start)).where(
        F.col(end) > bound
    )
    later_df = materialize(later_df.drop("_bound").distinct())
    earlier_df = _with_bound(earlier_df, later_df, keys, F.max(end)).where(
        F.col(start) < bound
    )
    return materialize(union_by_name([earlier_df.drop("_bound").distinct(), later_df]))


def inequality_join(
    earlier_df: DataFrame, start: str, later_df: DataFrame, end: str, keys: Keys
) -> DataFrame:
    """Return the distinct row pairs with equal keys where ``end`` is strictly after ``start``.

    The inputs must share no columns other than the join keys. Rows with a null time never match.
    """
    timeline_df = _build_timeline(earlier_df, start, later_df, end, keys)
    is_earlier = F.isnotnull(start)
    sort_keys = [F.coalesce(start, end), is_earlier]
    ordered = OrderedRows.of(
        timeline_df, keys, sort_keys, find_hot_keys(timeline_df, keys)
    )
    ranked_df = ordered.with_preceding(_rank=sum_of(is_earlier.cast("int"))).rows()

    rank = F.col("_rank")
    earlier_by_block = ranked_df.where(is_earlier).select(
        *earlier_df.columns, rank, (rank - rank % RANKS_PER_BLOCK).alias("_block")
    )
    blocks = F.explode(F.sequence(F.lit(0), rank - 1, F.lit(RANKS_PER_BLOCK))).alias(
        "_block"
    )
    later_by_block = ranked_df.where(~is_earlier).select(
        *later_df.columns, rank.alias("_partners"), blocks
    )
    join_keys = [*keys, "_block"]
    hot = find_hot_keys(later_by_block, join_keys) if ordered.is_cut else ()
    pairs_df = inner_join(later_by_block, earlier_by_block, join_keys, hot).where(
        rank < F.col("_partners")
    )
    return pairs_df.drop("_block", "_rank", "_partners")
