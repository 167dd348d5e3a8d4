"""A Bloom filter that finds the possible join results for each row's key without shuffling rows.

The filter has at most ``BLOCKS`` rows, so it is safe to broadcast at any data size. It has no false
negatives. More keys only cause more false positives, which the caller resolves with an exact join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSSIBLE_TAGS_COLUMN = "_possible"
# Must be a power of two.
BLOCKS = 2**18
MAX_TAGS = 16

_LANES = tuple(f"_lane_{number}" for number in range(4))


def _offsets(tag_count: int) -> dict[str, Column]:
    """Return a key's bit offset in each 64-bit lane of its block. Tag n uses bit ``offset + n``."""
    return {
        lane: F.pmod(
            F.shiftright("_digest", 20 + 10 * index), F.lit(65 - tag_count)
        ).cast("int")
        for index, lane in enumerate(_LANES)
    }


def with_possible_tags(
    df: DataFrame, digest: Column, members_df: DataFrame, tag_count: int = 1
) -> DataFrame:
    """Add the ``POSSIBLE_TAGS_COLUMN`` bitmask: bit n is set if ``digest`` may be a member with tag n.

    ``members_df`` must have two columns: a 64-bit digest and a tag less than ``tag_count``.
    """
    if tag_count > MAX_TAGS:
        raise ValueError(f"A filter tells at most {MAX_TAGS} tags apart")
    # Avoid ``pmod``: Spark treats it as nullable and would recompute each member's key for the null check.
    block = F.col("_digest").bitwiseAND(BLOCKS - 1)
    offsets = _offsets(tag_count)
    one, tag = F.lit(1).cast("long"), F.col("_tag")
    lane_aggs = [
        F.bit_or(F.call_function("shiftleft", one, offset + tag)).alias(lane)
        for lane, offset in offsets.items()
    ]
    blocks_df = (
        members_df.toDF("_digest", "_tag")
        .groupBy(block.alias("_block"))
        .agg(*lane_aggs)
    )
    shifted_lanes = [
        F.call_function("shiftright", F.col(lane), offset)
        for lane, offset in offsets.items()
    ]
    possible_tags = reduce(
        lambda acc, bits: acc.bitwiseAND(bits), shifted_lanes, F.lit(2**tag_count - 1)
    )
    return (
        df.withColumn("_digest", digest)
        .join(F.broadcast(blocks_df), block == F.col("_block"), "left")
        .select(*df.columns, F.zeroifnull(possible_tags).alias(POSSIBLE_TAGS_COLUMN))
    )
