"""Fuzzy joins on strings within a small edit distance, without a cross join.

Both sides are exploded into signatures such that similar strings always share at least one.
Candidate pairs are then verified on the full strings, so the result is exact. The signature scheme
for a target string depends on its bucket size and length:

- In a bucket with few targets, the bucket ID is the signature.
- A short string generates every variant with up to ``max_distance`` characters deleted (Bocek et
  al., "Fast Similarity Search in Large Dictionaries", 2007). These remain selective for sequential
  serial numbers within a lot.
- A long string would generate too many variants. It is split into ``max_distance + 1`` segments,
  at least one of which is unaffected by the edits (Li et al., "Pass-Join", 2011). Strings that
  share a segment form a bucket, and the search recurses on their remainders within that bucket, so
  a prefix common to all strings does not degrade into a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import inner_join
from repairlens.operators.skew import Keys, find_hot_keys
from repairlens.storage.scratch import materialize

# Up to this many targets, direct comparison is cheaper than generating a short string's deletion
# variants. For long strings, the threshold grows quadratically with length.
SMALL_BLOCK = 64
MAX_SHORT_TEXT_LENGTH = 32


def _deletion_variants(text: Column, max_distance: int) -> Column:
    def generate_deletions(variant: Column) -> Column:
        # Deleting past the last character is a no-op, which keeps the original variant.
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    variants = F.array(text)
    for _ in range(max_distance):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_splits(text: Column, max_distance: int, tolerance: int) -> Column:
    """Return each segment's bucket and remainder, for length and position within ``tolerance``."""
    offsets = F.sequence(F.lit(-tolerance), F.lit(tolerance))
    indices = F.sequence(F.lit(0), F.lit(max_distance))

    def split_segment(length: Column, shift: Column, index: Column) -> Column:
        width = F.floor(length / (max_distance + 1)).cast("int")
        start = F.greatest(index * width + shift + 1, F.lit(1))
        return F.struct(
            F.xxhash64("_bucket", length, index, text.substr(start, width)).alias(
                "_bucket"
            ),
            F.overlay(text, F.lit(""), start, width).alias("_rest"),
        )

    def split_for_length(length: Column) -> Column:
        by_shift = F.transform(
            offsets,
            lambda shift: F.transform(
                indices, lambda i: split_segment(length, shift, i)
            ),
        )
        return F.flatten(by_shift)

    return F.flatten(
        F.transform(offsets, lambda delta: split_for_length(F.length(text) + delta))
    )


def _repartition_by_remainder(df: DataFrame) -> DataFrame:
    # Spark estimates size before the explode, so it would otherwise use too few partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "_rest")


def _explode_signatures(df: DataFrame, max_distance: int, tolerance: int) -> DataFrame:
    """Explode strings that are short or in a small bucket into one row per signature."""
    remainder = F.col("_rest")
    is_small = F.col("_is_small")
    signatures = F.when(is_small, F.array("_bucket")).otherwise(
        _deletion_variants(remainder, max_distance)
    )
    eligible_df = _repartition_by_remainder(
        df.where(is_small | (F.length(remainder) - tolerance <= MAX_SHORT_TEXT_LENGTH))
    )
    # The sort-merge hint stops Spark from broadcasting a side that far exceeds its size estimate.
    return (
        eligible_df.withColumn("_signature", F.explode(signatures))
        .drop(remainder, is_small)
        .hint("merge")
    )


def _explode_segments(df: DataFrame, max_distance: int, tolerance: int) -> DataFrame:
    """Explode long strings in large buckets into one row per segment.

    A probe near the length threshold is treated as both short and long.
    """
    remainder = F.col("_rest")
    is_small = F.col("_is_small")
    long_df = _repartition_by_remainder(
        df.where(~is_small & (F.length(remainder) + tolerance > MAX_SHORT_TEXT_LENGTH))
    )
    passthrough_columns = df.drop("_bucket", remainder, is_small).columns
    return long_df.select(
        *passthrough_columns,
        F.inline(F.array_distinct(_segment_splits(remainder, max_distance, tolerance))),
    )


def _flag_small_buckets(
    probes_df: DataFrame, targets_df: DataFrame, bucket_keys: Keys
) -> list[DataFrame]:
    """Filter both sides to their shared buckets and add each bucket's ``_is_small`` flag."""
    probes_df, targets_df = materialize(probes_df), materialize(targets_df)
    length = F.col("target_length")
    size_threshold = (
        SMALL_BLOCK * F.greatest(F.min(length) / MAX_SHORT_TEXT_LENGTH, F.lit(1)) ** 2
    )
    buckets_df = (
        union_by_name(
            [probes_df, targets_df.withColumn("target_length", F.length("_rest"))]
        )
        .groupBy(*bucket_keys)
        .agg(
            F.count(length).between(1, F.count("*") - 1).alias("has_both_sides"),
            (F.count(length) <= size_threshold).alias("_is_small"),
        )
        .where("has_both_sides")
        .drop("has_both_sides")
    )
    return [
        inner_join(side, buckets_df, bucket_keys, find_hot_keys(side, bucket_keys))
        for side in (probes_df, targets_df)
    ]


def _find_candidate_pairs(
    probes_df: DataFrame, targets_df: DataFrame, bucket_keys: Keys, max_distance: int
) -> DataFrame:
    """Find pairs that share a signature. Each recursion shrinks strings by a constant factor."""
    sides = _explode_signatures(
        probes_df, max_distance, max_distance
    ), _explode_signatures(targets_df, max_distance, 0)
    pairs_df = inner_join(*sides, [*bucket_keys, "_signature"])
    probes_df = _explode_segments(probes_df, max_distance, max_distance)
    targets_df = _explode_segments(targets_df, max_distance, 0)
    if targets_df.isEmpty():
        return pairs_df
    rebucketed_sides = _flag_small_buckets(
        probes_df.distinct(), targets_df, bucket_keys
    )
    return union_by_name(
        [pairs_df, _find_candidate_pairs(*rebucketed_sides, bucket_keys, max_distance)]
    )


def _bucket_distinct_texts(df: DataFrame, text: str, block: Keys = ()) -> DataFrame:
    """Deduplicate non-null strings and assign them, unsplit, to one initial bucket per block."""
    distinct_df = df.select(*block, text).dropna(subset=text).distinct()
    return distinct_df.withColumns(
        {"_bucket": F.lit(0).cast("long"), "_rest": F.col(text)}
    )


def _filter_by_distance(
    pairs_df: DataFrame, probe: str, target: str, max_distance: int
) -> DataFrame:
    # With a threshold, levenshtein is linear in string length and returns -1 above the threshold.
    scored_df = pairs_df.withColumn(
        "distance", F.levenshtein(probe, target, max_distance)
    )
    return (
        scored_df.where(F.col("distance") >= 0).drop("_bucket", "_signature").distinct()
    )


def edit_distance_join(
    probes_df: DataFrame,
    probe: str,
    targets_df: DataFrame,
    target: str,
    block: Keys,
    max_distance: int,
) -> DataFrame:
    """Join distinct probe and target strings per block, up to Levenshtein ``max_distance``.

    Returns the blocking keys, both strings and their ``distance``. Null strings never match.
    """
    if not 0 <= max_distance < MAX_SHORT_TEXT_LENGTH:
        raise ValueError(
            f"The distance must be at least 0 and below {MAX_SHORT_TEXT_LENGTH}"
        )
    bucket_keys = [*block, "_bucket"]
    sides = _flag_small_buckets(
        _bucket_distinct_texts(probes_df, probe, block),
        _bucket_distinct_texts(targets_df, target, block),
        bucket_keys,
    )
    return _filter_by_distance(
        _find_candidate_pairs(*sides, bucket_keys, max_distance),
        probe,
        target,
        max_distance,
    )


def single_typo_join(
    probes_df: DataFrame, probe: str, targets_df: DataFrame, target: str
) -> DataFrame:
    """Join distinct probe and target strings that differ by at most one typo.

    Returns every pair at ``distance`` 0 or 1, plus pairs of short strings at distance 2 where one
    character has moved, such as an adjacent transposition.
    """
    bucketed_sides = _bucket_distinct_texts(probes_df, probe), _bucket_distinct_texts(
        targets_df, target
    )
    sides = [side.withColumn("_is_small", F.lit(False)) for side in bucketed_sides]
    return _filter_by_distance(
        _find_candidate_pairs(*sides, ["_bucket"], 1), probe, target, 2
    )
