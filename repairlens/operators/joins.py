"""Null-safe equi-joins that handle skew by spreading hot keys across tasks.

Rows are shuffled and sorted by a 64-bit hash of the join key, which is cheaper than using serial
numbers with long common prefixes. The keys are also compared, so hash collisions are harmless.

Keys passed as ``hot``, found by running ``find_hot_keys`` on the left side, are salted. Any other
skewed partition is left to adaptive query execution, which can split the left side of all these
joins but the right side only of an inner join. The right side is therefore either reduced to a few
rows per key beforehand or joined with an inner join.

A side is broadcast only if it was measured here or is below the session's broadcast threshold. Some
joins broadcast a bounded-size Bloom filter and shuffle only the rows that it cannot resolve.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.functions.keys import row_text
from repairlens.functions.predicates import holds
from repairlens.operators.bloom import POSSIBLE_TAGS_COLUMN, with_possible_tags
from repairlens.operators.frames import estimate_input_bytes, union_by_name
from repairlens.operators.skew import (
    SALT_COLUMN,
    HotKeyHashes,
    Keys,
    find_hot_keys,
    is_hot_key,
    is_large,
    replicate_for_salts,
    with_slot,
)
from repairlens.storage.scratch import materialize

MAX_BROADCAST_BYTES = 4 * 2**20
# Files up to this size are assumed small without a scan; larger ones may expand greatly when decoded.
MAX_UNMEASURED_BYTES = 16 * 2**10
MAX_BROADCAST_HASHES = 2_000_000
# Pruning a table to a batch's keys pays off above this table-to-batch size ratio.
MIN_NARROWING_RATIO = 4
# Maximum number of ranges covering a batch's keys, which the scan uses to skip files and pages.
MAX_PRUNING_RANGES = 32
# Partitioning columns of the ``totals_by_key`` output.
TOTALS_KEY = ("_hash", "_key")


def _right_names(keys: Keys) -> dict[str, str]:
    return {key: f"_right_{key}" for key in keys}


def _null_safe_conditions(keys: Keys) -> list[Column]:
    return [
        F.col(key).eqNullSafe(F.col(right_name))
        for key, right_name in _right_names(keys).items()
    ]


def _cast_keys_like(
    reference_df: DataFrame, rows: DataFrame, keys: Keys
) -> list[Column | str]:
    """Cast the keys of ``rows`` to their types in ``reference_df``, since hashes depend on type."""
    target_types = dict(reference_df.dtypes)
    source_types = dict(rows.dtypes)
    return [
        (
            key
            if source_types[key] == target_types[key]
            else F.col(key).try_cast(target_types[key])
        )
        for key in keys
    ]


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Keys, hot: HotKeyHashes, how: str
) -> DataFrame:
    right_names = _right_names([SALT_COLUMN, *keys])
    salted_right = replicate_for_salts(
        right, _cast_keys_like(left, right, keys), hot
    ).withColumnsRenamed(right_names)
    # ``least`` keeps the key comparisons out of the equi-join keys, so Spark sorts only by the salt column.
    condition = (F.col(SALT_COLUMN) == F.col(right_names[SALT_COLUMN])) & F.least(
        F.lit(True), *_null_safe_conditions(keys)
    )
    return (
        with_slot(left, keys, hot)
        .join(salted_right, condition, how)
        .drop(SALT_COLUMN, *right_names.values())
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Left join a lookup table that has few rows per key. Unmatched rows get nulls."""
    return _salted_join(rows, table, keys, hot, "left")


def _totals_key(keys: Keys) -> list[Column]:
    return [
        F.xxhash64(*keys).alias(TOTALS_KEY[0]),
        F.struct(*keys).alias(TOTALS_KEY[1]),
    ]


def totals_by_key(rows: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Aggregate by key, including the extra columns that :func:`lookup_totals` joins on."""
    totals = rows.groupBy(*_totals_key(keys)).agg(*aggregates)
    return totals.select(f"{TOTALS_KEY[1]}.*", "*")


def lookup_totals(
    rows: DataFrame, totals: DataFrame, keys: Keys, hot: HotKeyHashes
) -> DataFrame:
    """Run :func:`lookup` on rows that have already been sampled for ``hot`` keys.

    If there are no hot keys, the output of :func:`totals_by_key` is joined without reshuffling it.
    """
    same_types = rows.select(*keys).dtypes == totals.select(*keys).dtypes
    if hot or not same_types or not set(TOTALS_KEY) <= set(totals.columns):
        return lookup(rows, totals.drop(*TOTALS_KEY), keys, hot)
    keyed_df = (
        rows
        if set(TOTALS_KEY) <= set(rows.columns)
        else rows.select("*", *_totals_key(keys))
    )
    return keyed_df.join(totals.drop(*keys), list(TOTALS_KEY), "left").drop(*TOTALS_KEY)


def with_flags(
    rows: DataFrame,
    totals: DataFrame,
    keys: Keys,
    hot: HotKeyHashes,
    flags: Mapping[str, Column],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add up to four boolean flag columns, each evaluated on the ``totals`` for the row's key.

    Only distinct keys are joined, and a Bloom filter maps their flag bitmasks back to the rows. The
    filter has no false negatives, so a single candidate bitmask must be correct. The few ambiguous
    rows fall back to an exact join. ``rows`` is scanned three times, so it should be materialized.
    Pass ``keys_from``, a smaller table containing every key in ``rows``, to save one scan.
    """
    all_masks = range(2 ** len(flags))
    flag_mask = sum(
        holds(flag).cast("int") * 2**bit for bit, flag in enumerate(flags.values())
    )
    distinct_keys = totals_by_key(
        rows if keys_from is None else keys_from, keys, F.lit(True).alias("_seen")
    )
    key_totals = lookup_totals(distinct_keys, totals, keys, ())
    digest = F.xxhash64(*keys)
    possible_tags = F.col(POSSIBLE_TAGS_COLUMN)
    tagged_df = with_possible_tags(
        rows, digest, key_totals.select(digest, flag_mask), len(all_masks)
    )
    is_resolved = F.bit_count(possible_tags) == 1
    decoded_flags = {
        name: possible_tags.bitwiseAND(
            sum(2**mask for mask in all_masks if mask & 2**bit)
        )
        != 0
        for bit, name in enumerate(flags)
    }
    ambiguous_df = lookup_totals(tagged_df.where(~is_resolved), totals, keys, hot)
    flagged_dfs = [
        tagged_df.where(is_resolved).withColumns(decoded_flags),
        ambiguous_df.withColumns({name: holds(flag) for name, flag in flags.items()}),
    ]
    return union_by_name(df.select(*rows.columns, *flags) for df in flagged_dfs)


def inner_join(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Inner join ``rows`` with ``other``, keeping the columns of both."""
    return _salted_join(rows, other, keys, hot, "inner")


def with_match(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Return rows with a match in ``other`` (semi join). Duplicates in ``other`` have no effect."""
    return _salted_join(rows, other.select(*keys).distinct(), keys, hot, "left_semi")


def without_match(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Return rows with no match in ``other`` (anti join), preserving duplicates."""
    return _salted_join(rows, other.select(*keys).distinct(), keys, hot, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have a match in ``other`` and those that definitely do not."""
    members_df = other.select(F.xxhash64(*_cast_keys_like(rows, other, keys)), F.lit(0))
    tagged_df = with_possible_tags(rows, F.xxhash64(*keys), members_df)
    may_match = F.col(POSSIBLE_TAGS_COLUMN) != 0
    return tagged_df.where(may_match).drop(POSSIBLE_TAGS_COLUMN), tagged_df.where(
        ~may_match
    ).drop(POSSIBLE_TAGS_COLUMN)


def sparse_semi_join(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Run :func:`with_match` on rows that rarely match. Very few unmatched rows are shuffled."""
    return with_match(
        split_by_bloom_filter(rows, other, keys)[0] if is_large(rows) else rows,
        other,
        keys,
        hot,
    )


def sparse_anti_join(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Run :func:`without_match` on materialized rows that rarely match. Most are not shuffled."""
    if not is_large(rows):
        return without_match(rows, other, keys, hot)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, other, keys)
    return union_by_name([unmatched_df, without_match(candidates_df, other, keys, hot)])


def dense_anti_join(
    rows: DataFrame, other: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Run :func:`without_match` on materialized rows that mostly match, shuffling mainly their keys."""
    if not is_large(rows):
        return without_match(rows, other, keys, hot)
    all_keys = rows.select(*keys, F.lit(False).alias("_is_partner")).union(
        other.select(*_cast_keys_like(rows, other, keys), F.lit(True))
    )
    match_status_df = all_keys.groupBy(*keys).agg(
        F.bool_or("_is_partner").alias("_has_partner")
    )
    unmatched_keys = materialize(
        match_status_df.where(~F.col("_has_partner")).select(*keys)
    )
    return sparse_semi_join(rows, unmatched_keys, keys, hot)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Run :func:`lookup` on materialized rows that rarely match. Most are not shuffled."""
    if not is_large(rows):
        return lookup(rows, table, keys, hot)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, keys)
    return union_by_name([lookup(candidates_df, table, keys, hot), unmatched_df])


def lookup_one_to_many(
    rows: DataFrame, table: DataFrame, keys: Keys, hot: HotKeyHashes = ()
) -> DataFrame:
    """Run :func:`lookup` against a table that may have a very large number of rows per key.

    For keys that are hot in ``table``, the roles swap: ``table`` is salted and ``rows`` replicated.
    """
    table_hot_keys = find_hot_keys(table, keys)
    if not table_hot_keys:
        return lookup(rows, table, keys, hot)
    is_hot_in_table = is_hot_key(keys, table_hot_keys)
    return union_by_name(
        [
            without_match(rows, table, keys, hot),
            inner_join(rows, table.where(~is_hot_in_table), keys, hot),
            inner_join(table.where(is_hot_in_table), rows, keys, table_hot_keys),
        ]
    )


def find_duplicate_key_rows(
    rows: DataFrame, keys: Keys, count_column: str
) -> DataFrame:
    """Return rows with a duplicate key, adding the key's row count as ``count_column``."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias(count_column))
    return inner_join(
        rows, counts_df.where(F.col(count_column) > 1), keys, find_hot_keys(rows, keys)
    )


def _broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, size: int, keys: Keys, how: str
) -> DataFrame:
    """Broadcast ``table`` if its ``size`` is within the limit; otherwise use a salted shuffle join."""
    if size <= MAX_BROADCAST_BYTES:
        right_names = _right_names(keys)
        broadcast_df = F.broadcast(table.withColumnsRenamed(right_names))
        return rows.join(broadcast_df, _null_safe_conditions(keys), how).drop(
            *right_names.values()
        )
    return _salted_join(rows, table, keys, find_hot_keys(rows, keys), how)


def _measure_decoded_bytes(table: DataFrame) -> int:
    return table.agg(
        F.zeroifnull(F.sum(F.octet_length(row_text(table.columns))))
    ).first()[0]


def join_dimension(
    rows: DataFrame, table: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join rows to a stored dimension table expected to be small, measuring its size if needed."""
    size = estimate_input_bytes(table)
    if MAX_UNMEASURED_BYTES < size <= MAX_BROADCAST_BYTES:
        size = _measure_decoded_bytes(table)
    return _broadcast_or_salted_join(rows, table, size, keys, how)


def join_small_summary(
    rows: DataFrame, summary: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join rows to a summary derived from them that is expected to be small, measuring it first.

    Otherwise Spark would shuffle all the rows before discovering how small the summary is.
    """
    summary = materialize(summary)
    return _broadcast_or_salted_join(
        rows, summary, _measure_decoded_bytes(summary), keys, how
    )


def _pruning_predicate(batch: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all of the batch's key values and allows data skipping."""
    partitioned_df = batch.select(key).repartitionByRange(MAX_PRUNING_RANGES, key)
    range_groups = partitioned_df.withColumn("_range", F.spark_partition_id()).groupBy(
        "_range", F.isnull(key)
    )
    conditions = (
        F.isnull(key) if is_null else F.col(key).between(low, high)
        for _, is_null, low, high in range_groups.agg(F.min(key), F.max(key)).collect()
    )
    return reduce(operator.or_, conditions, F.lit(False))


def prune_to_batch(table: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Filter a large stored table to the rows that may match a small batch before joining them.

    This avoids shuffling the table, and if it is sorted by the first key, only data near the batch's
    keys is read. The table is returned unchanged if the batch has too many keys to broadcast.
    """
    if estimate_input_bytes(table) <= max(
        MAX_BROADCAST_BYTES, MIN_NARROWING_RATIO * estimate_input_bytes(batch)
    ):
        return table
    batch_keys = materialize(
        batch.select(*_cast_keys_like(table, batch, keys)).distinct()
    )
    if batch_keys.count() > MAX_BROADCAST_HASHES:
        return table
    key_hashes = F.broadcast(batch_keys.select(F.xxhash64(*keys).alias(SALT_COLUMN)))
    return table.where(_pruning_predicate(batch_keys, keys[0])).join(
        key_hashes, F.xxhash64(*keys) == F.col(SALT_COLUMN), "left_semi"
    )
