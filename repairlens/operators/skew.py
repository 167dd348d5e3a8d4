"""Hot key detection and salting for skewed joins.

Only hot keys, which have too many rows for one task, are salted, so other keys join with no extra
overhead. The choice of hot keys affects only how work is distributed, never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.operators.frames import estimate_input_bytes

SALT_COLUMN = "_slot"
SALTS = 8_192
# Minimum row count for a hot key. It exceeds the replication factor on the other side of the join.
HOT_ROWS = 25_000
MAX_HOT_KEYS = 64
SAMPLE_SHARE = 0.01
# Inputs with a total file size below this are not worth sampling.
MIN_INPUT_BYTES = 4 * 2**20

Keys = Sequence[str]
HotKeyHashes = Sequence[int]


def is_large(df: DataFrame) -> bool:
    """Return whether the input files are large enough to justify an extra scan."""
    return estimate_input_bytes(df) >= MIN_INPUT_BYTES


def _find_frequent_groups(sample_df: DataFrame, *group_columns: str) -> DataFrame:
    return (
        sample_df.groupBy(*group_columns)
        .count()
        .where(F.col("count") >= HOT_ROWS * SAMPLE_SHARE)
    )


def find_hot_keys(
    df: DataFrame, keys: Keys, through: Callable[[DataFrame], DataFrame] = lambda df: df
) -> list[int]:
    """Return the hashes of the most frequent hot keys.

    Sampling runs eagerly, so ``df`` should be cheap to read. If the key comes from a join, pass the
    join as ``through`` so that it is applied only to the sample.
    """
    if not is_large(df):
        return []
    sample_df = through(df.sample(SAMPLE_SHARE, seed=0)).select(
        F.xxhash64(*keys).alias("digest")
    )
    frequent_df = _find_frequent_groups(sample_df, "digest").orderBy(F.desc("count"))
    return [row.digest for row in frequent_df.take(MAX_HOT_KEYS)]


def find_hot_keys_batch(
    df: DataFrame, keys: Sequence[tuple[str, ...]]
) -> dict[Keys, list[int]]:
    """Find hot keys as :func:`find_hot_keys` does, for multiple keys in a single scan."""
    hashes_by_key = {key: [] for key in keys}
    if is_large(df):
        key_hashes = F.posexplode(F.array(*[F.xxhash64(*key) for key in keys])).alias(
            "key", "digest"
        )
        frequent_df = _find_frequent_groups(
            df.sample(SAMPLE_SHARE, seed=0).select(key_hashes), "key", "digest"
        )
        rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("count")))
        for row in (
            frequent_df.withColumn("place", rank)
            .where(f"place <= {MAX_HOT_KEYS}")
            .collect()
        ):
            hashes_by_key[keys[row.key]].append(row.digest)
    return hashes_by_key


def covers_all_hot_keys(hot: HotKeyHashes | None) -> bool:
    """Return whether ``hot`` is known to include every hot key."""
    return hot is not None and len(hot) < MAX_HOT_KEYS


def is_hot_key(keys: Sequence[Column | str], hot: HotKeyHashes) -> Column:
    """Return a predicate that matches rows with a hot key."""
    return F.xxhash64(*keys).isin(*hot)


def with_slot(df: DataFrame, keys: Keys, hot: HotKeyHashes) -> DataFrame:
    """Add a join key column containing the key hash, salted for hot keys.

    The salt is derived from the first non-key column (usually an ID) and the partition ID, which
    distributes even exact duplicates. It is deterministic, so task retries route rows the same way.
    """
    join_key = F.xxhash64(*keys)
    if hot:
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *df.drop(*keys).columns[:1]), F.lit(SALTS)
        )
        join_key = join_key.bitwiseXOR(F.when(is_hot_key(keys, hot), salt).otherwise(0))
    return df.withColumn(SALT_COLUMN, join_key)


def replicate_for_salts(
    df: DataFrame, keys: Sequence[Column | str], hot: HotKeyHashes
) -> DataFrame:
    """Replicate each row once per salted join key that :func:`with_slot` can produce for it."""
    join_key = F.xxhash64(*keys)
    if not hot:
        return df.withColumn(SALT_COLUMN, join_key)
    salts = F.sequence(F.lit(0), F.when(is_hot_key(keys, hot), SALTS - 1).otherwise(0))
    replicated_df = df.withColumn("_salt", F.explode(salts))
    return replicated_df.withColumn(
        SALT_COLUMN, join_key.bitwiseXOR(F.col("_salt"))
    ).drop("_salt")
