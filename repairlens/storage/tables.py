"""Incrementally updated Parquet tables whose write cost scales with the batch size."""

import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.operators.frames import conform_to_schema, empty, estimate_input_bytes
from repairlens.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_dimension,
    sparse_anti_join,
)
from repairlens.operators.latest import latest_per_key
from repairlens.operators.skew import find_hot_keys, is_large
from repairlens.storage import files, versions
from repairlens.storage.scratch import write_compressed_parquet

_COMPACTED_SUFFIX = "-folded"


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame if there are none."""
    return spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of batches numbered from 0, with idempotent writes per batch ID.

    Every ``fan_in`` batches are also compacted into one folder, and those folders are compacted
    the same way, recursively. Reading n batches therefore opens O(log n) folders, and each row is
    rewritten O(log n) times. Compacted rows are sorted by ``order`` for data skipping on key lookups.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    order: Sequence[str] = ()
    fan_in: int = 8

    def append(
        self, df: DataFrame, batch_id: int, staged_path: str | None = None
    ) -> None:
        """Write a batch, replacing any previous attempt. Earlier batches must no longer change.

        ``staged_path`` is a scratch folder owned by this run that holds ``df`` in the table's types.
        It is moved into place if the file system allows, so ``df`` must not be read afterwards.
        """
        num_batches = self.fan_in
        while batch_id and batch_id % num_batches == 0:
            self._merge(batch_id - num_batches, num_batches)
            num_batches *= self.fan_in
        with versions.publish(self.spark, self._place(batch_id, 1)) as path:
            if not (staged_path and files.try_move(self.spark, staged_path, path)):
                write_compressed_parquet(conform_to_schema(df, self.schema), path)

    def next_id(self) -> int:
        """Return the next batch ID, using binary search to avoid listing all batches."""

        def is_unused(batch_id: int) -> bool:
            return versions.current(self.spark, self._place(batch_id, 1)) is None

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_unused
        )

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read all complete batches, or only those in ``batch_ids``."""
        batch_ids = range(self.next_id()) if batch_ids is None else batch_ids
        return read_parquet(self.spark, list(self._paths(batch_ids)), self.schema)

    def _place(self, start_id: int, size: int) -> str:
        name = (
            f"batch-{start_id}"
            if size == 1
            else f"_merged/batches-{start_id}-{start_id + size - 1}"
        )
        return f"{self.folder}/{name}"

    def _paths(self, batch_ids: range) -> Iterator[str]:
        """Yield the minimal set of folders that covers the given batches."""
        start_id = batch_ids.start
        while start_id < batch_ids.stop:
            sizes = [1]
            while (
                start_id % (size := sizes[0] * self.fan_in) == 0
                and start_id + size <= batch_ids.stop
            ):
                sizes.insert(0, size)
            for size in sizes:
                if path := versions.current(self.spark, self._place(start_id, size)):
                    yield path
                    break
            start_id += size

    def _merge(self, start_id: int, size: int) -> None:
        if versions.current(self.spark, self._place(start_id, size)) is None:
            df = self.read(range(start_id, start_id + size))
            if self.order:
                # Salt with the source partition ID to spread hot keys across partitions.
                salted_df = df.withColumn("_source", F.spark_partition_id())
                salted_df = salted_df.repartitionByRange(*self.order, "_source").drop(
                    "_source"
                )
                df = salted_df.sortWithinPartitions(*self.order)
            with versions.publish(self.spark, self._place(start_id, size)) as path:
                df.write.parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts, stored as initial rows plus change sets.

    For each key, the change with the highest ``precedence`` replaces all initial rows. Merging is
    therefore idempotent and order-independent, and never rewrites the initial rows. A change whose
    ``deleted`` column is true is a tombstone for its key. Change sets are compacted into one
    whenever their count reaches ``fold_after``.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str]
    deleted: str | None = None
    fold_after: int = 64

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed."""
        return versions.current(self.spark, f"{self.folder}/initial") is not None

    def load(self, df: DataFrame) -> None:
        """Write the initial rows. They may have duplicate keys and need no precedence columns."""
        df = df.withColumns({name: F.lit(None) for name in self.precedence})
        with versions.publish(self.spark, f"{self.folder}/initial") as path:
            write_compressed_parquet(conform_to_schema(df, self.schema), path)

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically upsert a change set."""
        with versions.publish(self.spark, f"{self.folder}/changes") as path:
            conform_to_schema(changes_df, self.schema).write.parquet(path)
        if len(self._change_sets()) >= self.fold_after:
            latest_df = latest_per_key(self._changes(), self.keys, self.precedence)
            with versions.publish(
                self.spark, f"{self.folder}/changes", _COMPACTED_SUFFIX
            ) as path:
                latest_df.write.parquet(path)

    def changed(self) -> DataFrame:
        """Return the highest-precedence change for each key, excluding deleted keys."""
        latest_df = latest_per_key(self._changes(), self.keys, self.precedence)
        return latest_df.where(~F.col(self.deleted)) if self.deleted else latest_df

    def untouched(self) -> DataFrame:
        """Return the initial rows whose key has no changes. Their precedence columns are null."""
        latest_paths = versions.list_complete_versions(
            self.spark, f"{self.folder}/initial"
        )[-1:]
        initial_df = read_parquet(self.spark, latest_paths, self.schema)
        if not latest_paths:
            return initial_df
        if self.is_cheap_to_read() and not is_large(initial_df):
            changed_keys_df = self._changes().select(*self.keys)
            return join_dimension(initial_df, changed_keys_df, self.keys, "left_anti")
        return sparse_anti_join(
            initial_df, self._changes(), self.keys, find_hot_keys(initial_df, self.keys)
        )

    def is_cheap_to_read(self) -> bool:
        """Return whether the changes can be broadcast to avoid shuffling the initial rows."""
        return estimate_input_bytes(self._changes()) <= MAX_BROADCAST_BYTES

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        snapshot_df = self.changed().unionByName(self.untouched())
        return snapshot_df.drop(self.deleted) if self.deleted else snapshot_df

    def _change_sets(self) -> list[str]:
        paths = versions.list_complete_versions(self.spark, f"{self.folder}/changes")
        last_compacted = max(
            (path for path in paths if path.endswith(_COMPACTED_SUFFIX)), default=""
        )
        return [path for path in paths if path >= last_compacted]

    def _changes(self) -> DataFrame:
        return read_parquet(self.spark, self._change_sets(), self.schema)
