"""Running aggregates, as-of joins and row numbering for groups too large for a single task.

A window sends all rows of a key to one task. To handle skew, hot keys are instead range-partitioned
by (key, order). Each range is aggregated independently, and a key that spans a range boundary is
combined with the carry-over aggregates of the preceding ranges. The carry-over table has at most
two rows per range, so it is safe to broadcast regardless of data size or skew. All other keys use
a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import lookup
from repairlens.operators.skew import (
    HotKeyHashes,
    Keys,
    is_hot_key,
    covers_all_hot_keys,
)
from repairlens.storage.scratch import materialize

_RANGE = "_range"
_SOURCE = "_source"


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate that can be computed by combining the partial results of consecutive ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> PartialAggregate:
    """Build a sum aggregate that returns 0 when there are no values."""
    return PartialAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_of(value: Column) -> PartialAggregate:
    """Build a max aggregate that ignores nulls.

    For a struct whose leading fields are the sort columns, this selects the latest value.
    """
    return PartialAggregate(value, F.max, F.greatest)


def _in_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Break ties by source partition ID so that even heavily duplicated rows are distributed.
    partitioned_df = rows.withColumn(
        _SOURCE, F.spark_partition_id()
    ).repartitionByRange(*order, _SOURCE)
    return partitioned_df.drop(_SOURCE).withColumn(_RANGE, F.spark_partition_id())


def _preceding_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Keys that are not range-partitioned have a null range ID."""

    ranged: DataFrame
    keys: Keys
    order: Sequence[Column | str]
    is_cut: bool = True

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Keys,
        order: Sequence[Column | str],
        hot: HotKeyHashes | None = None,
    ) -> OrderedRows:
        """Range-partition the rows of the ``hot`` keys, or all rows if the hot keys are unknown.

        Range boundaries are sampled, so the partitioned rows are checkpointed to keep them stable.
        """
        if not covers_all_hot_keys(hot):
            return cls(materialize(_in_ranges(rows, [*keys, *order])), keys, order)
        unsplit_df = rows.withColumn(_RANGE, F.lit(None).cast("int"))
        if not hot:
            return cls(unsplit_df, keys, order, is_cut=False)
        hot_rows = cls.of(rows.where(is_hot_key(keys, hot)), keys, order)
        return cls(
            union_by_name([unsplit_df.where(~is_hot_key(keys, hot)), hot_rows.ranged]),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame without the range ID column."""
        return self.ranged.drop(_RANGE)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows, preserving their range assignments."""
        return replace(self, ranged=self.ranged.where(condition))

    def with_preceding(self, **aggregates: PartialAggregate) -> OrderedRows:
        """Add a column for each aggregate, computed over the preceding rows with the same key."""
        # Lead with a hash so that the window sort rarely needs to compare the full keys.
        range_window = _preceding_window(
            [F.xxhash64(_RANGE, *self.keys), _RANGE, *self.keys], self.order
        )
        partial_df = self.ranged.withColumns(
            {
                name: agg.aggregate(agg.value).over(range_window)
                for name, agg in aggregates.items()
            }
        )
        if self.is_cut:
            joined_df = lookup(
                partial_df,
                F.broadcast(self._handed_over(aggregates)),
                [_RANGE, *self.keys],
            )
        else:
            joined_df = partial_df.withColumns(
                {f"_earlier_{name}": F.lit(None) for name in aggregates}
            )
        combined_df = joined_df.withColumns(
            {
                name: agg.combine(F.col(f"_earlier_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self, ranged=combined_df.drop(*[f"_earlier_{name}" for name in aggregates])
        )

    def _handed_over(self, aggregates: dict[str, PartialAggregate]) -> DataFrame:
        """Compute the carry-over from preceding ranges for the first and last key of each range."""
        ranged_df = self.ranged.where(F.isnotnull(_RANGE))
        per_key_df = ranged_df.groupBy(_RANGE, *self.keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        entry = F.struct(*self.keys, *aggregates)
        boundaries_df = per_key_df.groupBy(_RANGE).agg(
            F.array(F.min(entry), F.max(entry)).alias("ends")
        )
        preceding_ranges = _preceding_window(self.keys, [_RANGE])
        return boundaries_df.select(_RANGE, F.inline(F.array_distinct("ends"))).select(
            _RANGE,
            *self.keys,
            *[
                agg.aggregate(F.col(name))
                .over(preceding_ranges)
                .alias(f"_earlier_{name}")
                for name, agg in aggregates.items()
            ],
        )


def as_of_join(
    rows: DataFrame,
    time: Column,
    events_df: DataFrame,
    keys: Keys,
    order: Sequence[str],
    hot: HotKeyHashes | None = None,
    **max_structs: Sequence[str],
) -> DataFrame:
    """Join each row to its key's latest event at or before ``time``, as an ``event`` struct.

    Events are sorted by ``order``, whose first column is the event time; null times sort first.
    Rows and events are unioned into one timeline to avoid pairing each row with every event of its
    key. If the ``hot`` keys of both sides are provided, only those keys are range-partitioned.

    Each entry in ``max_structs`` adds the maximum struct of the named columns, taken over the key's
    events at or before ``time``.
    """
    payload_columns = [
        name for name in events_df.columns if name not in (*keys, *order)
    ]
    tagged_events_df = events_df.select(
        *keys,
        F.col(order[0]).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.struct(*order, *payload_columns).alias("_event"),
    )
    timeline_df = union_by_name(
        [rows.withColumns({"_time": time, "_is_row": F.lit(True)}), tagged_events_df]
    )
    event = F.col("_event")
    aggregates = {"event": max_of(event)} | {
        name: max_of(
            F.when(event.isNotNull(), F.struct(*[event[c].alias(c) for c in columns]))
        )
        for name, columns in max_structs.items()
    }
    ordered = OrderedRows.of(timeline_df, keys, ["_time", "_is_row"], hot)
    return (
        ordered.with_preceding(**aggregates)
        .rows()
        .where("_is_row")
        .select(*rows.columns, *aggregates)
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Sort all rows and prepend a column of consecutive row numbers starting at 1.

    Rows are sorted across and within partitions, so output files have the same order.
    """
    sorted_df = _in_ranges(rows, order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    sizes_df = indexed_df.groupBy(_RANGE).agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    # This unpartitioned window processes only one row per range.
    preceding_count = F.zeroifnull(F.sum("size").over(_preceding_window([], [_RANGE])))
    offsets_df = sizes_df.select(
        _RANGE, (preceding_count + 1 - F.col("first_id")).alias("_shift")
    )
    return indexed_df.join(F.broadcast(offsets_df), _RANGE).select(
        (F.col("_id") + F.col("_shift")).alias(output_column), *rows.columns
    )
