"""Extracts with normalized join keys, used as the input to every check and audit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.functions.keys import clean_serial, rma_number_of
from repairlens.functions.predicates import differs
from repairlens.operators.joins import lookup, lookup_one_to_many, join_dimension
from repairlens.operators.skew import (
    HotKeyHashes,
    Keys,
    find_hot_keys,
    find_hot_keys_batch,
    is_large,
)
from repairlens.rules import Rules
from repairlens.schemas import RECORD_KEY, STEP_SCHEMA, STEP_KEY, UNIT_SCHEMA, UNIT_KEY
from repairlens.settings import load_options
from repairlens.sources.csv_files import CsvOptions
from repairlens.sources.extracts import Extracts, row_timestamp
from repairlens.storage.scratch import stage

_SERIAL_KEY = ("serial_detail_id",)
# Join keys used across the feeds.
_JOIN_KEYS = (UNIT_KEY, STEP_KEY, RECORD_KEY, ("serial_number",))


def with_clean_serial(df: DataFrame) -> DataFrame:
    """Replace the raw ``serial_no`` with a cleaned ``serial_number``, preserving column order."""
    serial = clean_serial(F.col("serial_no")).alias("serial_number")
    return df.select(*[serial if name == "serial_no" else name for name in df.columns])


def with_unit_key(raw_steps: DataFrame) -> DataFrame:
    """Clean each step's serial number and extract the RMA number from its work order."""
    return with_clean_serial(raw_steps).withColumn(
        "rma_number", rma_number_of(F.col("workorder"))
    )


def with_status_time(raw_history: DataFrame) -> DataFrame:
    """Combine the repair history's date and time columns into ``status_at``."""
    status_at = row_timestamp("repair_status").alias("status_at")
    return raw_history.select("id", "status", status_at, "rma_dim_id")


@dataclass(frozen=True)
class Feeds:
    """Lazy, prepared views of one set of extracts."""

    extracts: Extracts
    rules: Rules = Rules()
    _samples: dict[DataFrame, dict[Keys, HotKeyHashes]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules | None = None,
        csv_options: CsvOptions | None = None,
    ) -> Feeds:
        """Create feeds from the extracts in a folder. Options default to the session config."""
        return cls(
            Extracts.read(spark, folder, csv_options),
            rules or load_options(spark, Rules),
        )

    def as_of(self, cutoff: datetime) -> Feeds:
        """Return a point-in-time view of the events before the cutoff."""
        return replace(self, extracts=self.extracts.as_of(cutoff))

    def replacing(self, **tables: DataFrame) -> Feeds:
        """Return a copy with the given raw tables replaced."""
        return replace(self, extracts=self.extracts.replacing(**tables))

    def with_units_stored(self, path: str) -> Feeds:
        """Return feeds with the joined portal units staged at ``path`` for reuse across checks.

        Small feeds are returned unchanged. Feeds derived from the result recompute the join.
        """
        if not is_large(self.steps):
            return self
        return self.with_units(stage(self.units, path))

    def with_units(self, units: DataFrame) -> Feeds:
        """Return a copy that uses the given precomputed portal units."""
        # Deduplicating with a groupBy on id leaves the units partitioned for later joins on that id.
        grouped = units.groupBy(*RECORD_KEY).agg(
            F.collect_set(F.struct(*UNIT_KEY)).alias("keys")
        )
        feeds = replace(self)
        distinct_units = grouped.select(*RECORD_KEY, F.inline("keys"))
        vars(feeds).update(units=units, distinct_units=distinct_units)
        return feeds

    def hot(self, view: DataFrame, keys: Keys) -> HotKeyHashes:
        """Return a view's hot key hashes for ``keys``, sampling all its join keys in one scan."""
        keys = tuple(keys)
        cache = self._samples.setdefault(view, {})
        if keys not in cache:
            candidates = dict.fromkeys([keys, *_JOIN_KEYS])
            uncached = [
                key
                for key in candidates
                if key not in cache and set(key) <= set(view.columns)
            ]
            cache.update(find_hot_keys_batch(view, uncached))
        return cache[keys]

    def assume_hot(self, view: DataFrame, hot: Mapping[Keys, HotKeyHashes]) -> None:
        """Seed a view's hot key cache to skip sampling for the given keys."""
        self._samples.setdefault(view, {}).update(hot)

    @cached_property
    def steps(self) -> DataFrame:
        """The step history with its unit key, one row per raw row."""
        return with_unit_key(self.extracts["process_steps"])

    @cached_property
    def current_steps(self) -> DataFrame:
        """Each unit's current step with its unit key, one row per raw row."""
        return with_unit_key(self.extracts["current_operations"])

    @cached_property
    def named_steps(self) -> DataFrame:
        """``steps`` left-joined to operation names: one row per match, null name if unmatched."""
        return self._named(self.steps)

    @cached_property
    def named_current_steps(self) -> DataFrame:
        """``current_steps`` left-joined to operation names."""
        return self._named(self.current_steps)

    @cached_property
    def entries(self) -> DataFrame:
        """The parameter values entered during steps, with cleaned serial numbers."""
        return with_clean_serial(self.extracts["parameter_entries"])

    @cached_property
    def units(self) -> DataFrame:
        """The in-scope portal units. Duplicate serial rows produce duplicate units."""
        joined = lookup_one_to_many(
            self._records_in_scope, self._serials, _SERIAL_KEY, self._hot_serials
        )
        return joined.select(*UNIT_SCHEMA.names)

    @cached_property
    def distinct_units(self) -> DataFrame:
        """The in-scope portal units, deduplicated so joins on their id have no hot or null keys."""
        return self._with_one_serial(self._records_in_scope)

    @cached_property
    def all_units(self) -> DataFrame:
        """One row per portal record, regardless of site or origin."""
        return self._with_one_serial(self._records)

    @cached_property
    def logistics(self) -> DataFrame:
        """The logistics history, with the same columns as ``repairs``."""
        return self.extracts["rma_operations"].withColumnsRenamed(
            {"process_status": "status", "event_date": "status_at"}
        )

    @cached_property
    def repairs(self) -> DataFrame:
        """The repair history: ``id``, ``status``, ``status_at`` and ``rma_dim_id``."""
        return with_status_time(self.extracts["repair_status"])

    @cached_property
    def _records(self) -> DataFrame:
        return self.extracts["rma_dim"].withColumnRenamed("id", "rma_dim_id")

    @cached_property
    def _records_in_scope(self) -> DataFrame:
        is_site_in_scope = F.col("fa_location").isin(*self.rules.sites)
        is_return = differs(F.col("created_from"), self.rules.excluded_origin)
        return self._records.where(is_site_in_scope & is_return)

    @cached_property
    def _serials(self) -> DataFrame:
        return self.extracts["serialship"].select(
            F.col("id").alias("serial_detail_id"),
            clean_serial(F.col("serial_number")).alias("serial_number"),
        )

    @cached_property
    def _hot_serials(self) -> HotKeyHashes:
        return find_hot_keys(self._records, _SERIAL_KEY)

    def _with_one_serial(self, records: DataFrame) -> DataFrame:
        joined = lookup(
            records, self._serials.distinct(), _SERIAL_KEY, self._hot_serials
        )
        return joined.select(*UNIT_SCHEMA.names)

    def _named(self, steps: DataFrame) -> DataFrame:
        mapping = self.extracts["operations_mapping"]
        return join_dimension(steps, mapping, ["operation"], "left").select(
            *STEP_SCHEMA.names
        )
