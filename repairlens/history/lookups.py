"""Enrich a table of units with statuses and milestones from an event history.

A history has the columns ``id``, ``status`` and ``status_at``, and either ``rma_dim_id`` or the
unit key. The latest event is the one with the greatest timestamp. Null timestamps rank as the
latest, and ties are broken by the highest ``id``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from repairlens.functions.keys import as_whole_number, clean_serial
from repairlens.operators.joins import lookup, lookup_one_to_many, inner_join
from repairlens.operators.latest import latest_per_key
from repairlens.operators.skew import HotKeyHashes, find_hot_keys
from repairlens.schemas import RECORD_KEY, UNIT_KEY

EVENT_ORDER = ("status_at", "id")


def resolve_join_key(base: DataFrame, history: DataFrame) -> tuple[str, ...]:
    """Choose the join key: the portal ID if both tables have it, otherwise the unit key."""
    common_columns = set(base.columns) & set(history.columns)
    for key in (RECORD_KEY, UNIT_KEY):
        if common_columns.issuperset(key):
            return key
    raise ValueError(
        "The tables share neither rma_dim_id nor serial_number and rma_number"
    )


def _normalize_join_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Normalize key columns, which may come from a spreadsheet, to the prepared feeds' types."""
    normalized = {}
    for name in key:
        if name == "serial_number":
            normalized[name] = clean_serial(F.col(name))
        elif not isinstance(df.schema[name].dataType, IntegralType):
            normalized[name] = as_whole_number(F.col(name))
    return df.withColumns(normalized) if normalized else df


def _validate_new_column_names(base: DataFrame, names: Iterable[str]) -> None:
    existing_names = {name.lower() for name in base.columns}
    for name in names:
        if name.lower() in existing_names:
            raise ValueError(f"The table already has a column named {name!r}")
        existing_names.add(name.lower())


def get_latest_events(
    history: DataFrame, key: tuple[str, ...] = RECORD_KEY
) -> DataFrame:
    """Return the latest event for each key."""
    return latest_per_key(
        history.select(*key, "id", "status", "status_at"), key, EVENT_ORDER
    )


def by_unit_key(
    history: DataFrame, units: DataFrame, hot: HotKeyHashes = ()
) -> DataFrame:
    """Re-key a history from portal IDs to unit keys, combining records that share a unit key."""
    return inner_join(history, units, RECORD_KEY, hot).drop(*RECORD_KEY)


def with_current_status(
    base: DataFrame,
    history: DataFrame,
    status_column: str | None = "current_status",
    time_column: str | None = None,
) -> DataFrame:
    """Add the latest event's status, timestamp or both to each row. Pass None to omit a column.

    Each base row appears exactly once. A null latest status is not filled from earlier events.
    """
    requested_columns = {"status": status_column, "status_at": time_column}
    aliases = {
        source: name for source, name in requested_columns.items() if name is not None
    }
    if not aliases:
        raise ValueError("Name a status column, a time column or both")
    _validate_new_column_names(base, aliases.values())
    join_key = resolve_join_key(base, history)
    latest_events = get_latest_events(
        _normalize_join_key(history, join_key), join_key
    ).select(
        *join_key, *[F.col(source).alias(name) for source, name in aliases.items()]
    )
    base = _normalize_join_key(base, join_key)
    return lookup(base, latest_events, join_key, find_hot_keys(base, join_key))


def with_milestone_date(
    base: DataFrame, history: DataFrame, milestone: str, column: str
) -> DataFrame:
    """Left join a milestone's timestamp: one row per matching event, or null if there is no match.

    Raise ``ValueError`` if the milestone never occurs in the history, as it is likely a typo.
    """
    _validate_new_column_names(base, [column])
    join_key = resolve_join_key(base, history)
    events = history.where(F.col("status") == milestone)
    if events.isEmpty():
        known_statuses = history.select("status").distinct().orderBy("status").collect()
        raise ValueError(
            f"{milestone!r} does not occur in the history, "
            f"whose statuses are {[row.status for row in known_statuses]}"
        )
    dates = _normalize_join_key(events, join_key).select(
        *join_key, F.col("status_at").alias(column)
    )
    base = _normalize_join_key(base, join_key)
    return lookup_one_to_many(base, dates, join_key, find_hot_keys(base, join_key))


def get_first_milestones(
    history: DataFrame, milestones: Mapping[str, str]
) -> DataFrame:
    """Return each portal record's earliest milestone timestamps, one column per milestone."""
    events = history.where(
        F.col("status").isin(*milestones.values()) & F.isnotnull("status_at")
    )
    return events.groupBy(*RECORD_KEY).agg(
        *[
            F.min(F.when(F.col("status") == status, F.col("status_at"))).alias(column)
            for column, status in milestones.items()
        ]
    )
