"""Propose corrections for invalid work orders and step numbers without modifying the inputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.audits.steps import get_step_time_ranges
from repairlens.checks.standard import check_workorder_format
from repairlens.functions.keys import clean_serial
from repairlens.functions.predicates import holds
from repairlens.operators.joins import (
    lookup,
    sparse_lookup,
    sparse_semi_join,
    dense_anti_join,
)
from repairlens.operators.ordered import as_of_join
from repairlens.operators.skew import Keys, find_hot_keys
from repairlens.schemas import RECORD_KEY, STEP_KEY, UNIT_KEY
from repairlens.session import run_concurrently
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize

# Work order proposals with these ``basis`` values are accepted by default.
SAFE_BASES = ("own_number", "latest_return")

_SERIAL_KEY = ("serial_number",)
# Join keys for applying proposals to the raw tables.
_WORKORDER_KEY = ("serial_number", "workorder")
_ENTRY_KEY = ("parameter_id", *STEP_KEY, "datetime_script")


def _find_invalid_workorders(feeds: Feeds) -> DataFrame:
    """Find each serial's work orders that are malformed or have no matching portal unit."""
    workorders = (
        feeds.steps.where(F.col("serial_number") != "")
        .groupBy(*_WORKORDER_KEY, "rma_number")
        .agg(
            F.count("*").alias("step_rows"),
            F.min("datetime_checkin").alias("first_checkin"),
        )
    )
    known_units = (
        feeds.all_units.select(*UNIT_KEY, F.lit(True).alias("is_known"))
        .dropna()
        .distinct()
    )
    is_invalid = check_workorder_format.fails(feeds.rules) | F.isnull("is_known")
    return lookup(
        workorders, known_units, UNIT_KEY, feeds.hot(feeds.steps, UNIT_KEY)
    ).where(is_invalid)


def propose_workorders(feeds: Feeds) -> DataFrame:
    """Propose a replacement for each serial's invalid work orders, or null if none is found.

    ``basis`` is ``own_number`` if the portal confirms the RMA number parsed from the work order.
    Otherwise it is ``latest_return``: the serial's most recently opened return as of the first
    check-in. If that return had already shipped, it is ``shipped_return``, which is only a hint.
    """
    shipped_at = F.when(F.col("status") == feeds.rules.shipped, F.col("status_at"))
    return_dates = feeds.logistics.groupBy(*RECORD_KEY).agg(
        F.min("status_at").alias("opened_at"), F.min(shipped_at).alias("shipped_at")
    )
    returns = feeds.distinct_units.dropna().join(
        return_dates.dropna(subset="opened_at"), "rma_dim_id"
    )
    hot_keys = [
        *feeds.hot(feeds.steps, _SERIAL_KEY),
        *feeds.hot(feeds.distinct_units, _SERIAL_KEY),
    ]
    first_checkin = F.col("first_checkin")
    order_by = ["opened_at", *RECORD_KEY]
    joined = as_of_join(
        _find_invalid_workorders(feeds),
        first_checkin,
        returns,
        _SERIAL_KEY,
        order_by,
        hot_keys,
    )
    rma_number = F.when(F.col("is_known"), F.col("rma_number")).otherwise(
        F.col("event.rma_number")
    )
    basis = (
        F.when(F.col("is_known"), "own_number")
        .when(F.col("event.shipped_at") < first_checkin, "shipped_return")
        .when(rma_number.isNotNull(), "latest_return")
    )
    proposal = F.concat(F.lit("RMA"), rma_number, F.lit("-"), "serial_number")
    return joined.select(
        *_WORKORDER_KEY,
        "step_rows",
        proposal.alias("proposed_workorder"),
        basis.alias("basis"),
    )


def propose_steps(feeds: Feeds) -> DataFrame:
    """For each entry with no matching step, propose the step in progress at the time of entry.

    Use the serial's most recently started step or, if that had ended, the started step with the
    latest end time. The proposal is null if no step was in progress or the entry has no serial
    number or timestamp.
    """
    entries = feeds.entries.select(*_ENTRY_KEY)
    unmatched = dense_anti_join(
        entries, feeds.steps, STEP_KEY, find_hot_keys(entries, STEP_KEY)
    )
    unmatched = materialize(unmatched.distinct())
    hot_keys = feeds.hot(feeds.steps, _SERIAL_KEY)
    steps = get_step_time_ranges(
        sparse_semi_join(feeds.steps, unmatched, _SERIAL_KEY, hot_keys)
    )
    steps = steps.dropna(subset=[*_SERIAL_KEY, "began"]).withColumn(
        "is_open", F.isnull("ended")
    )
    entry_time = F.col("datetime_script")
    hot_keys = [*hot_keys, *find_hot_keys(unmatched, _SERIAL_KEY)]
    end_order = ["is_open", "ended", "trans_seq"]
    joined = as_of_join(
        unmatched,
        entry_time,
        steps,
        _SERIAL_KEY,
        ["began", "trans_seq"],
        hot_keys,
        longest=end_order,
    )
    proposal = F.coalesce(
        *[
            F.when(~holds(entry_time > step["ended"]), step["trans_seq"])
            for step in (F.col("event"), F.col("longest"))
        ]
    )
    return joined.select(*_ENTRY_KEY, proposal.alias("proposed_trans_seq"))


def _apply_proposals(
    raw_df: DataFrame, proposals: DataFrame, keys: Keys, column: str
) -> DataFrame:
    proposed_column = f"proposed_{column}"
    keyed_df = raw_df.withColumn("serial_number", clean_serial(F.col("serial_no")))
    corrections = proposals.select(*keys, proposed_column).dropna(
        subset=proposed_column
    )
    joined = sparse_lookup(keyed_df, corrections, keys, find_hot_keys(keyed_df, keys))
    return joined.withColumn(column, F.coalesce(proposed_column, column)).select(
        *raw_df.columns
    )


def build_corrected_tables(
    feeds: Feeds, bases: Sequence[str] = SAFE_BASES
) -> dict[str, DataFrame]:
    """Return the raw shop floor tables with the proposed corrections applied.

    Apply all step proposals, but only the work order proposals whose basis is in ``bases``.
    """
    raw_tables = feeds.extracts
    accepted = propose_workorders(feeds).where(F.col("basis").isin(*bases))
    workorders, steps = run_concurrently(
        feeds.steps.sparkSession,
        [partial(materialize, accepted), lambda: materialize(propose_steps(feeds))],
    )
    corrections = {
        "process_steps": (workorders, _WORKORDER_KEY, "workorder"),
        "current_operations": (workorders, _WORKORDER_KEY, "workorder"),
        "parameter_entries": (steps, _ENTRY_KEY, "trans_seq"),
    }
    return {
        name: _apply_proposals(raw_tables[name], *correction)
        for name, correction in corrections.items()
    }
