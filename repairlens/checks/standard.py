"""The eight daily checks, an optional ninth, and two lenient variants.

Labels are part of the case key in the ledgers: changing one makes all its cases appear as new.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from repairlens.checks import evidence
from repairlens.checks.framework import Check, check
from repairlens.functions.keys import workorder_items
from repairlens.functions.predicates import (
    any_of,
    holds,
    is_digits,
    none_of_ignoring_case,
)
from repairlens.functions.times import timestamp_literal
from repairlens.rules import Rules

STEPS = attrgetter("named_steps")
CURRENT_STEPS = attrgetter("named_current_steps")
UNITS = attrgetter("units")


def is_diagnosis(rules: Rules) -> Column:
    """Return true for diagnosis steps, which require parameter entries."""
    return F.col("operation").isin(*rules.diagnosis_operations)


def workorder_columns() -> tuple[Column, Column]:
    """Parse a step's work order into ``wo_rma_number`` and ``wo_serial_number`` columns."""
    rma_number, serial = workorder_items(F.col("workorder"))
    return rma_number.alias("wo_rma_number"), serial.alias("wo_serial_number")


@check("Unknown operation", STEPS)
def check_unknown_operation(rules: Rules) -> Column:
    """Flag steps whose operation code is unmapped or maps to a null name."""
    return F.isnull("opn_map")


@check("RMA not found in Portal", STEPS, needs=(evidence.portal_units,), by_key=True)
def check_rma_portal_match(rules: Rules) -> Column:
    """Flag steps whose serial and RMA number match no in-scope portal unit."""
    return F.isnull("in_portal")


@check("Incorrect workorder format", STEPS, shows=workorder_columns)
def check_workorder_format(rules: Rules) -> Column:
    """Flag steps whose work order does not match ``RMA<digits>-<unit serial>``."""
    rma_number, serial = workorder_items(F.col("workorder"))
    return ~(is_digits(rma_number) & holds(serial == F.col("serial_number")))


@check("Repair Close status incorrect", CURRENT_STEPS, needs=(evidence.closed_units,))
def check_repair_close_status(rules: Rules) -> Column:
    """Flag current steps that lack a closing status although the repair is closed in the portal."""
    return F.col("is_closed") & none_of_ignoring_case(
        F.col("status"), rules.closing_statuses
    )


@check(
    "trans_seq not found in Parameter",
    STEPS,
    needs=(evidence.step_entries,),
    scope=is_diagnosis,
)
def check_missing_parameters(rules: Rules) -> Column:
    """Flag diagnosis steps with no parameter entries."""
    return F.isnull("has_entries")


@check(
    "Parameter entry made after process checkout",
    STEPS,
    needs=(evidence.step_entries,),
    scope=is_diagnosis,
    shows=lambda: ["max_parameter_entry_datetime"],
)
def check_late_parameters(rules: Rules) -> Column:
    """Flag diagnosis steps with an entry after checkout, ignoring entries with a null serial."""
    is_late = F.col("max_parameter_entry_datetime") > F.col("datetime_checkout")
    return F.isnotnull("serial_number") & is_late


@check(
    "Oracle shipped units still in WIP",
    STEPS,
    needs=(evidence.portal_units,),
    by_key=True,
)
def check_shipped_in_wip(rules: Rules) -> Column:
    """Flag steps still in the shop-floor extract although the portal shows the unit as shipped."""
    return F.isnotnull("shipped_at")


@check(
    "Absent from shop floor",
    UNITS,
    needs=(evidence.repair_statuses, evidence.floor_units),
    shows=lambda: ["current_repair_status"],
)
def check_open_rma_present(rules: Rules) -> Column:
    """Flag units that are open in the portal but have no steps. A null status is not open."""
    return (F.col("current_repair_status") != rules.repair_closed) & F.isnull(
        "on_floor"
    )


@check("Check-in missing", STEPS)
def check_checkin_present(rules: Rules) -> Column:
    """Flag steps with no check-in, which appear in every past run but in no period's metrics."""
    return F.isnull("datetime_checkin")


def open_rma_received_by(deadline: datetime) -> Check:
    """Return ``check_open_rma_present`` restricted to units received at or before ``deadline``."""
    base_check = check_open_rma_present
    return replace(
        base_check,
        fails=lambda rules: base_check.fails(rules)
        & (F.col("received_at") <= timestamp_literal(deadline)),
        needs=(*base_check.needs, evidence.receipts),
        shows=lambda: [*base_check.shows(), "received_at"],
    )


def repair_close_except(allowed: Sequence[tuple[str, str]]) -> Check:
    """Return ``check_repair_close_status`` with the allowed (operation, status) pairs exempted."""
    base_check = check_repair_close_status

    def fails(rules: Rules) -> Column:
        return base_check.fails(rules) & ~any_of(
            (F.col("operation") == operation) & (F.upper("status") == status.upper())
            for operation, status in allowed
        )

    return replace(base_check, fails=fails)
