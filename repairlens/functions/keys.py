"""Join keys between the two systems: serial numbers and RMA numbers parsed from work orders."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The atomic group anchors the match to the first "RMA" and prevents backtracking to a later one.
_RMA_NUMBER = r"(?s)\A(?>.*?RMA)([0-9]++)(?:[-T\n]|\z)"


def clean_serial(serial: Column) -> Column:
    """Truncate at the first dot to undo spreadsheet float formatting (``1001.0`` to ``1001``)."""
    return F.substring_index(serial.cast("string"), ".", 1)


def as_whole_number(value: Column) -> Column:
    """Cast a string or float ID to a 64-bit integer. Invalid or fractional values fail the job."""
    decimal_value = value.try_cast("decimal(38,18)")
    long_value = F.when(decimal_value % 1 == 0, decimal_value.try_cast("long"))
    error_message = F.concat(F.lit("Not a whole number: "), value.cast("string"))
    return F.coalesce(
        long_value, F.when(value.isNotNull(), F.raise_error(error_message))
    )


def rma_number_of(workorder: Column) -> Column:
    """Extract the number after the first ``RMA``, up to a hyphen, ``T`` or line feed.

    Return null unless it consists of ASCII digits and fits in a 64-bit integer.
    """
    return F.get(F.regexp_extract_all(workorder, F.lit(_RMA_NUMBER), 1), 0).try_cast(
        "long"
    )


def workorder_suffix(workorder: Column) -> Column:
    """Return the text after the first ``RMA``, up to a line feed, or null if ``RMA`` is absent."""
    suffix = F.substr(workorder, F.instr(workorder, "RMA") + len("RMA"))
    return F.when(workorder.contains("RMA"), F.substring_index(suffix, "\n", 1))


def workorder_items(workorder: Column) -> tuple[Column, Column]:
    """Split ``RMA<number>-<serial>`` into number and serial strings. A missing part is null."""
    parts = F.split(workorder_suffix(workorder), "-", 3)
    return F.get(parts, 0), F.get(parts, 1)


def row_text(columns: Sequence[str]) -> Column:
    """Serialize columns to a string that two rows share if and only if all their values match.

    JSON distinguishes nulls from strings and preserves each value's position, unlike hashing or
    concatenating the columns directly.
    """
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def row_key(columns: Sequence[str]) -> Column:
    """Hash columns into a fixed-width key that is deterministic across runs and time zones."""
    return F.sha2(row_text(columns), 256)
