"""Strict parsers for text fields. Invalid input yields null regardless of ANSI mode."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, TimestampNTZType

# Placeholders that spreadsheets and scripts use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

_INTEGER = r"\A[+-]?[0-9]+(?:\.0+)?\z"
_DECIMAL = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"
_DURATION = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"
_ISO_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
_US_TIMESTAMP = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"

ISO = "ISO"
# Maps each numeric field of a Spark datetime pattern to its preceding separator in ISO format.
_LAYOUT_FIELDS = {"y": "", "M": "-", "d": "-", "H": " ", "m": ":", "s": ":", "S": "."}
_LAYOUT_PART = re.compile(r"([a-zA-Z])\1*|'([^']*)'|.")


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer such as ``12``, ``0012`` or ``12.0``. Fractional values yield null."""
    return F.when(
        text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("long")
    )


def parse_decimal(text: Column) -> Column:
    """Parse an exact decimal with up to 12 integer digits and 6 fractional digits."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("decimal(18,6)"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[.ffffff]]`` or ``MM/dd/yyyy HH:mm`` as ``timestamp_ntz``."""
    iso_text = F.when(text.rlike(_ISO_TIMESTAMP), text).when(
        text.rlike(_US_TIMESTAMP),
        F.regexp_replace(text, _US_TIMESTAMP, "$3-$1-$2 $4:00"),
    )
    return iso_text.try_cast("timestamp_ntz")


def _layout_part_to_regex(part: re.Match) -> str:
    """Convert one field, literal or bracket of a datetime pattern to a regular expression."""
    token, letter, quoted = part.group(0, 1, 2)
    if not letter:
        return {"[": "(?:", "]": ")?"}.get(token) or rf"\Q{quoted or token}\E"
    if letter == "S":
        return f"(?<S>[0-9]{{1,{len(token)}}})"
    if token == "yyyy":
        return "(?<y>(?!0000)[0-9]{4})"
    if letter in "MdHms" and len(token) <= 2:
        return f"(?<{letter}>[0-9]{{{len(token)},2}})"
    return r"\w+"


def _parse_layout(text: Column, layout: str) -> Column:
    if layout == ISO:
        return F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))
    regex = rf"\A{_LAYOUT_PART.sub(_layout_part_to_regex, layout)}\z"
    if r"\w+" in regex:
        return F.when(text.rlike(regex), F.to_timestamp_ntz(text, F.lit(layout)))
    fields = [
        f"{sep}${{{name}}}"
        for name, sep in _LAYOUT_FIELDS.items()
        if f"<{name}>" in regex
    ]
    iso_text = F.rtrim(F.regexp_replace(text, regex, "".join(fields)), F.lit(" :."))
    return F.when(text.rlike(regex), iso_text.try_cast("timestamp_ntz"))


def parse_timestamp_with_layouts(text: Column, layouts: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching layout.

    Each layout is ``ISO`` or a Spark datetime pattern. Patterns with month names, AM/PM or a
    two-digit year fall back to Spark's parser, which may fail the job on text that matches the
    format but is not a valid timestamp.
    """
    return F.coalesce(*[_parse_layout(text, layout) for layout in layouts])


def parse_duration_seconds(text: Column) -> Column:
    """Parse an ``H:mm:ss`` duration into seconds. Hours may exceed 23."""
    hours = F.substring_index(text, ":", 1).try_cast("int")
    minutes = F.substring(text, -5, 2).try_cast("int")
    seconds = F.substring(text, -2, 2).try_cast("int")
    return F.when(text.rlike(_DURATION), hours * 3600 + minutes * 60 + seconds)


_PARSERS = {
    StringType(): lambda text: text,
    LongType(): parse_integer,
    TimestampNTZType(): parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as one of the data types supported in extracts."""
    if data_type not in _PARSERS:
        raise ValueError(f"Cannot read {data_type.simpleString()} from text")
    return _PARSERS[data_type](text)
