"""Parse RFC 4180 CSV records stored one per row.

Spark's ``from_csv`` requires a single schema for all rows and silently repairs malformed quoting.
Here each file has its own header, and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_record(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    return F.transform(raw_fields(record), unquote)
