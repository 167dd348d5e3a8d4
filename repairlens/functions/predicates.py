"""Null-safe predicates that always evaluate to true or false.

In a health check, a missing value is usually the defect itself, so the row must not be filtered
out as it would be under SQL's three-valued logic.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. An empty iterable yields false."""
    return holds(reduce(operator.or_, conditions, F.lit(False)))


def differs(value: Column, other: Column | str) -> Column:
    """Test null-safe inequality: null equals null and differs from every other value."""
    return ~value.eqNullSafe(other)


def none_of_ignoring_case(text: Column, values: Iterable[str]) -> Column:
    """Return true if the text is null or matches none of the values, ignoring case."""
    return ~holds(F.upper(text).isin([value.upper() for value in values]))


def is_digits(text: Column) -> Column:
    """Return true if the text is non-empty and contains only ASCII digits."""
    return holds(text.rlike(r"\A[0-9]+\z"))
