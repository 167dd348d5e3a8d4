"""Infer each delivered file's date layout from its values.

``03/04/2023`` is ambiguous on its own, but a file that also contains ``03/28/2023`` is month-first.
Each value therefore counts as a vote for every year/month/day order under which it is a valid date,
and the order with the most votes is the file's layout. Day/month ambiguity is resolved using only
the day-first and month-first votes, since year-first values provide no evidence either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from repairlens.operators.frames import record, explode_records
from repairlens.operators.joins import join_small_summary
from repairlens.schemas import DELIVERED_FEEDS, EXTRACT_SCHEMAS
from repairlens.storage.scratch import materialize

TIMESTAMP_COLUMNS = tuple(
    field.name
    for feed in DELIVERED_FEEDS
    for field in EXTRACT_SCHEMAS[feed]
    if field.dataType == TimestampNTZType()
)

# Candidate year/month/day orders, listed by tie-break priority.
FIELD_ORDERS = ("ymd", "mdy", "dmy")

_TIME = r"(?:[ T]([0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?"
_DATE_FIELDS = {"y": "((?!0000)[0-9]{4})", "m": "([0-9]{1,2})", "d": "([0-9]{1,2})"}
_FIELD_PATTERNS = {"y": "yyyy", "m": "MM", "d": "dd"}


def _parse_timestamp(text: Column, order: str) -> Column:
    """Parse text as a timestamp using the given field order, returning null on failure."""
    pattern = (
        r"\A" + "[-/.]".join(_DATE_FIELDS[field] for field in order) + _TIME + r"\z"
    )
    iso_template = "-".join(f"${order.index(field) + 1}" for field in "ymd") + " $4"
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_template)
    ).try_cast("timestamp_ntz")


def _layout_name(order: str, separator: Column) -> Column:
    first, second, third = (F.lit(_FIELD_PATTERNS[field]) for field in order)
    return F.concat(first, separator, second, separator, third)


def _choose_layouts(candidates: DataFrame, source_col: str) -> DataFrame:
    separator = F.regexp_extract("raw_text", "[-/.]", 0)
    layout_matches = candidates.select(
        source_col,
        explode_records(
            record(
                rank=rank,
                layout=_layout_name(order, separator),
                is_date=F.isnotnull(order),
            )
            for rank, order in enumerate(FIELD_ORDERS)
        ),
    )
    layout_counts = (
        layout_matches.where("is_date").groupBy(source_col, "rank", "layout").count()
    )
    rank = F.col("rank")
    sign = F.when(rank == FIELD_ORDERS.index("mdy"), 1).when(
        rank == FIELD_ORDERS.index("dmy"), -1
    )
    best_layout = F.min(F.struct(-F.col("count"), "rank", "layout"))
    return layout_counts.groupBy(source_col).agg(
        best_layout["rank"].alias("rank"),
        best_layout["layout"].alias("date_layout"),
        F.sum(sign * F.col("count")).alias("month_lead"),
    )


def parse_with_inferred_layout(df: DataFrame, source_col: str) -> DataFrame:
    """Parse ``raw_text`` using the date layout that fits the most values per ``source_col``.

    Adds ``date_layout``, ``parsed_at`` and ``outcome``. The outcome is ``file_layout`` if the value
    matches the inferred layout, ``other_layout`` if it matches another, ``ambiguous`` (left
    unparsed) if neither the value nor its source determines the day/month order, or ``unreadable``.
    """
    parsed_by_order = {
        order: _parse_timestamp(F.col("raw_text"), order) for order in FIELD_ORDERS
    }
    candidates = materialize(df.withColumns(parsed_by_order))
    parsed_by_layout = F.get(F.array(*FIELD_ORDERS), "rank")
    candidate_count = F.array_size(
        F.array_distinct(F.array_compact(F.array(*FIELD_ORDERS)))
    )
    mdy_margin = F.col("month_lead")
    parsed_by_majority = F.when(mdy_margin > 0, F.col("mdy")).when(
        mdy_margin < 0, F.col("dmy")
    )
    parsed = F.when(candidate_count > 1, parsed_by_majority).otherwise(
        F.coalesce(*FIELD_ORDERS)
    )
    outcome = (
        F.when(candidate_count == 0, "unreadable")
        .when(parsed.isNull(), "ambiguous")
        .when(parsed_by_layout == parsed, "file_layout")
        .otherwise("other_layout")
    )
    return join_small_summary(
        candidates, _choose_layouts(candidates, source_col), [source_col], "left"
    ).select(
        *df.columns,
        "date_layout",
        parsed.alias("parsed_at"),
        outcome.alias("outcome"),
    )
