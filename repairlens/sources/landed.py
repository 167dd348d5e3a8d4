"""Parse delivered CSV files, stored as a table of file headers and a table of raw records.

Headers are resolved once per file and joined to the records, so even a very large file is parsed
in parallel across its existing partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType

from repairlens.functions.csv_records import raw_fields, split_record, unquote
from repairlens.functions.parsing import missing_to_null, parse_as
from repairlens.functions.predicates import holds
from repairlens.operators.frames import evaluate_once, record, explode_records
from repairlens.operators.joins import lookup, join_dimension
from repairlens.schemas import DELIVERED_FEEDS, EXTRACT_SCHEMAS, REJECTED_RECORD_SCHEMA
from repairlens.sources.extracts import read_table
from repairlens.storage.scratch import materialize

# Sort key for the delivered versions of a row; the highest value is the latest version.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_id")


def read_deliveries(
    spark: SparkSession, folder: str, source: str = "landed"
) -> tuple[DataFrame, DataFrame]:
    """Read the files and lines tables for the ``landed`` or ``station`` source."""
    files, lines = (
        read_table(spark, folder, f"{source}_{part}") for part in ("files", "lines")
    )
    return files, lines


def _by_feed(feeds: Sequence[str], build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("feed") == feed, build_expr(feed)) for feed in feeds]
    )


def read_headers(files: DataFrame, feeds: Sequence[str] = DELIVERED_FEEDS) -> DataFrame:
    """Parse the given feeds' file headers and validate their ``names`` against ``required``.

    ``positions`` holds the 1-based index of each required column's first match, or 0 if missing.
    """
    names = F.coalesce(
        split_record(F.col("header_text")), F.array().cast("array<string>")
    )
    required = _by_feed(feeds, lambda feed: F.lit(EXTRACT_SCHEMAS[feed].names))
    headers = files.where(F.col("feed").isin(*feeds)).select(
        "file_id", "feed", "landed_at", evaluate_once(names=names, required=required)
    )
    positions = F.transform(
        "required", lambda name: F.array_position("names", name).cast("int")
    )
    return headers.withColumn("positions", positions).withColumn(
        "is_valid", ~F.array_contains("positions", 0)
    )


def audit_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's missing columns, extra columns and record count."""
    record_counts = lines.groupBy("file_id").agg(F.count("*").alias("record_count"))
    extra_columns = F.filter("names", lambda name: ~F.array_contains("required", name))
    return lookup(read_headers(files), record_counts, ["file_id"]).select(
        "file_id",
        "feed",
        F.array_join(F.array_except("required", "names"), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        "is_valid",
        F.zeroifnull("record_count").alias("record_count"),
    )


def _split_fields(records: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Split records, already joined to their headers, into ``texts`` in schema order.

    ``is_whole`` indicates whether the record has the same number of fields as its header.
    """
    # One expression per column keeps this in codegen, which is twice as fast as ``transform``.
    indices = range(max(len(EXTRACT_SCHEMAS[feed]) for feed in feeds))
    selected = F.array(
        *[unquote(F.get("fields", F.get("positions", i) - 1)) for i in indices]
    )
    raw_values = F.array(*[missing_to_null(F.get("picked", i)) for i in indices])
    is_well_formed = holds(F.array_size("fields") == F.array_size("names"))
    return (
        records.select("*", evaluate_once(fields=raw_fields(F.col("line_text"))))
        .select("*", evaluate_once(picked=selected))
        .select("*", evaluate_once(texts=raw_values, is_whole=is_well_formed))
    )


def extract_raw_fields(
    files: DataFrame, lines: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Unpivot the given columns of well-formed records into one row per non-null ``raw_text``."""
    column_positions = [
        (feed, index, name)
        for feed in DELIVERED_FEEDS
        for index, name in enumerate(EXTRACT_SCHEMAS[feed].names)
        if name in columns
    ]
    feeds = sorted({feed for feed, _, _ in column_positions})
    records = _split_fields(
        join_dimension(lines, read_headers(files, feeds), ["file_id"]), feeds
    )
    fields = explode_records(
        record(
            column_name=name,
            raw_text=F.when(F.col("feed") == feed, F.get("texts", index)),
        )
        for feed, index, name in column_positions
    )
    return records.where("is_whole").select("line_id", "file_id", fields).dropna()


def _typed_row(feed: str) -> Column:
    return record(
        **{
            field.name: parse_as(F.get("texts", index), field.dataType)
            for index, field in enumerate(EXTRACT_SCHEMAS[feed])
        }
    )


def _first_unparseable_column(feed: str, data_type: DataType) -> Column:
    invalid_columns = [
        F.when(
            F.col(feed)[field.name].isNull()
            & (F.get("texts", index).isNotNull() | F.lit(not field.nullable)),
            field.name,
        )
        for index, field in enumerate(EXTRACT_SCHEMAS[feed])
        if field.dataType == data_type
    ]
    return F.coalesce(*invalid_columns, F.lit(None).cast("string"))


def _validate_records(records: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Add a typed struct named after each feed and a rejection ``reason`` (null if valid)."""
    parsed_df = _split_fields(records, feeds)
    for feed in feeds:
        parsed_df = parsed_df.select(
            "*", evaluate_once(**{feed: _by_feed([feed], _typed_row)})
        )
    bad_integer = _by_feed(
        feeds, lambda feed: _first_unparseable_column(feed, LongType())
    )
    bad_timestamp = _by_feed(
        feeds, lambda feed: _first_unparseable_column(feed, TimestampNTZType())
    )
    reason = (
        F.when(F.isnull("feed"), "unknown_feed")
        .when(~F.col("is_valid"), "bad_header")
        .when(~F.col("is_whole"), "malformed")
        .when(bad_integer.isNotNull(), "bad_integer")
        .when(bad_timestamp.isNotNull(), "bad_timestamp")
    )
    bad_column = F.when(
        F.col("is_valid") & F.col("is_whole"), F.coalesce(bad_integer, bad_timestamp)
    )
    return parsed_df.select("*", evaluate_once(reason=reason, column_name=bad_column))


def _select_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.isnotnull("reason")).select(
        *REJECTED_RECORD_SCHEMA.names
    )


@dataclass(frozen=True)
class Delivery:
    """The parsed records of one feed, each either accepted or rejected."""

    feed: str
    records: DataFrame

    def materialized(self) -> Delivery:
        """Return a materialized copy so that the records are parsed only once."""
        return Delivery(self.feed, materialize(self.records))

    def accepted(self) -> DataFrame:
        """Return valid records: the ``ARRIVAL_ORDER`` columns, then the feed's typed columns."""
        return self.records.where(F.isnull("reason")).select(
            *ARRIVAL_ORDER, *EXTRACT_SCHEMAS[self.feed].names
        )

    def refused(self) -> DataFrame:
        """Return rejected records with their raw text and rejection reason."""
        return _select_rejected_records(self.records)


def parse_feed(files: DataFrame, lines: DataFrame, feed: str) -> Delivery:
    """Parse one feed's records, mapping columns by each file's header."""
    validated_df = _validate_records(
        join_dimension(lines, read_headers(files, [feed]), ["file_id"]), [feed]
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    return Delivery(
        feed,
        validated_df.select(
            *ARRIVAL_ORDER, f"{feed}.*", "reason", "column_name", rejected_text
        ),
    )


def refused_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rejected records of all feeds, each with the first applicable reason."""
    records = join_dimension(lines, read_headers(files), ["file_id"], "left")
    return _select_rejected_records(_validate_records(records, DELIVERED_FEEDS))
