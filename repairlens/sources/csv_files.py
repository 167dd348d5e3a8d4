"""CSV files with a header: a typed reader that resolves columns by name, and a lossless writer."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from repairlens.functions.parsing import (
    ISO,
    missing_to_null,
    parse_as,
    parse_timestamp_with_layouts,
)
from repairlens.operators.frames import (
    evaluate_once,
    estimate_input_bytes,
    require_columns,
)
from repairlens.settings import load_options
from repairlens.sources.large_csv import read_data_records
from repairlens.storage import files, versions

# Quotes are escaped by doubling, as in RFC 4180. There is no other escape character.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Spark reads an empty field as its null token and a quoted empty field as an empty string, then
# converts the token to null. A token that occurs in no file keeps nulls and empty strings distinct.
_NULL_TOKEN = uuid.uuid4().hex
# Data is five to ten times larger as CSV than as Parquet.
MAX_PLAIN_BYTES = 4 * 2**20


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV input.

    ``line_breaks``: allow line breaks in quoted fields. If the data has none, disabling this is
    the cheapest way to read a large file in parallel.
    ``split_files``: read a single-file table in parallel even if it has multiline records.
    This requires a second pass over the file and accepts the same records.
    ``text_markers``: treat markers such as ``NA`` and ``null`` as null in string columns. They are
    always treated as null in integer and timestamp columns.
    ``timestamp_layouts``: ``ISO`` or Spark datetime patterns, tried in order. An entry such as
    ``repair_status=d/M/yyyy`` is table-specific; a table with its own entries uses only those.
    """

    line_breaks: bool = True
    split_files: bool = False
    text_markers: bool = False
    timestamp_layouts: tuple[str, ...] = (
        ISO,
        "yyyy-MM-dd HH:mm",
        "M/d/yyyy[ H:mm[:ss]]",
    )

    def for_table(self, table_name: str) -> CsvOptions:
        """Return a copy of these options with only the timestamp formats for the given table."""
        entries = [entry.rpartition("=")[::2] for entry in self.timestamp_layouts]
        scope = table_name if table_name in dict(entries) else ""
        layouts = tuple(layout for table, layout in entries if table == scope)
        return replace(self, timestamp_layouts=layouts or CsvOptions.timestamp_layouts)


@dataclass(frozen=True)
class CsvOutput:
    """Session-level options for writing reports, cases and ledgers.

    ``compression``: ``none``, a codec such as ``gzip``, or ``auto``, which uses gzip when the
    DataFrame's input files exceed ``MAX_PLAIN_BYTES``. Readers infer the codec from the file
    extension, so it can be changed between runs.
    """

    compression: str = "auto"


def _reader_options(options: CsvOptions) -> dict[str, object]:
    return dict(
        _DIALECT, multiLine=options.line_breaks, nullValue=_NULL_TOKEN, mode="FAILFAST"
    )


def _parse_records(
    records: DataFrame, column_names: Sequence[str], options: CsvOptions
) -> DataFrame:
    """Parse records with ``from_csv``, prepending a dummy field to preserve a leading BOM."""
    parser_options = {
        name: str(value) for name, value in _reader_options(options).items()
    }
    ddl = ", ".join(f"field_{index} string" for index in range(len(column_names) + 1))
    fields = F.from_csv(F.concat(F.lit(","), "record"), ddl, parser_options)
    return records.select(F.inline(F.array(fields))).drop("field_0").toDF(*column_names)


def _read_as_strings(spark: SparkSession, path: str, options: CsvOptions) -> DataFrame:
    """Read all columns as strings, taking column names from the header."""
    reader = spark.read.options(**_reader_options(options))
    raw_df = reader.csv(path)
    if files.is_file(spark, path):
        if not (options.line_breaks and options.split_files and raw_df.columns):
            return raw_df
        return _parse_records(read_data_records(spark, path), raw_df.columns, options)
    # Spark infers column names from one part file; validate the other headers against them.
    return reader.csv(path, schema=raw_df.schema, enforceSchema=False)


def _cast_field(field: StructField, path: str, options: CsvOptions) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == StringType():
        return missing_to_null(raw_value) if options.text_markers else raw_value
    if field.dataType in (TimestampNTZType(), DateType()):
        parsed_value = parse_timestamp_with_layouts(
            raw_value, options.timestamp_layouts
        ).cast(field.dataType)
    else:
        parsed_value = parse_as(raw_value, field.dataType)
    error_message = F.concat(
        F.lit(f"{path}: {field.name} is not a valid {field.dataType.simpleString()}: "),
        F.coalesce(raw_value, F.lit("(blank)")),
    )
    requires_value = (
        missing_to_null(raw_value).isNotNull() if field.nullable else F.lit(True)
    )
    return F.coalesce(
        parsed_value, F.when(requires_value, F.raise_error(error_message))
    )


def _bound(
    raw_df: DataFrame,
    path: str,
    schema: StructType,
    options: CsvOptions,
    aliases: Mapping[str, str],
) -> DataFrame:
    if renames := {
        old: new for old, new in aliases.items() if new not in raw_df.columns
    }:
        raw_df = raw_df.withColumnsRenamed(renames)
    require_columns(raw_df, schema.names, path)
    return raw_df.select(
        evaluate_once(
            **{field.name: _cast_field(field, path, options) for field in schema}
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header, and cast to ``schema``.

    Columns are resolved by name or through ``aliases``, which maps header names to schema names.
    Extra columns are ignored. A missing column raises a ValueError immediately. A malformed record
    or unparseable value fails the first action, even if that action does not use the column.
    """
    return _bound(
        _read_as_strings(spark, path, options), path, schema, options, aliases or {}
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
    aliases: Mapping[str, str] | None = None,
    **source_options: object,
) -> DataFrame:
    """Streaming version of :func:`read_csv`. New files must match the existing files' header."""
    header_schema = spark.read.options(**_reader_options(options)).csv(path).schema
    reader = spark.readStream.options(**_reader_options(options), **source_options)
    raw_df = reader.csv(path, schema=header_schema, enforceSchema=False)
    return _bound(raw_df, path, schema, options, aliases or {})


def _choose_codec(rows: DataFrame) -> str:
    codec = load_options(rows.sparkSession, CsvOutput).compression
    if codec != "auto":
        return codec
    return "gzip" if estimate_input_bytes(rows) > MAX_PLAIN_BYTES else "none"


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new directory of CSV part files that round-trip losslessly via :func:`read_csv`."""
    rows.write.partitionBy(*partition_by).options(
        **_DIALECT,
        compression=_choose_codec(rows),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def publish_csv(rows: DataFrame, target_dir: str) -> DataFrame:
    """Publish the rows as the current version of ``target_dir`` and read them back."""
    with versions.publish(rows.sparkSession, target_dir) as path:
        write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
