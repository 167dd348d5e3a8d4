"""Read the raw tables of both source systems by name from a single folder."""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.functions.times import combine_date_time, timestamp_literal
from repairlens.operators.frames import conform_to_schema
from repairlens.schemas import TABLE_SCHEMAS
from repairlens.settings import load_options
from repairlens.sources.csv_files import CsvOptions, read_csv
from repairlens.storage import files

# File names used by the shop floor and portal exports.
EXPORT_FILES = {
    "process_steps": "Process all.csv",
    "current_operations": "process_current_operation.csv",
    "parameter_entries": "Parameter all.csv",
    "rma_dim": "RMA_dim.csv",
}
# Export headers mapped to the library's column names, where they differ.
EXPORT_HEADERS = {
    "operations_mapping": {"OPN_Map": "opn_map"},
    "rma_dim": {"FA_location": "fa_location", "Serial_detail_id": "serial_detail_id"},
    "rma_operations": {"date": "event_date", "RMA_dim_id": "rma_dim_id"},
    "repair_status": {
        "date": "event_date",
        "time": "event_time",
        "RMA_dim_id": "rma_dim_id",
    },
}

STEP_TABLES = ("process_steps", "current_operations")
_TIME_COLUMNS = {
    "process_steps": "datetime_checkin",
    "current_operations": "datetime_checkin",
    "parameter_entries": "datetime_script",
    "rma_operations": "event_date",
    "repair_status": "event_date",
}
TIMED_TABLES = tuple(_TIME_COLUMNS)


def row_timestamp(table: str) -> Column:
    """Return the event time expression for a table in ``TIMED_TABLES``."""
    time = F.col(_TIME_COLUMNS[table])
    return (
        combine_date_time(time, F.col("event_time"))
        if table == "repair_status"
        else time
    )


@functools.lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, path: str, modified_at: int
) -> StructType:
    """Read a Parquet schema, cached by modification time since reading the footer runs a job."""
    return spark.read.parquet(path).schema


def is_parquet(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table is stored as Parquet in the folder."""
    return files.exists(spark, f"{folder}/{name}.parquet")


def resolve_csv_name(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's CSV file name, trying ``<name>.csv`` before the source export name."""
    for file_name in filter(None, (f"{name}.csv", EXPORT_FILES.get(name))):
        if files.exists(spark, f"{folder}/{file_name}"):
            return file_name
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession, folder: str, name: str, csv_options: CsvOptions | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.csv`` or the source system's export, in that order."""
    parquet_path = f"{folder}/{name}.parquet"
    if (modified_at := files.get_modification_time(spark, parquet_path)) is not None:
        reader = spark.read.schema(
            _read_parquet_schema(spark, parquet_path, modified_at)
        )
        return conform_to_schema(
            reader.parquet(parquet_path), TABLE_SCHEMAS[name], parquet_path
        )
    path = f"{folder}/{resolve_csv_name(spark, folder, name)}"
    options = (csv_options or load_options(spark, CsvOptions)).for_table(name)
    return read_csv(spark, path, TABLE_SCHEMAS[name], options, EXPORT_HEADERS.get(name))


class Extracts:
    """Typed but uncleaned tables, keyed by name and loaded lazily on first access."""

    def __init__(self, table_loader: Callable[[str], DataFrame]) -> None:
        self._open_table = functools.cache(table_loader)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, csv_options: CsvOptions | None = None
    ) -> Extracts:
        """Create extracts from the Parquet or CSV tables in a folder."""
        return cls(lambda name: read_table(spark, folder, name, csv_options))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Extracts:
        """Return a copy with the given tables replaced."""
        return Extracts(lambda name: tables[name] if name in tables else self[name])

    def as_of(self, cutoff: datetime) -> Extracts:
        """Return a point-in-time view of the events before the cutoff.

        Rows with a null timestamp are kept. Steps checked out at or after the cutoff appear open.
        """

        def apply_cutoff(name: str) -> DataFrame:
            df = self[name]
            cutoff_ts = timestamp_literal(cutoff)
            if name in TIMED_TABLES:
                df = df.where(
                    F.isnull(_TIME_COLUMNS[name]) | (row_timestamp(name) < cutoff_ts)
                )
            if name in STEP_TABLES:
                checkout = F.col("datetime_checkout")
                df = df.withColumn(
                    "datetime_checkout", F.when(checkout < cutoff_ts, checkout)
                )
            return df

        return Extracts(apply_cutoff)
