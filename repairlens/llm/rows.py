"""Shared helpers for corpus operators: row keys, column packing and materialization."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.settings import overriding
from repairlens.storage.scratch import make_scratch_path, temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: bigint, content: bigint>"

_MISSING_ID = 2**63 - 1
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be megabytes long, so check page sizes often. Readers buffer an entire row group.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "2",
}

_RESULTS_FOLDER: ContextVar[str | None] = ContextVar("results_folder", default=None)

Materializer = Callable[[DataFrame], DataFrame]


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a key that sorts by ID (nulls last), with a content hash as the tiebreaker."""
    return F.struct(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MISSING_ID)).alias("id"),
        F.xxhash64(F.isnull(id_column), *content_columns).alias("content"),
    )


def id_from_key(key: str) -> Column:
    """Extract the original ID from a row key."""
    return F.nullif(F.col(key)["id"], F.lit(_MISSING_ID))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``text`` and its row key, aliased as ``doc``."""
    return docs_df.select("text", row_key("doc_id", "text").alias("doc"))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid collisions with internal columns."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_columns(rows: DataFrame) -> DataFrame:
    """Unpack ``row`` and append the other columns, which replace fields with the same name."""
    result_columns = [name for name in rows.columns if name != "row"]
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in input_columns], *result_columns
    )


def _store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet and read them back, cleaning up shuffle files no longer needed."""
    spark = rows.sparkSession
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize rows to shared storage, where they remain available for later reads."""
    if folder := _RESULTS_FOLDER.get():
        return _store(rows, f"{folder}/{purpose}-{uuid.uuid4().hex}")
    return _store(rows, make_scratch_path(rows.sparkSession, purpose))


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit. Write any output before exiting."""
    with temporary_folder(spark, "results") as folder:
        token = _RESULTS_FOLDER.set(folder)
        try:
            yield
        finally:
            _RESULTS_FOLDER.reset(token)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to a shared folder that is deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        counter = itertools.count()
        yield lambda rows: _store(rows, f"{folder}/{next(counter)}")
