"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repairlens.llm.arrays import batch_slices
from repairlens.storage.code import distribute_package

# Intermediate arrays are tens of times larger than a chunk; at this size most fit in CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_chunks(
    columns: Sequence[pa.Array],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[list[pa.Array]]:
    """Yield chunks of whole rows, sized by the first column, which must be string or binary."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    for row_slice in batch_slices(sizes, max_bytes, max_rows):
        yield [column[row_slice] for column in columns]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply a generator that takes a partition's batches and yields lists of output columns."""
    distribute_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(process_partition, ddl)


def map_chunks(df: DataFrame, func: Callable[..., Sequence], ddl: str) -> DataFrame:
    """Apply ``func`` to each chunk's columns and return the output columns as a DataFrame."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            func(*chunk) for batch in batches for chunk in iter_chunks(batch.columns)
        )

    return map_batches(df, process_partition, ddl)


def compute_in_chunks(
    func: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    ddl: str,
    **limits: int
) -> Column:
    """Build a select expression that applies ``func`` in chunks, one output row per input row.

    Only the input columns are serialized to Python, and only once, however the results are used.
    """
    distribute_package(SparkSession.active())
    schema = arrow_schema(ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(*chunk), schema)
            for chunk in iter_chunks(columns, **limits)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.inline(
        F.array(F.arrow_udf(process_batch, StructType.fromDDL(ddl))(*inputs))
    )
