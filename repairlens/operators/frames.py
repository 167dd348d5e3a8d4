"""DataFrame helpers for schema validation, unions and small literal tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def require_columns(
    df: DataFrame, column_names: Iterable[str], label: str = "The table"
) -> None:
    """Raise a ValueError listing any required columns that are missing from the DataFrame."""
    existing_columns = set(df.columns)
    if missing := [name for name in column_names if name not in existing_columns]:
        raise ValueError(f"{label} lacks the columns {missing}")


def conform_to_schema(
    df: DataFrame, schema: StructType, label: str = "The table"
) -> DataFrame:
    """Select, reorder and cast columns to match the schema."""
    require_columns(df, schema.names, label)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    if casts:
        df = df.withColumns(casts)
    return df if list(actual_types) == schema.names else df.select(*schema.names)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files from plan statistics, without running a job.

    Non-file sources use Spark's size estimate, which defaults to a very large value when unknown.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def record(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator expression that expands each input row into one row per record."""
    return F.inline(F.array(*records))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        explode_records(record(**row) for row in rows)
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns so that selecting them evaluates each exactly once per row.

    The optimizer inlines a column's expression into every filter that uses it and prunes it when
    unused. A single-row generator prevents both, which helps with expensive parsing and validation.
    """
    return explode_records([record(**columns)])
