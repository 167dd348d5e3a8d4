"""Helpers for building test tables and comparing Spark results with DuckDB."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repairlens.operators import skew
from repairlens.schemas import TABLE_SCHEMAS
from repairlens.settings import overriding

# Without this, AQE coalesces small tables into one partition and partition boundaries go untested.
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_PLAN_INSPECTION_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "9999",
}


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples without starting Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect all rows and count the occurrences of each."""
    return Counter(collect_tuples(df))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return sorted(value for (value,) in collect_tuples(df.select(column)))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_by_exact_values(rows: Iterable[tuple]) -> list[tuple[str, list[float]]]:
    return sorted(
        (
            repr(["float" if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in rows
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows and duplicate counts match in any order, with a tolerance for floats."""
    actual_sorted = _sort_by_exact_values(actual)
    expected_sorted = _sort_by_exact_values(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_sorted, expected_sorted)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_sorted, expected_sorted
    ):
        for actual_value, expected_value in zip(actual_floats, expected_floats):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-12
            ), key


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(collect_tuples(df), expected_rows)


def force_key_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force salting of every duplicate join key, regardless of input size."""
    overrides = {"MIN_INPUT_BYTES": 0, "SAMPLE_SHARE": 1.0, "HOT_ROWS": 2, "SALTS": 7}
    for name, value in overrides.items():
        monkeypatch.setattr(skew, name, value)


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently written as CSV or Parquet."""
    written_dfs = []

    def make_spy(original_write):
        def spy_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return original_write(writer, *args, **kwargs)

        return spy_write

    for name in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return written_dfs


def count_scans(dfs: Iterable[DataFrame], path_fragment: str) -> int:
    """Count planned scans of paths containing ``path_fragment``, excluding reused exchanges."""
    count = 0
    for df in dfs:
        with overriding(df.sparkSession, _PLAN_INSPECTION_CONFIG):
            plan = get_physical_plan(df.select("*"))
        count += sum(
            path_fragment in paths
            for paths in re.findall(r"Location: [^\[]*\[(.*?)\]", plan)
        )
    return count


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
