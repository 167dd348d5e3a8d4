"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.operators.frames import union_by_name
from repairlens.settings import overriding
from repairlens.storage import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured shared directory, which all executors must be able to access.

    The setting is optional only in local mode, where it defaults to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="repairlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/repairlens/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared directory and delete it recursively on exit."""
    folder = make_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame into a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    # Without new attribute IDs, Spark can confuse the checkpoint with its source in a later union.
    return rows.toDF(*rows.columns).checkpoint()


def write_compressed_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet table with Zstandard and delta encoding (good for IDs and timestamps)."""
    writer = rows.write.partitionBy(*partition_by).option(
        "parquet.writer.version", "v2"
    )
    writer.parquet(path, compression="zstd")


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so later scans can use pruning and predicate pushdown."""
    write_compressed_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_tables(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """:func:`stage` each table under its name, in a single job so that shared shuffles run once.

    Columns with the same name must have the same type.
    """
    tagged_df = union_by_name(
        df.withColumn("staged_as", F.lit(name)) for name, df in tables.items()
    )
    spark = tagged_df.sparkSession
    # Without enough concurrent writers for all tables, each task would first sort by table.
    with overriding(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)}
    ):
        write_compressed_parquet(tagged_df, folder, ["staged_as"])

    def finalize_table(name: str, df: DataFrame) -> DataFrame:
        partition_path = f"{folder}/staged_as={name}"
        table_path = f"{folder}/{name}"
        if not files.exists(spark, partition_path):
            return stage(df.limit(0), table_path)
        files.move(spark, partition_path, table_path)
        return spark.read.schema(df.schema).parquet(table_path)

    return [finalize_table(name, df) for name, df in tables.items()]
