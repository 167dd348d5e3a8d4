"""Read tables as streams, and run jobs continuously or until all available data is processed."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repairlens.schemas import TABLE_SCHEMAS
from repairlens.settings import load_options, overriding
from repairlens.sources.csv_files import CsvOptions, stream_csv
from repairlens.sources.extracts import EXPORT_HEADERS, resolve_csv_name, is_parquet

MAX_BYTES_PER_BATCH = 64 * 2**30

# Late rows are never dropped, so state is unbounded. These defaults keep it on disk and upload
# only the changelog. Values already set on the session take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so jobs must not override it concurrently.
_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, folder: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a Parquet or CSV table in ``folder`` as a stream, including files added later."""
    # Never skip files because of their age. Using a glob lets the path be a single file too.
    limits = {"maxBytesPerTrigger": max_bytes, "maxFileAge": "36500d"}
    if is_parquet(spark, folder, name):
        reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**limits)
        return reader.parquet(f"{folder}/{{{name}.parquet}}")
    path = f"{folder}/{{{resolve_csv_name(spark, folder, name)}}}"
    options = load_options(spark, CsvOptions).for_table(name)
    return stream_csv(
        spark, path, TABLE_SCHEMAS[name], options, EXPORT_HEADERS.get(name), **limits
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream writer paired with a ``result`` function that reads its stored output.

    Progress and state are checkpointed in the job's folder, so a job rebuilt with the same folder
    resumes where the previous run stopped.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _START_LOCK:
            conf = {
                key: self.spark.conf.get(key, default)
                for key, default in _STATE_STORE_CONFIG.items()
            }
            with overriding(self.spark, conf):
                return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
