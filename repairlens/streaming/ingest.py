"""Streaming ingestion of landed records."""

from pyspark.sql import DataFrame, SparkSession

from repairlens.plans.merge import get_feed_table
from repairlens.schemas import REJECTED_RECORD_SCHEMA
from repairlens.sources.feeds import with_clean_serial
from repairlens.sources.landed import parse_feed
from repairlens.storage.tables import BatchTable
from repairlens.streaming.runner import StreamJob


def get_quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of records rejected by the ingest job in ``folder``, with the reasons."""
    return BatchTable(spark, f"{folder}/quarantine", REJECTED_RECORD_SCHEMA)


def build_ingest_job(
    lines_df: DataFrame, files_df: DataFrame, feed: str, folder: str
) -> StreamJob:
    """Build a job that upserts a feed's valid records into its table and quarantines the rest.

    ``files_df`` must list a file before its records arrive, as nothing else identifies their feed.
    """
    spark = lines_df.sparkSession
    table = get_feed_table(spark, f"{folder}/table", feed)
    quarantine = get_quarantine_table(spark, folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = parse_feed(files_df, batch_df, feed).materialized()
        quarantine.append(delivery.refused(), batch_id)
        table.merge(with_clean_serial(delivery.accepted()))

    return StreamJob(
        spark, folder, lines_df.writeStream.foreachBatch(ingest_batch), table.read
    )
