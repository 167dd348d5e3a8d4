"""Incrementally upsert delivered files into the stored extract tables, avoiding full reloads."""

import hashlib
import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from repairlens.functions.keys import row_text
from repairlens.operators.frames import (
    conform_to_schema,
    estimate_input_bytes,
    union_by_name,
)
from repairlens.operators.joins import lookup, join_small_summary, without_match
from repairlens.operators.latest import latest_per_key
from repairlens.schemas import EXTRACT_SCHEMAS, STEP_ROW_KEY
from repairlens.session import run_concurrently
from repairlens.sources.extracts import Extracts
from repairlens.sources.feeds import Feeds, with_clean_serial
from repairlens.sources.landed import ARRIVAL_ORDER, parse_feed
from repairlens.storage.files import create_marker, matching, get_modification_time
from repairlens.storage.scratch import materialize, stage
from repairlens.storage.tables import BatchTable, KeyedTable

# Key columns that match a delivered record to its existing row in each feed.
MERGE_KEYS = {
    "process_steps": STEP_ROW_KEY,
    "parameter_entries": ("parameter_id",),
    "rma_dim": ("id",),
}

_ARRIVAL_FIELDS = [
    StructField("landed_at", TimestampNTZType()),
    StructField("file_id", LongType()),
    StructField("line_id", LongType()),
]
# A file's record count and a hash of its record IDs determine whether it has already been merged.
_MERGE_LOG_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("file_id", "records", "digest")]
)


def get_feed_table(spark: SparkSession, folder: str, feed: str) -> KeyedTable:
    """Return the stored table for a feed, with normalized serial numbers.

    Each delivered row retains its arrival order, so merges are idempotent and files can be applied
    in any order.
    """
    fields = [
        StructField(
            "serial_number" if field.name == "serial_no" else field.name, field.dataType
        )
        for field in EXTRACT_SCHEMAS[feed]
    ]
    schema = StructType(fields + _ARRIVAL_FIELDS)
    return KeyedTable(spark, folder, schema, MERGE_KEYS[feed], ARRIVAL_ORDER)


def _resolve_extract_folder(extract_df: DataFrame, folder: str) -> str:
    """Return the subfolder for this version of the extract, named by a checksum of its rows.

    The checksum requires a full scan, so it is cached using a marker keyed by source file metadata.
    """
    spark = extract_df.sparkSession
    paths = sorted(extract_df.inputFiles())
    source_state = extract_df.semanticHash(), estimate_input_bytes(extract_df), paths
    mtimes = [get_modification_time(spark, path) for path in paths]
    marker_name = (
        "_read-from-"
        + hashlib.sha256(repr((source_state, mtimes)).encode()).hexdigest()
    )
    if paths and (marker_paths := matching(spark, f"{folder}/export-*/{marker_name}")):
        return posixpath.dirname(marker_paths[0])
    row_hashes = F.xxhash64(row_text(extract_df.columns)).cast("decimal(20, 0)")
    checksum = int(extract_df.agg(F.zeroifnull(F.sum(row_hashes))).first()[0]) % 2**64
    if paths:
        create_marker(spark, f"{folder}/export-{checksum:016x}/{marker_name}")
    return f"{folder}/export-{checksum:016x}"


def merge_deliveries(extracts: Extracts, feed: str, folder: str) -> KeyedTable:
    """Upsert a feed's valid delivered records into its table, initially loaded from the extract.

    Only unmerged files are parsed, and only their latest record per key is stored. If the extract
    has changed since the last call, a new table is initialized from it.
    """
    files = extracts["landed_files"]
    lines = extracts["landed_lines"]
    spark = lines.sparkSession
    folder = _resolve_extract_folder(extracts[feed], folder)
    table = get_feed_table(spark, folder, feed)
    if not table.is_loaded():
        table.load(with_clean_serial(extracts[feed]))

    merge_log = BatchTable(spark, f"{folder}/receipts", _MERGE_LOG_SCHEMA)
    file_stats_df = lines.groupBy("file_id").agg(
        F.count("*").alias("records"), F.bit_xor(F.xxhash64("line_id")).alias("digest")
    )
    feed_files_df = file_stats_df.join(
        files.where(F.col("feed") == feed), "file_id", "left_semi"
    )
    new_files_df = materialize(
        without_match(feed_files_df, merge_log.read(), _MERGE_LOG_SCHEMA.names)
    )
    min_file_id, max_file_id = new_files_df.agg(
        F.min("file_id"), F.max("file_id")
    ).first()
    if min_file_id is not None:
        pruned_lines_df = lines.where(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        new_lines_df = join_small_summary(
            pruned_lines_df, new_files_df.select("file_id"), ["file_id"], "left_semi"
        )
        accepted_df = with_clean_serial(
            parse_feed(files, new_lines_df, feed).accepted()
        )
        table.merge(latest_per_key(accepted_df, table.keys, ARRIVAL_ORDER))
        # A failure between the two writes is safe: the next call just merges these files again.
        merge_log.append(new_files_df, merge_log.next_id())
    return table


def merge_and_load_feeds(feeds: Feeds, folder: str, scratch_dir: str) -> Feeds:
    """Merge delivered files into the tables in ``folder`` and return feeds backed by those tables.

    A table is staged in ``scratch_dir`` only if repeated scans would each require a shuffle.
    """

    def merge_feed(feed: str) -> DataFrame:
        table = merge_deliveries(feeds.extracts, feed, f"{folder}/{feed}")
        df = conform_to_schema(
            table.read().withColumnRenamed("serial_number", "serial_no"),
            EXTRACT_SCHEMAS[feed],
        )
        if feed == "parameter_entries" or table.is_cheap_to_read():
            return df
        return stage(df, f"{scratch_dir}/{feed}")

    spark = feeds.extracts["landed_files"].sparkSession
    tables = run_concurrently(spark, [partial(merge_feed, feed) for feed in MERGE_KEYS])
    return feeds.replacing(**dict(zip(MERGE_KEYS, tables)))


def _record_merge_outcomes(files: DataFrame, lines: DataFrame, feed: str) -> DataFrame:
    """Return each record's file ID and outcome, plus an extra row for the latest record per key."""
    delivery = parse_feed(files, lines, feed).materialized()
    accepted_df = with_clean_serial(delivery.accepted()).select(
        *MERGE_KEYS[feed], *ARRIVAL_ORDER
    )
    latest_df = latest_per_key(accepted_df, MERGE_KEYS[feed], ARRIVAL_ORDER)
    dfs_by_outcome = {
        "refused": delivery.refused(),
        "accepted": accepted_df,
        "winning": latest_df,
    }
    return union_by_name(
        df.select("file_id", F.lit(outcome).alias("fate"))
        for outcome, df in dfs_by_outcome.items()
    )


def summarize_deliveries(extracts: Extracts) -> DataFrame:
    """Count the records per file that a merge would reject, accept and keep as latest per key."""
    files = extracts["landed_files"]
    lines = extracts["landed_lines"]
    outcome_dfs = run_concurrently(
        files.sparkSession,
        [partial(_record_merge_outcomes, files, lines, feed) for feed in MERGE_KEYS],
    )
    counts_df = (
        union_by_name(outcome_dfs)
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(F.col("fate") == outcome).alias(f"{outcome}_records")
                for outcome in ("refused", "accepted", "winning")
            ]
        )
    )
    feed_files_df = files.where(F.col("feed").isin(*MERGE_KEYS)).select(
        "file_id", "feed", "landed_at"
    )
    return feed_files_df.join(counts_df, "file_id", "left").fillna(0)


def with_merge_outcome(table: KeyedTable, original_df: DataFrame) -> DataFrame:
    """Label each row ``inserted``, ``updated`` or ``unchanged`` relative to ``original_df``.

    ``original_df`` must have one row per key.
    """
    row_struct = F.struct(*original_df.columns)
    before_df = original_df.select(*table.keys, row_struct.alias("was"))
    joined_df = lookup(table.changed(), before_df, table.keys)
    outcome = (
        F.when(F.isnull("was"), "inserted")
        .when(row_struct.eqNullSafe(F.col("was")), "unchanged")
        .otherwise("updated")
    )
    labeled_dfs = [
        joined_df.withColumn("outcome", outcome),
        table.untouched().withColumn("outcome", F.lit("unchanged")),
    ]
    return union_by_name(labeled_dfs).select(*original_df.columns, "outcome")
