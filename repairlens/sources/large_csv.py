"""Split a single CSV file into records in parallel, allowing line breaks in quoted fields.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell whether
it is inside quotes. This module uses two passes. The first computes each block's final quote state
for both possible start states, then resolves the actual start states in file order. The second
assembles lines into records within each block. Only records that span blocks are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.storage import files
from repairlens.storage.code import distribute_package

# As in Spark's parser, a field is quoted only if its first character is a quote.
_REST_OF_QUOTED = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!")[^,]*+)'
_MORE_FIELDS = rf"(?:,{_FIELD})*+\z"
_HEAD_BYTES = 2**16
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_RECORD_SCHEMA = pa.schema(
    {"origin": pa.int64(), "block": pa.int64(), "record": pa.string()}
)


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    first_line = files.head(spark, path, _HEAD_BYTES).split(b"\n")[0]
    return (
        "\n"
        if b"\r" not in first_line
        else "\r" if b"\r" in first_line[:-1] else "\r\n"
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its block offset and quote state transitions.

    ``opens`` is true if the line ends inside quotes when it starts outside them. ``stays`` is true
    if it ends inside quotes when it starts inside them.
    """
    line_ending = _detect_line_ending(spark, path)
    line = F.col("value")
    if line_ending == "\r\n":
        line = F.regexp_replace(line, r"\r\z", "")
    return spark.read.text(path, lineSep=line_ending[-1]).select(
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
        (line.contains('"') & ~line.rlike(rf"\A{_FIELD}{_MORE_FIELDS}")).alias("opens"),
        (
            ~line.contains('"') | ~line.rlike(rf"\A{_REST_OF_QUOTED}{_MORE_FIELDS}")
        ).alias("stays"),
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for block in pc.unique(batch["block"]):
            yield block.as_py(), batch.filter(pc.equal(batch["block"], block))


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line resets, toggles or keeps that state."""
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    last_reset = np.maximum.accumulate((opens == stays) * np.arange(1, len(lines) + 1))
    toggled = np.logical_xor.accumulate(np.append(False, opens & ~stays))
    return (
        np.append(starts_in_quotes, opens)[last_reset]
        ^ toggled[last_reset]
        ^ toggled[1:]
    )


def _compute_block_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the final quote state and whether any record ends, per block and start state."""
    end_states = {}
    for block, lines in _group_by_block(batches):
        for start_state in (False, True):
            state, has_record_end = end_states.get(
                (block, start_state), (start_state, False)
            )
            in_quotes = _ends_inside_quotes(lines, state)
            end_states[block, start_state] = (
                bool(in_quotes[-1]),
                has_record_end or not in_quotes.all(),
            )
    if rows := [(*key, *end_state) for key, end_state in end_states.items()]:
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["block", "start", "inside", "has_end"]
        )


def _find_origin_blocks(lines: DataFrame) -> dict[int, int | None]:
    """Map each block to the earlier block where its first record starts, or None if there is none.

    Collects only two small rows per block, and Spark already keeps a list of blocks on the driver.
    """
    ddl = "block bigint, start boolean, inside boolean, has_end boolean"
    end_states = {
        row[:2]: row[2:]
        for row in lines.mapInArrow(_compute_block_end_states, ddl).collect()
    }
    origins, origin = {}, None
    for block in sorted({block for block, _ in end_states}):
        origins[block] = origin
        in_quotes, has_record_end = end_states[block, origin is not None]
        origin = (
            None
            if not in_quotes
            else block if has_record_end or origin is None else origin
        )
    return origins


def _build_record_fragment(origin: int, block: int, lines: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        [[origin], [block], ["\n".join(lines.to_pylist())]], schema=_RECORD_SCHEMA
    )


def _assemble_records(
    origins: dict[int, int | None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble lines into records, tagging fragments of cross-block records with ``origin``."""
    buffers = {}
    origins = dict(origins)
    is_header_next = True
    for block, lines in _group_by_block(batches):
        buffered_lines = buffers.get(block, lines["line"][:0])
        origin = origins[block]
        in_quotes = _ends_inside_quotes(
            lines, len(buffered_lines) > 0 or origin is not None
        )
        all_lines = pa.concat_arrays([buffered_lines, lines["line"]])
        offsets = np.append(0, np.flatnonzero(~in_quotes) + 1 + len(buffered_lines))
        if len(offsets) > 1 and origin is not None:
            yield _build_record_fragment(origin, block, all_lines[: offsets[1]])
            offsets, origins[block] = offsets[1:], None
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, all_lines), "\n")
        records = records.filter(pc.not_equal(records, ""))
        if block == 0 and is_header_next and len(records):
            records, is_header_next = records[1:], False
        nulls = pa.nulls(len(records), pa.int64())
        yield pa.record_batch([nulls, nulls, records], schema=_RECORD_SCHEMA)
        buffers[block] = all_lines[offsets[-1] :]
    for block, remainder in buffers.items():
        if len(remainder):
            yield _build_record_fragment(
                block if origins[block] is None else origins[block], block, remainder
            )


def read_data_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``record`` without its line ending, skipping the header and blank lines."""
    distribute_package(spark)
    # Pin the minimum partition count so both passes see the same blocks. Block size would
    # otherwise vary with the number of executors.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_MIN_PARTITIONS_KEY, min_partitions)
    lines = _read_lines(spark, path)
    origins = _find_origin_blocks(lines)

    def build_records(df: DataFrame) -> DataFrame:
        ddl = "origin bigint, block bigint, record string"
        return df.mapInArrow(partial(_assemble_records, origins), ddl)

    spanned_blocks = {
        block for pair in origins.items() if pair[1] is not None for block in pair
    }
    candidate_lines = lines.where(
        F.col("block").isin(max(origins, default=0), *spanned_blocks)
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("block", "record")))[
        "record"
    ]
    fragment_groups = (
        build_records(candidate_lines).where(F.isnotnull("origin")).groupBy("origin")
    )
    complete_df = build_records(lines).where(F.isnull("origin")).select("record")
    return complete_df.union(
        fragment_groups.agg(F.array_join(sorted_fragments, "\n")).drop("origin")
    )
