"""Store a corpus as compressed token ids in files that support parallel reads and writes.

    <path>/blocks/shard=<n>/   blocks of whole documents; shards and blocks are sorted by document id
    <path>/frequencies/        frequency table shared by all blocks; written last to mark completion

Each block holds one frame (see ``rans``), its document ids and lengths, and its corpus offset.
Parquet is only the container. It provides Spark's commit protocol, so a lost executor leaves no
partial file, and column statistics that let readers skip blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm import arrays
from repairlens.llm.rans import Coder, normalize_frequencies
from repairlens.llm.rows import PARQUET_OPTIONS, workspace
from repairlens.llm.tasks import iter_chunks, map_batches, map_chunks
from repairlens.llm.tokens import CHUNK_LIMITS, ID_TYPE, Vocabulary

_INDEX_SCHEMA = (
    "shard int, first_token bigint, doc_ids array<bigint>, lengths array<bigint>"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FREQUENCY_SCHEMA = "id bigint, frequency bigint"


def _sort_into_shards(docs: DataFrame) -> DataFrame:
    """Range-partition texts into sorted shards, using the source partition id to spread duplicates."""
    tiebreakers = F.xxhash64("text").alias("content"), F.spark_partition_id().alias(
        "source"
    )
    sort_keys = F.asc_nulls_last("doc_id"), "content"
    partitioned_df = docs.select("text", "doc_id", *tiebreakers).repartitionByRange(
        *sort_keys, "source"
    )
    shard = F.spark_partition_id().alias("shard")
    return partitioned_df.sortWithinPartitions(*sort_keys).select(
        "text", "doc_id", shard
    )


def _build_uncompressed_blocks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    token_offset = 0
    for batch in batches:
        for texts, doc_ids, shards in iter_chunks(batch.columns, **CHUNK_LIMITS):
            ids, offsets = vocabulary.encode(texts)
            index_columns = [doc_ids.to_pylist()], [np.diff(offsets)]
            yield [[ids.tobytes()], shards[:1], [token_offset], *index_columns]
            token_offset += len(ids)


def _collect_vector(pairs_df: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array indexed by token id or shard."""
    indices, values = (column.to_numpy() for column in pairs_df.toArrow().columns)
    vector = np.zeros(indices.max(initial=-1) + 1, np.int64)
    vector[indices] = values
    return vector


def _count_token_ids(
    blocks_df: DataFrame, vocab_size: int, storage_dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for block in batch["ids"]:
                counts += np.bincount(
                    np.frombuffer(block.as_buffer(), storage_dtype),
                    minlength=vocab_size,
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        blocks_df.select("ids"), count_partition, "id int, count bigint"
    )
    return _collect_vector(partial_counts.groupBy("id").sum("count"))


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize the ``text`` column and write the token ids in ascending ``doc_id`` order.

    The path must not already contain token files. Rows are not deduplicated. Null document ids
    sort last, and ties are broken by a hash of the text. A null or empty text is encoded as just
    the end id. Empty input produces a readable, empty dataset. Other columns are ignored.
    """
    spark = docs.sparkSession
    storage_dtype = vocabulary.compact_type
    with workspace(spark, "token-blocks") as materialize:
        tokenize = partial(_build_uncompressed_blocks, vocabulary)
        blocks_df = materialize(
            map_batches(
                _sort_into_shards(docs), tokenize, f"ids binary, {_INDEX_SCHEMA}"
            )
        )
        frequencies = normalize_frequencies(
            _count_token_ids(blocks_df, vocabulary.size, storage_dtype)
        )
        lengths_df = blocks_df.select("shard", F.explode("lengths").alias("length"))
        shard_starts = arrays.lengths_to_offsets(
            _collect_vector(lengths_df.groupBy("shard").sum("length"))
        )
        coder = Coder(frequencies)

        def compress(
            ids: pa.Array, shards: pa.Array, starts: pa.Array, *index_columns: pa.Array
        ) -> list:
            frames = [
                coder.encode(np.frombuffer(block.as_buffer(), storage_dtype))
                for block in ids
            ]
            return [
                frames,
                shards,
                shard_starts[shards.to_numpy()] + starts.to_numpy(),
                *index_columns,
            ]

        compressed_df = map_chunks(
            blocks_df, compress, f"frame binary, {_INDEX_SCHEMA}"
        ).withColumns(
            {"first_doc": F.array_min("doc_ids"), "last_doc": F.array_max("doc_ids")}
        )
        writer = compressed_df.sortWithinPartitions(
            "shard", "first_token"
        ).write.partitionBy("shard")
        writer.options(**{**PARQUET_OPTIONS, "compression": "none"}).parquet(
            f"{path}/blocks"
        )
    frequency_table = pa.table(
        {"id": np.flatnonzero(frequencies), "frequency": frequencies[frequencies > 0]}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def _decode_documents(
    coder: Coder, id_range: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for frame, first_token, doc_ids, lengths in zip(*batch.columns):
            doc_ids = doc_ids.values
            offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
            if id_range:
                non_null_ids = pc.drop_null(doc_ids).to_numpy()
                first = np.sum(non_null_ids < id_range[0])
                stop = np.sum(non_null_ids <= id_range[1])
                doc_ids = doc_ids[first:stop]
                offsets = offsets[first : stop + 1]
            if len(doc_ids):
                ids = coder.decode(frame.as_py(), offsets[0], offsets[-1]).astype(
                    ID_TYPE
                )
                starts = first_token.as_py() + offsets[:-1]
                relative_offsets = offsets - offsets[0]
                yield [
                    doc_ids,
                    starts,
                    np.diff(offsets),
                    arrays.to_binary_array(ids, relative_offsets),
                ]


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian 32-bit integers. Given ``id_range``, an inclusive range of document
    ids, only the blocks and checkpoints covering it are decoded. A corrupt block fails the read.
    """
    coder = Coder(
        _collect_vector(
            spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
        )
    )
    block_schema = f"frame binary, {_INDEX_SCHEMA}, first_doc bigint, last_doc bigint"
    blocks_df = spark.read.schema(block_schema).parquet(f"{path}/blocks")
    if id_range:
        min_doc_id, max_doc_id = id_range
        blocks_df = blocks_df.where(
            (F.col("last_doc") >= min_doc_id) & (F.col("first_doc") <= max_doc_id)
        )
    selected_df = blocks_df.select("frame", "first_token", "doc_ids", "lengths")
    return map_batches(
        selected_df, partial(_decode_documents, coder, id_range), _DOCUMENT_SCHEMA
    )
