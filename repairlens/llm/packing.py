"""Pack tokenised documents into fixed-length sequences by solving a cutting-stock problem.

Spark aggregates the corpus into a histogram of piece lengths, whose size is bounded by the sequence
length. Column generation turns the histogram into packing patterns (see ``cutting_stock``). Pieces
are then ranked by length, and each piece's rank determines its pattern slot and sequence.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.llm import arrays, cutting_stock
from repairlens.llm.rows import materialize_result
from repairlens.llm.tasks import (
    arrow_schema,
    to_record_batch,
    compute_in_chunks,
    map_chunks,
)
from repairlens.llm.tokens import CHUNK_LIMITS, ID_TYPE, Vocabulary
from repairlens.operators.ordered import with_global_row_number

# Lengths are rounded up into this many buckets to bound the linear program and the slot table.
MAX_SIZES = 256

_SLOT_SCHEMA = "size bigint, first_rank bigint, per_sequence bigint, first_sequence bigint, uses bigint"
_PIECE_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


@dataclass(frozen=True)
class _PackingLayout:
    """Packing plan for pieces of up to ``piece_length`` tokens, with sizes in ``grain`` units."""

    piece_length: int
    grain: int
    sizes: np.ndarray
    plan: cutting_stock.Plan

    def sequences(self) -> int:
        return sum(count for _, count in self.plan)

    def slots(self) -> pa.Table:
        """Return a lookup table mapping piece ranks to sequences for each size and pattern."""
        counts = np.array([count for _, count in self.plan], np.int64)
        patterns = np.array([pattern for pattern, _ in self.plan], np.int64, ndmin=2)
        size_idx, pattern_idx = np.nonzero(patterns.T)
        per_sequence = patterns[pattern_idx, size_idx]
        first_ranks = (
            arrays.lengths_to_offsets(per_sequence * counts[pattern_idx])[:-1] + 1
        )
        sequence_ranges = (
            arrays.lengths_to_offsets(counts)[pattern_idx],
            counts[pattern_idx],
        )
        columns = [self.sizes[size_idx], first_ranks, per_sequence, *sequence_ranges]
        return pa.table(to_record_batch(columns, arrow_schema(_SLOT_SCHEMA)))


def _plan_layout(
    tokenized: DataFrame, length: int, max_padding: float
) -> _PackingLayout:
    """Build a layout using the longest piece length that keeps padding within ``max_padding``."""
    grouped = tokenized.groupBy((F.col("doc_tokens") % length).alias("rest"))
    histogram = grouped.agg(
        F.count("*").alias("docs"), F.sum("doc_tokens").alias("ids")
    ).toArrow()
    remainders, n_docs, n_tokens = (column.to_numpy() for column in histogram.columns)
    grain = -(-length // MAX_SIZES)
    capacity, piece_length = length // grain, length
    while True:
        tail_lengths = remainders % piece_length
        lengths = np.append(tail_lengths, piece_length)
        counts = np.append(
            n_docs, (n_tokens.sum() - tail_lengths @ n_docs) // piece_length
        )
        demand = np.zeros(capacity + 1, np.int64)
        np.add.at(demand, np.minimum(-(-lengths // grain), capacity), counts)
        sizes = np.flatnonzero(demand[1:]) + 1
        plan = cutting_stock.solve(sizes, demand[sizes], capacity)
        layout = _PackingLayout(piece_length, grain, sizes, plan)
        padding_ok = (layout.sequences() - 1) * capacity * (
            1 - max_padding
        ) <= sizes @ demand[sizes]
        if padding_ok or piece_length % (2 * grain):
            return layout
        piece_length //= 2


def _assign_placements(
    tokenized: DataFrame, length: int, layout: _PackingLayout
) -> DataFrame:
    """Return the piece placements (``places``) for each document ``number``."""
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(layout.piece_length))
    pieces = tokenized.select(
        "number", "doc_id", "doc_tokens", F.explode(starts).alias("start")
    )
    piece_length = F.least(
        F.col("doc_tokens") - F.col("start"), F.lit(layout.piece_length)
    )
    size = F.least(F.ceil(piece_length / layout.grain), F.lit(length // layout.grain))
    pieces = pieces.withColumns({"length": piece_length, "size": size})
    ranked = with_global_row_number(pieces, ["size", "doc_id", "start"], "rank")

    slots = tokenized.sparkSession.createDataFrame(layout.slots())
    seq_idx = F.expr("(rank - first_rank) div per_sequence")
    assigned = (
        ranked.join(F.broadcast(slots), "size")
        .where((F.col("rank") >= F.col("first_rank")) & (seq_idx < F.col("uses")))
        .select(
            "number",
            "start",
            "length",
            "rank",
            (F.col("first_sequence") + seq_idx).alias("id"),
        )
    )
    cumulative_length = F.sum("length").over(Window.partitionBy("id").orderBy("rank"))
    with_offsets = assigned.withColumn("offset", cumulative_length - F.col("length"))
    placement = F.struct("start", "length", "id", "offset")
    return with_offsets.groupBy("number").agg(F.collect_list(placement).alias("places"))


def _tokenize(vocabulary: Vocabulary, texts: pa.Array) -> list:
    ids, offsets = vocabulary.encode(texts)
    return [np.diff(offsets), arrays.to_binary_array(ids, offsets)]


def _split_token_ids(
    stored_type: np.dtype,
    ids: pa.Array,
    doc_ids: pa.Array,
    totals: pa.Array,
    places: pa.Array,
) -> list:
    """Split each document's token ids into pieces, which must cover the whole document in order."""
    doc_idx, starts, lengths, seq_ids, offsets = arrays.flatten_struct_lists(places)
    token_ids = arrays.flatten_bytes(ids)[0].view(stored_type).astype(ID_TYPE)
    pieces = arrays.to_binary_array(token_ids, arrays.lengths_to_offsets(lengths))
    return [
        doc_ids.take(doc_idx),
        totals.take(doc_idx),
        starts,
        lengths,
        seq_ids,
        offsets,
        pieces,
    ]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2_048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` tokens.

    Initially, only documents longer than a sequence are split. If unfilled slots exceed the
    ``max_padding`` fraction of capacity, the maximum piece length is halved until the pieces fit.
    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` within the document,
    ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit
    integers. Sequence ids and offsets are contiguous and zero-based.

    Duplicate rows and null document ids are preserved. Null or empty text yields only the
    end-of-text token. Pieces of equal size are ordered by document id. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one id")
    ddl = "doc_tokens bigint, ids binary"
    encoded = compute_in_chunks(
        partial(_tokenize, vocabulary), ["text"], ddl, **CHUNK_LIMITS
    )
    tokenized = docs.select("doc_id", encoded).withColumn(
        "number", F.monotonically_increasing_id()
    )
    tokenized = materialize_result(tokenized, "token-ids")
    placements = _assign_placements(
        tokenized, length, _plan_layout(tokenized, length, max_padding)
    )
    joined = tokenized.join(placements, "number")
    inputs = joined.select(
        "ids", "doc_id", "doc_tokens", F.sort_array("places").alias("places")
    )
    return map_chunks(
        inputs, partial(_split_token_ids, vocabulary.compact_type), _PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return padded ``ids`` and per-piece ``doc_ids`` and ``lengths`` for each ``sequence_id``."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(token_bytes, length * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
