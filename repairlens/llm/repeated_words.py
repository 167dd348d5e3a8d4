"""Remove passages that occur in an earlier document, using de Bruijn graph compaction.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last
k - 1. A node is a junction unless all its occurrences share one incoming and one outgoing edge. A
path cannot branch between two junctions, so all its edges occur in exactly the same places and it
can be deduplicated as a unit, regardless of length.

1. Filter out edges known to occur in only one document (see ``anchors``).
2. Aggregate by node to find the junctions.
3. Join the junctions back to the source texts to split them into maximal nonbranching paths in one
   pass (Minkin et al., "TwoPaCo", 2017).
4. Read each path occurrence from its source text and remove it if the SHA-256 of its words also
   occurs in an earlier document, so node hash collisions cannot cause false positives.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm import anchors, arrays
from repairlens.llm.arrays import Words
from repairlens.llm.rows import (
    KEY_TYPE,
    Materializer,
    pack_columns,
    select_keyed_texts,
    row_key,
    materialize_result,
    unpack_columns,
    workspace,
)
from repairlens.llm.salting import join_summary, salted, summarize
from repairlens.llm.tasks import compute_in_chunks, map_chunks

# Anchor length as a fraction of the window: long enough to avoid matching on common phrases.
_ANCHOR_FRACTION = 0.4
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text binary"
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes(), words.offsets


def _find_anchor_spans(window: int, texts: pa.Array) -> anchors.Stretches:
    return anchors.stretches(
        *_hash_words(texts), window, max(1, int(window * _ANCHOR_FRACTION))
    )


def _build_walks(
    window: int, texts: pa.Array, keys: pa.Array, stretches: pa.Array
) -> list:
    """Return each contiguous run of candidate edges as its words joined by single spaces."""
    words = Words.of(texts)
    parent_idx, starts, counts, _ = arrays.flatten_struct_lists(stretches)
    parent_idx, starts, ends = arrays.merge_spans_by_parent(
        parent_idx, starts, starts + counts
    )
    doc_starts = words.offsets[parent_idx]
    byte_ranges = zip(
        words.starts[doc_starts + starts], words.ends[doc_starts + ends + window - 2]
    )
    walk_texts = [
        b" ".join(words.data[start:end].tobytes().split()) for start, end in byte_ranges
    ]
    return [walk_texts, keys.take(parent_idx), starts]


def _build_node_visits(
    window: int, texts: pa.Array, walks: pa.Array, salts: pa.Array
) -> list:
    """Return one row per node visit, with a hash of the previous and next words in the walk."""
    hashes, offsets = _hash_words(texts)
    node_counts = np.diff(offsets) - window + 2
    parent_idx = arrays.lengths_to_parent_indices(node_counts)
    steps = arrays.concat_ranges(0, node_counts)
    starts = offsets[parent_idx] + steps
    ends = starts + window - 1
    prev_hashes = np.where(steps > 0, hashes[starts - 1], 0)
    next_hashes = np.where(
        ends < offsets[parent_idx + 1], hashes.take(ends, mode="clip"), 0
    )
    node_hashes = arrays.span_hashes(hashes, starts, ends)
    context_hashes = arrays.mix64(prev_hashes) ^ next_hashes
    location_columns = [walks.take(parent_idx), salts.take(parent_idx), steps]
    return [
        node_hashes.view(np.int64),
        context_hashes.view(np.int64),
        *location_columns,
    ]


def _paths(
    window: int, texts: pa.Array, keys: pa.Array, firsts: pa.Array, cuts: pa.Array
) -> list:
    """Split walks at junctions and return each path with a digest of its source words."""
    words = Words.of(texts)
    walk_ends = words.offsets[1:] - window + 1
    junctions = (
        np.repeat(words.offsets[:-1], arrays.list_lengths(cuts))
        + cuts.flatten().to_numpy()
    )
    bounds = arrays.sorted_distinct(
        np.concatenate([words.offsets, walk_ends, junctions])
    )
    parent_idx = np.searchsorted(words.offsets, bounds[:-1], "right") - 1
    has_edges = bounds[:-1] < walk_ends[parent_idx]
    parent_idx = parent_idx[has_edges]
    starts = bounds[:-1][has_edges]
    ends = bounds[1:][has_edges] + window - 1
    source = memoryview(words.data)
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    digests = [hashlib.sha256(source[start:end]).digest() for start, end in byte_ranges]
    shifts = (firsts.to_numpy() - words.offsets[:-1])[parent_idx]
    return [digests, keys.take(parent_idx), starts + shifts, ends + shifts]


def _compact_paths(
    walks: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Return each occurrence of a maximal nonbranching ``path`` and its span in the document."""
    visits_df = map_chunks(
        walks.select("words", "walk", "salt"),
        partial(_build_node_visits, window),
        "node bigint, turn bigint, walk bigint, salt int, step int",
    )
    nodes_df = summarize(visits_df, ["node"], branches=F.min("turn") != F.max("turn"))
    junction_visits_df = join_summary(
        visits_df, materialize(nodes_df.where("branches")), ["node"], "left_semi"
    )
    split_points_df = junction_visits_df.groupBy("walk").agg(
        F.collect_list("step").alias("cuts")
    )
    return map_chunks(
        walks.join(split_points_df, "walk", "left").select(
            "words", "doc", "first", "cuts"
        ),
        partial(_paths, window),
        f"path binary, doc {KEY_TYPE}, start int, end int",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """For each ``doc``, return the word ``spans`` whose path also occurs in an earlier document."""
    in_multiple_docs = F.min("doc.id") < F.max("doc.id")
    candidates_df = anchors.with_shared_stretches(
        texts, partial(_find_anchor_spans, window), in_multiple_docs, materialize
    )
    ddl = f"words binary, doc {KEY_TYPE}, first int"
    walks_df = map_chunks(candidates_df, partial(_build_walks, window), ddl)
    walks_df = materialize(
        salted(walks_df.withColumn("walk", F.monotonically_increasing_id()), "walk")
    )
    paths_df = materialize(salted(_compact_paths(walks_df, window, materialize), "doc"))
    summary_df = summarize(
        paths_df, ["path"], earliest=F.min("doc.id"), is_shared=in_multiple_docs
    )
    shared_paths_df = join_summary(
        paths_df, materialize(summary_df.where("is_shared")), ["path"]
    )
    duplicates_df = shared_paths_df.where(F.col("doc.id") > F.col("earliest"))
    return duplicates_df.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Words.of(texts)
    data, offsets = arrays.flatten_bytes(texts)
    parent_idx, starts, ends = arrays.merge_spans_by_parent(
        *arrays.flatten_struct_lists(spans)
    )
    word_starts = np.append(words.starts, len(data))
    doc_starts = words.offsets[parent_idx]
    byte_ends = np.minimum(word_starts[doc_starts + ends], offsets[parent_idx + 1])
    return [
        np.diff(words.offsets),
        np.bincount(parent_idx, ends - starts, len(texts)),
        arrays.build_struct_lists(parent_idx, len(texts), start=starts, end=ends),
        arrays.remove_spans(data, offsets, word_starts[doc_starts + starts], byte_ends),
    ]


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Words are compared exactly, ignoring the whitespace between them. Adds ``n_words``,
    ``n_removed``, the ``removed`` spans of word indices, and ``kept_text`` (``text`` without the
    removed words and their trailing whitespace), replacing existing columns with those names.

    Returns one row per input row. Null text is treated as empty, and text shorter than the window
    is unchanged. Rows with the same ``doc_id`` are not deduplicated against each other, and null
    IDs sort last.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    with workspace(docs.sparkSession, "word-graph") as materialize:
        spans_df = materialize_result(
            _find_repeated_spans(select_keyed_texts(docs), window, materialize),
            "repeated-words",
        )
    joined_df = pack_columns(docs, doc=row_key("doc_id", "text")).join(
        spans_df.hint("merge"), "doc", "left"
    )
    result_df = joined_df.select(
        "row", compute_in_chunks(_remove_spans, ["row.text", "spans"], _RESULT_SCHEMA)
    )
    return unpack_columns(
        result_df.withColumn("kept_text", F.col("kept_text").cast("string"))
    )
