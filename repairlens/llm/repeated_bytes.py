"""Byte-level exact substring deduplication using a sharded run-length index.

An index of the whole corpus would not fit on one machine. Identical windows have identical anchors
(see ``anchors``), so the corpus is split into segments and partitioned by anchor. Each shard is
then indexed and searched independently (see ``run_index``) without missing any matches.

Shard size stays bounded regardless of skew. Duplicate segments are aggregated before the shuffle,
and an anchor with too many distinct segments, such as boilerplate that appears in many contexts, is
split recursively using longer anchors until its groups fit.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm import anchors, arrays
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
from repairlens.llm.run_index import RunIndex
from repairlens.llm.salting import join_summary, salted, summarize
from repairlens.llm.tasks import iter_chunks, compute_in_chunks, map_batches, map_chunks
from repairlens.llm.windows import Window, non_whitespace_mask

# Maximum bytes of distinct segments per anchor. A shard holds one chunk plus one anchor group.
GROUP_BYTES = 2**18
MAX_WINDOW = 2**12
# Longer word fragments are kept: they are most likely sentences in a script without spaces.
MAX_WORD_FRAGMENT_BYTES = 32

_SEGMENT_SCHEMA = "piece binary, owner {}, first bigint, anchor bigint, copies bigint"
_SEGMENT_KEY_TYPE = "struct<digest: binary, salts: bigint>"
_MATCH_SCHEMA = f"key {_SEGMENT_KEY_TYPE}, start bigint, end bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed {_SPANS_TYPE}, kept_bytes binary"
)


def _extract_segments(
    texts: pa.Array,
    parent_idx: np.ndarray,
    segment_starts: np.ndarray,
    lengths: np.ndarray,
) -> list[bytes]:
    data, offsets = arrays.flatten_bytes(texts)
    source = data.tobytes()
    starts = offsets[parent_idx] + segment_starts
    ends = starts + lengths
    return [source[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _split_documents(texts: pa.Array, keys: pa.Array, stretches: pa.Array) -> list:
    parent_idx, starts, lengths, hashes = arrays.flatten_struct_lists(stretches)
    segments = _extract_segments(texts, parent_idx, starts, lengths)
    return [segments, keys.take(parent_idx), starts, hashes, np.ones_like(parent_idx)]


def _split_segments(
    window: Window, gram: Window, texts: pa.Array, keys: pa.Array, copies: pa.Array
) -> list:
    parent_idx, starts, lengths, hashes = window.pieces(gram, texts)
    segments = _extract_segments(texts, parent_idx, starts, lengths)
    return [segments, keys.take(parent_idx), starts, hashes, copies.take(parent_idx)]


def _chunk_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Chunk rows already sorted by anchor (the second column) without splitting an anchor group."""
    pending: list[pa.Array] = []
    for batch in batches:
        for chunk in iter_chunks(batch.columns, max_rows=2**13):
            columns = [pa.concat_arrays(pair) for pair in zip(pending, chunk)] or chunk
            last_group_start = arrays.run_starts(columns[1].to_numpy())[-1]
            pending = [column[last_group_start:] for column in columns]
            if last_group_start:
                yield [column[:last_group_start] for column in columns]
    if pending:
        yield pending


def _find_long_matches(
    window: Window, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the merged spans of repeated windows in each distinct segment."""
    for segments, hashes, copies, keys in _chunk_by_anchor(batches):
        # Skip sub-segments that are the only occurrence of their anchor, as they cannot match.
        group_sizes = np.diff(arrays.run_starts(hashes.to_numpy()), append=len(hashes))
        candidates = np.flatnonzero(
            np.repeat(group_sizes, group_sizes) * copies.to_numpy() > 1
        )
        if not len(candidates):
            continue
        data, offsets = arrays.flatten_bytes(segments.take(candidates))
        index = RunIndex.of(data, offsets, np.minimum(copies.to_numpy()[candidates], 2))
        starts, ends = window.spans(data)
        matched = np.flatnonzero(index.matching_statistics()[starts] >= ends - starts)
        parent_idx = np.searchsorted(offsets, starts[matched], "right") - 1
        starts = starts[matched] - offsets[parent_idx]
        ends = ends[matched] - offsets[parent_idx]
        parent_idx, starts, ends = arrays.merge_spans_by_parent(
            parent_idx, starts, ends
        )
        yield [keys.take(candidates[parent_idx]), starts, ends]


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        parent_idx, starts, ends = arrays.merge_spans_by_parent(
            *arrays.flatten_struct_lists(batch["spans"])
        )
        yield [batch["owner"].take(parent_idx), starts, ends]


def _match_segments(distinct_df: DataFrame, window: Window) -> DataFrame:
    partitioned_df = distinct_df.repartition("anchor").sortWithinPartitions("anchor")
    input_df = partitioned_df.select("piece", "anchor", "copies", "key")
    return map_batches(input_df, partial(_find_long_matches, window), _MATCH_SCHEMA)


def _find_covered_spans(
    segments_df: DataFrame, window: Window, gram: Window, materialize: Materializer
) -> DataFrame:
    """Return the repeated ``spans`` for each segment ``owner`` (a document or parent segment)."""
    segments_df = materialize(
        salted(segments_df.withColumn("digest", F.unhex(F.sha2("piece", 256))), "owner")
    )
    counts_df = summarize(
        segments_df,
        ["anchor", "digest"],
        piece=F.first("piece"),
        copies=F.sum("copies"),
    )
    key = F.struct("digest", "salts").alias("key")
    distinct_df = materialize(
        salted(counts_df.select("piece", "anchor", "copies", key), "key")
    )
    sizes_df = summarize(distinct_df, ["anchor"], size=F.sum(F.length("piece") + 1))
    if (
        gram == window
        or (
            hot_anchors_df := materialize(sizes_df.where(F.col("size") > GROUP_BYTES))
        ).isEmpty()
    ):
        matches_df = _match_segments(distinct_df, window)
    else:
        non_skewed_df = join_summary(
            distinct_df, hot_anchors_df, ["anchor"], "left_anti", few=True
        )
        skewed_df = join_summary(
            distinct_df, hot_anchors_df, ["anchor"], "left_semi", few=True
        )
        gram = window.longer_gram(gram)
        split_func = partial(_split_segments, window, gram)
        subsegments_df = map_chunks(
            skewed_df.select("piece", "key", "copies"),
            split_func,
            _SEGMENT_SCHEMA.format(_SEGMENT_KEY_TYPE),
        )
        skewed_matches_df = map_batches(
            _find_covered_spans(subsegments_df, window, gram, materialize),
            _merge_span_batches,
            _MATCH_SCHEMA,
        )
        matches_df = _match_segments(non_skewed_df, window).union(skewed_matches_df)
    matches_df = materialize(matches_df.select("key.*", "start", "end"))
    joined_df = join_summary(segments_df.drop("piece"), matches_df, ["digest"])
    span = F.struct(
        *[(F.col("first") + F.col(bound)).alias(bound) for bound in ("start", "end")]
    )
    return joined_df.groupBy("owner").agg(F.collect_set(span).alias("spans"))


def _find_repeated_spans(
    texts: DataFrame,
    window: Window,
    materialize: Materializer,
    flagged_df: DataFrame | None = None,
) -> DataFrame:
    """Return the repeated byte ``spans`` for each ``doc``.

    Documents in ``flagged_df`` are still matched against, but their own spans may be omitted.
    """
    gram = window.first_gram()
    is_repeated = F.count("*") > 1
    find_segments = partial(window.pieces, gram)
    candidates_df = anchors.with_shared_stretches(
        texts, find_segments, is_repeated, materialize, flagged_df
    )
    segments_df = map_chunks(
        candidates_df, _split_documents, _SEGMENT_SCHEMA.format(KEY_TYPE)
    )
    return _find_covered_spans(
        segments_df, window, gram, materialize
    ).withColumnRenamed("owner", "doc")


def _find_docs_with_repeats(
    texts: DataFrame, window: Window, flagged_df: DataFrame
) -> DataFrame:
    """Return all ``doc`` keys with a repeated window, including those already in ``flagged_df``."""
    with workspace(texts.sparkSession, "run-index") as materialize:
        detected_df = _find_repeated_spans(
            texts, window, materialize, flagged_df
        ).select("doc")
        return materialize_result(
            detected_df.union(flagged_df).distinct(), "repeating-documents"
        )


def _remove_spans(
    whole_words: bool, whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> list:
    data, offsets = arrays.flatten_bytes(texts)
    parent_idx, starts, ends = arrays.merge_spans_by_parent(
        *arrays.flatten_struct_lists(spans)
    )
    if whole_words:
        is_word_byte = non_whitespace_mask(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_starts = offsets[parent_idx]
        word_starts = (
            boundaries[np.searchsorted(boundaries, doc_starts + starts, "right") - 1]
            - doc_starts
        )
        word_ends = (
            boundaries[np.searchsorted(boundaries, doc_starts + ends)] - doc_starts
        )
        starts = np.where(
            starts - word_starts <= MAX_WORD_FRAGMENT_BYTES, word_starts, starts
        )
        ends = np.where(word_ends - ends <= MAX_WORD_FRAGMENT_BYTES, word_ends, ends)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[offsets[parent_idx] + starts]
            ends = ends + is_continuation[offsets[parent_idx] + ends]
    parent_idx, starts, ends = arrays.merge_spans_by_parent(parent_idx, starts, ends)
    return [
        np.diff(offsets),
        np.bincount(parent_idx, ends - starts, len(texts)),
        arrays.build_struct_lists(parent_idx, len(texts), start=starts, end=ends),
        arrays.remove_spans(
            data, offsets, offsets[parent_idx] + starts, offsets[parent_idx] + ends
        ),
    ]


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    words: int | None = None,
    flag_words: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Adds
    ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and ``kept_bytes``, replacing existing
    columns with those names. With ``whole_characters``, spans are extended to character boundaries
    so that ``kept_bytes`` can be cast to a string.

    If ``words`` is set, repeats of that many words are also removed, regardless of byte length. If
    a span splits a word, the remaining fragment is removed too, provided it is no longer than
    ``MAX_WORD_FRAGMENT_BYTES``.

    If ``flag_words`` is set, repeats of that many words are flagged without removing more text.
    Adds ``has_repeat``, which is true if the text contains a flagged or removed repeat.

    Returns one row per input row. Null text is treated as empty, and text shorter than the window
    is unchanged. IDs do not affect matching and may be null; duplicate rows count as repeats.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} bytes")
    if any(count is not None and count < 3 for count in (words, flag_words)):
        raise ValueError("A window has at least 3 words")
    with workspace(docs.sparkSession, "run-index") as materialize:
        spans_df = _find_repeated_spans(
            select_keyed_texts(docs), Window(window, words), materialize
        )
        spans_df = materialize_result(spans_df, "repeated-bytes")
    joined_df = pack_columns(docs, doc=row_key("doc_id", "text")).join(
        spans_df.hint("merge"), "doc", "left"
    )
    result_columns = compute_in_chunks(
        partial(_remove_spans, bool(words), whole_characters),
        ["row.text", "spans"],
        _RESULT_SCHEMA,
    )
    if flag_words is None:
        return unpack_columns(joined_df.select("row", result_columns))
    flagged_df = _find_docs_with_repeats(
        select_keyed_texts(docs), Window(window, flag_words), spans_df.select("doc")
    )
    joined_df = joined_df.join(
        flagged_df.withColumn("found", F.lit(True)).hint("merge"), "doc", "left"
    )
    return unpack_columns(
        joined_df.select(
            "row", result_columns, F.isnotnull("found").alias("has_repeat")
        )
    )
