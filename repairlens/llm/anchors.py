"""Find candidate duplicate windows in a corpus without shuffling every window.

A window's anchor is its minimizer: the smallest hash among the shorter n-grams it contains (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical windows
have the same anchor, so a window whose anchor occurs nowhere else is unique, and there are no false
negatives. Consecutive windows usually share an anchor, so one row represents a whole run of them,
called a stretch.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.llm.arrays import gram_hashes, run_starts, sorted_distinct, span_hashes
from repairlens.llm.rows import KEY_TYPE, Materializer
from repairlens.llm.salting import join_summary, salted, summarize
from repairlens.llm.tasks import map_chunks

Spans = tuple[np.ndarray, np.ndarray]
Stretches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Approximate windows per stretch in periodic text, where an anchor recurs every few windows.
_PERIODIC_STRETCH = 256


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    block_size = 1
    while block_size < width:
        step = min(block_size, width - block_size)
        values = np.minimum(values[:-step], values[step:])
        block_size += step
    return values


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each range with two power-of-two blocks."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    block_size = 1
    while len(pending):
        is_covered = ends[pending] - starts[pending] <= 2 * block_size
        ready = pending[is_covered]
        pending = pending[~is_covered]
        minima[ready] = np.minimum(
            values[starts[ready]], values[ends[ready] - block_size]
        )
        values = np.minimum(values[:-block_size], values[block_size:])
        block_size *= 2
    return minima


def stretches(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Stretches:
    """Split the windows of a batch of sequences into stretches that share an anchor.

    Returns each stretch's sequence index, first window, window count and anchor. An anchor that
    recurs immediately starts a second stretch, so an anchor with a single stretch has no duplicate
    windows.
    """
    hashes = gram_hashes(symbols, ngram_size)
    anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
    run_bounds = sorted_distinct(np.append(run_starts(anchors), offsets))
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    run_offsets = (
        anchor_positions
        - run_bounds[np.searchsorted(run_bounds, anchor_positions, "right") - 1]
    )
    anchor_positions = anchor_positions[
        run_starts(anchor_positions - run_offsets % _PERIODIC_STRETCH)
    ]
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = sorted_distinct(
        np.concatenate([run_bounds, anchor_positions + 1, window_ends])
    )
    seq_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[seq_ids]
    seq_ids = seq_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    return (
        seq_ids,
        starts - offsets[seq_ids],
        np.diff(boundaries)[in_bounds],
        anchors[starts].view(np.int64),
    )


def variable_length_stretches(
    symbols: np.ndarray, offsets: np.ndarray, windows: Spans, ngrams: Spans
) -> Stretches:
    """Compute :func:`stretches` for variable-length windows and n-grams, given as ascending spans.

    Every window must contain an n-gram. Here a stretch's size is the number of symbols it covers.
    """
    seq_ids = np.searchsorted(offsets, windows[0], "right") - 1
    in_bounds = windows[1] <= offsets[seq_ids + 1]
    seq_ids = seq_ids[in_bounds]
    starts = windows[0][in_bounds]
    ends = windows[1][in_bounds]
    hashes = span_hashes(symbols, *ngrams).view(np.int64)
    # Stable ranks break ties between equal n-grams, so each window selects the first occurrence.
    order = np.argsort(hashes, kind="stable")
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    ngram_ranges = np.searchsorted(ngrams[0], starts), np.searchsorted(
        ngrams[1], ends, "right"
    )
    anchor_indices = order[_range_minima(ranks, *ngram_ranges)]
    anchors = hashes[anchor_indices]
    run_bounds = sorted_distinct(np.append(run_starts(anchors), run_starts(seq_ids)))
    index_changes = run_starts(anchor_indices)
    run_offsets = (
        starts[index_changes]
        - starts[run_bounds[np.searchsorted(run_bounds, index_changes, "right") - 1]]
    )
    recurrences = index_changes[run_offsets > 0]
    run_offsets = run_offsets[run_offsets > 0]
    recurrences = recurrences[
        run_starts(starts[recurrences] - run_offsets % _PERIODIC_STRETCH)
    ]
    boundaries = sorted_distinct(
        np.concatenate([run_bounds, recurrences, [len(starts)]])
    )
    first_windows = boundaries[:-1]
    last_windows = boundaries[1:] - 1
    seq_ids = seq_ids[first_windows]
    starts = starts[first_windows]
    return (
        seq_ids,
        starts - offsets[seq_ids],
        ends[last_windows] - starts,
        anchors[first_windows],
    )


def with_shared_stretches(
    texts: DataFrame,
    compute_stretches: Callable[[pa.Array], Stretches],
    is_shared: Column,
    materialize: Materializer,
    resolved_docs: DataFrame | None = None,
) -> DataFrame:
    """Return ``text``, ``doc`` and candidate ``stretches`` for rows that may contain duplicates.

    ``is_shared`` is an aggregate over the ``doc`` keys of an anchor's stretches. ``resolved_docs``
    lists the ``doc`` keys that need no result and must not contain duplicates. Anchors that occur
    only in those documents are skipped.
    """

    def process_chunk(chunk: pa.Array, keys: pa.Array) -> list:
        seq_ids, *fields = compute_stretches(chunk)
        return [keys.take(seq_ids), *fields]

    stretches_df = map_chunks(
        texts, process_chunk, f"doc {KEY_TYPE}, first int, size int, anchor bigint"
    )
    stretches_df = salted(stretches_df, "doc")
    if resolved_docs is not None:
        resolved_flags = resolved_docs.select("doc", F.lit(True).alias("settled"))
        stretches_df = stretches_df.join(resolved_flags.hint("merge"), "doc", "left")
        is_shared = is_shared & F.bool_or(F.isnull("settled"))
    stretches_df = materialize(stretches_df)
    shared_anchors = materialize(
        summarize(stretches_df, ["anchor"], is_shared=is_shared).where("is_shared")
    )
    shared_stretches = join_summary(
        stretches_df, shared_anchors, ["anchor"], "left_semi"
    )
    stretch = F.struct("first", "size", "anchor")
    by_document = shared_stretches.groupBy("doc").agg(
        F.sort_array(F.collect_set(stretch)).alias("stretches")
    )
    return texts.join(materialize(by_document).hint("merge"), "doc").select(
        "text", "doc", "stretches"
    )
