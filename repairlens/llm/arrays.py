"""Vectorized NumPy helpers for processing batches of texts.

A batch of sequences uses the Arrow layout: one flat ``values`` array, plus an ``offsets`` array
holding the start of each sequence followed by the total length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# An odd base for polynomial hashes modulo 2**64, and the multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to the parent sequence index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def batch_slices(
    sizes: np.ndarray, max_size: int, max_items: int = sys.maxsize
) -> Iterator[slice]:
    """Yield consecutive batch slices within both limits; an oversized item gets its own batch."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        n_fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + min(max(n_fitting, 1), max_items)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit hash of the values in each span."""
    prefix_sums = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums[1:] *= np.add(values, 1, dtype=np.uint64)
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values, indexed by start position."""
    return span_hashes(
        values, slice(max(len(values) - length + 1, 0)), slice(length, None)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into their parent indices, followed by one array per field."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return lengths_to_parent_indices(list_lengths(lists)), *fields


def build_struct_lists(
    parents: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``count`` lists of structs from field arrays sorted by parent index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parents, minlength=count)), structs
    )


def merge_spans_by_parent(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`merge_spans` within each sequence; results are sorted by parent index."""
    stride = int(ends.max(initial=0)) + 1
    starts, ends = merge_spans(parents * stride + starts, parents * stride + ends)
    return starts // stride, starts % stride, ends % stride


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint spans from the flat array and return each sequence's bytes."""
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)), offsets - removed_before
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``starts`` and ``ends`` index into ``data``; ``offsets`` count the words before each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_points: np.ndarray | slice = slice(0)) -> Words:
        """Tokenize texts, also splitting at byte offsets ``split_points``. Nulls have no words."""
        data, offsets = flatten_bytes(texts)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = continues_word[split_points] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words."""
        word_bytes = self.data[_is_word_byte(self.data)]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


@cache
def _build_normalization_table(keep_digits: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    word_chars = np.flatnonzero(
        (np.strings.isalnum if keep_digits else np.strings.isalpha)(characters)
    )
    table = np.full(len(characters), SPACE, np.uint32)
    table[word_chars] = [
        ord(character.lower()[0]) for character in characters[word_chars].tolist()
    ]
    return table


@dataclass(frozen=True)
class NormalizedTexts:
    """A batch of texts as lowercase code points, with separators collapsed to a single space.

    ``sources`` maps each code point to its position in the concatenated original texts, and
    ``origins`` holds the offsets of those texts.
    """

    points: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, keep_digits: bool) -> NormalizedTexts:
        """Normalize texts. Every word is followed by a space, and nulls are treated as empty."""
        strings = [
            (text or b"").decode(errors="replace") + " "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        raw = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        code_points = _build_normalization_table(keep_digits).take(raw)
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        indices = np.flatnonzero(keep_mask)
        raw_offsets = lengths_to_offsets([len(text) for text in strings])
        return cls(
            code_points[indices],
            np.searchsorted(indices, raw_offsets),
            indices,
            raw_offsets,
        )
