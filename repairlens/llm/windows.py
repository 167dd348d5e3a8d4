"""Minimum length of a duplicate substring, in bytes or words.

Fifty words of prose take about 300 bytes, but can take as few as 99. Searching for every duplicate
that short would need four times as many anchors as 400 bytes and yield far more spurious matches.
Window length therefore varies with content, so that one pass covers both thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from repairlens.llm import anchors, arrays

_ANCHOR_FRACTION = 0.25
# Each split reduces the number of candidate anchors per window by this factor.
_SPLIT_FACTOR = 18


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != arrays.SPACE) & ((data < ord("\t")) | (data > ord("\r")))


@dataclass(frozen=True)
class Window:
    """A minimal substring that contains either ``n_bytes`` bytes or ``n_words`` words.

    Even one byte of a word counts as a word, so windows do not depend on the surrounding text.
    """

    n_bytes: int
    n_words: int | None = None

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all windows. Windows never nest, so both are sorted."""
        ends = np.arange(self.n_bytes, self.n_bytes + len(data) + 1)
        if self.n_words:
            is_word_byte = non_whitespace_mask(data)
            word_starts = np.flatnonzero(
                is_word_byte & ~np.append(False, is_word_byte[:-1])
            )
            word_ends = np.flatnonzero(
                is_word_byte & ~np.append(is_word_byte[1:], False)
            )
            # All starts in a word or the whitespace before it reach ``n_words`` at the same offset.
            limit_offsets = word_starts[self.n_words - 1 :] + 1
            ends_by_words = np.repeat(
                limit_offsets, np.diff(word_ends[: len(limit_offsets)], prepend=-1)
            )
            np.minimum(
                ends[: len(ends_by_words)],
                ends_by_words,
                out=ends[: len(ends_by_words)],
            )
        starts = np.flatnonzero((ends[:-1] < ends[1:]) & (ends[:-1] <= len(data)))
        return starts, ends[starts]

    def first_gram(self) -> Window:
        """Return the initial size of the n-grams from which a window's anchor is selected."""
        n_words = self.n_words and max(2, int(self.n_words * _ANCHOR_FRACTION))
        return Window(max(1, int(self.n_bytes * _ANCHOR_FRACTION)), n_words)

    def longer_gram(self, gram: Window) -> Window:
        """Return the next n-gram size for splitting a hot anchor, up to the full window size."""
        n_words = (
            self.n_words
            and self.n_words - (self.n_words - gram.n_words) // _SPLIT_FACTOR
        )
        return Window(
            self.n_bytes - (self.n_bytes - gram.n_bytes) // _SPLIT_FACTOR, n_words
        )

    def pieces(self, gram: Window, texts: pa.Array) -> anchors.Stretches:
        """Return the text index, start, length and anchor of each run of windows sharing an anchor."""
        data, offsets = arrays.flatten_bytes(texts)
        if self.n_words:
            return anchors.variable_length_stretches(
                data, offsets, self.spans(data), gram.spans(data)
            )
        text_indices, starts, window_counts, hashes = anchors.stretches(
            data, offsets, self.n_bytes, gram.n_bytes
        )
        return text_indices, starts, window_counts + self.n_bytes - 1, hashes
