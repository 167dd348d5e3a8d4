"""Shingle sets inside a task: their sketches, and exact comparisons between them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repairlens.llm import arrays
from repairlens.llm.arrays import Words
from repairlens.llm.tasks import CHUNK_ROWS

_EMPTY = np.iinfo(np.uint64).max
# A shingle's hash leaves room for the number of its row in the chunk.
_HASH_BITS = 64 - (CHUNK_ROWS - 1).bit_length()


def fast_sketches(
    elements: np.ndarray, owners: np.ndarray, count: int, size: int
) -> np.ndarray:
    """Sketch ``count`` sets of hashes (Dahlgaard et al., "Fast Similarity Sketching", 2017).

    In each of the first ``size`` throws, every element lands in a hashed bin with a hashed value.
    In the next ``size``, all land in one given bin, so no bin stays empty. A bin keeps the least
    value of its earliest throw, and a set is done once all its bins are filled. That takes about
    ``size * log(size)`` placements beyond one per element. Two sketches agree in a bin with their
    Jaccard similarity as probability, and the share of such bins obeys Chernoff bounds.
    """
    sketches, done = np.full((count, size), _EMPTY), 0
    while len(elements):
        # Later throws never change a filled bin, so the last few sets take several at a time.
        throws = np.arange(done, min(done + done // 2 + 1, 2 * size), dtype=np.uint64)[
            :, None
        ]
        hashes = arrays.mix64(elements ^ arrays.mix64(throws + 1))
        bins = np.where(throws < size, (hashes >> 40) * size >> 24, throws - size).view(
            np.int64
        )
        values = throws << 40 | hashes & (2**40 - 1)
        np.minimum.at(
            sketches.reshape(-1), (owners * size + bins).ravel(), values.ravel()
        )
        unfilled = (sketches.max(axis=1) == _EMPTY)[owners]
        elements = elements[unfilled]
        owners = owners[unfilled]
        done = done + len(throws)
    return sketches


class IntegerSets:
    """Non-empty sets of small integers, for exact intersections."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self._elements = elements
        self._offsets = arrays.lengths_to_offsets(sizes)
        self._marked = np.zeros(elements.max(initial=0) + 1, bool)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements one set has in common with each of the others."""
        own = self._elements[self._offsets[one] : self._offsets[one + 1]]
        theirs = self._elements[
            arrays.concat_ranges(self._offsets[others], self.sizes[others])
        ]
        self._marked[own] = True
        found = self._marked[theirs]
        self._marked[own] = False
        return np.add.reduceat(
            found, arrays.lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the different values from 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how their sketches are banded.

    A text's set holds its different runs of ``shingle_words`` words, with A to Z lower-cased; a
    shorter text is one shingle. Sets are linked from a Jaccard similarity of ``min_percent``. The
    default bands miss a pair at 80% about once in 80,000 times, and one at 85% once in 10 ** 8.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_size: int = 7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("Shingles and bands need a size of at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("The similarity is a percentage above 0")

    def buckets(self, texts: pa.Array) -> list:
        """The size of each text's set, and the bucket of each band of its sketch."""
        words, owners, starts, ends = self._shingles(texts)
        hashes = arrays.span_hashes(words.hashes(), starts, ends) >> (64 - _HASH_BITS)
        entries = arrays.sorted_distinct(owners.view(np.uint64) << _HASH_BITS | hashes)
        owners = (entries >> _HASH_BITS).view(np.int64)
        hashes = entries & (2**_HASH_BITS - 1)
        size = self.bands * self.band_size
        sketches = fast_sketches(hashes, owners, len(texts), size)
        placed = arrays.mix64(sketches ^ arrays.mix64(np.arange(size, dtype=np.uint64)))
        buckets = placed.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, buckets
        )
        return [np.bincount(owners, minlength=len(texts)), lists]

    def sets(self, texts: pa.Array) -> IntegerSets:
        """The texts' full sets. Shingles are numbered by their words, not hashed."""
        words, owners, starts, ends = self._shingles(texts)
        word_ids = words.encoded().indices.to_numpy() + 1
        ids = np.zeros(len(starts), np.int64)
        for step in range(self.shingle_words):
            word = np.where(
                starts + step < ends, word_ids.take(starts + step, mode="clip"), 0
            )
            ids = dense_ids(ids << 32 | word)
        entries = arrays.sorted_distinct(owners << 32 | ids)
        return IntegerSets(
            entries & (2**32 - 1), np.bincount(entries >> 32, minlength=len(texts))
        )

    def linked(self, sets: IntegerSets, one: int, others: np.ndarray) -> np.ndarray:
        """Whether one set is similar enough to each of the others."""
        shared = sets.overlaps(one, others)
        return 100 * shared >= self.min_percent * (
            sets.sizes[one] + sets.sizes[others] - shared
        )

    def pairs_linked(self, left: pa.Array, right: pa.Array) -> list:
        """Whether each text is similar enough to the one beside it."""
        sets = self.sets(pa.concat_arrays([left, right]))
        count = len(left)
        return [
            [self.linked(sets, row, np.array([count + row]))[0] for row in range(count)]
        ]

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, np.minimum(lengths, 1))
        owners = arrays.lengths_to_parent_indices(counts)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(starts + self.shingle_words, words.offsets[owners + 1])
        return words, owners, starts, ends
