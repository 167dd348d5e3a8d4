"""Approximate matching of passages against a chunk of texts, with per-passage edit distance limits.

By the q-gram lemma, a passage of m characters that matches with k edits retains at least
m + 1 - q (k + 1) of its q-grams, all on k + 1 adjacent diagonals. Shared q-grams are counted in
overlapping diagonal bands, and only bands that reach this threshold are aligned (Rasmussen et al.,
"Efficient q-gram filters for finding all epsilon-matches", 2006). The filter has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from repairlens.llm import arrays
from repairlens.llm.arrays import NormalizedTexts

# Hash slots per indexed q-gram. Collisions only add false positives, which alignment filters out.
_SLOTS_PER_GRAM = 16
_HIT_BATCH_SIZE = 2**21
_ALIGNMENT_BATCH_SIZE = 2**11


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


class PassageIndex:
    """A q-gram index over normalised passages, each of which must have at least q characters."""

    def __init__(self, passages: list[str], q: int, max_edit_percent: int) -> None:
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.points = np.array(passages).view(np.uint32).reshape(len(passages), -1)
        # Cap the allowed edit distance so that at least one q-gram always remains intact.
        self.budgets = np.minimum(
            self.lengths * max_edit_percent // 100, self.lengths // q - 1
        )
        self.thresholds = self.lengths + 1 - q * (self.budgets + 1)
        # A band spans two bins, each at least as wide as the diagonal range of one match.
        self.bin_bits = int(self.budgets.max()).bit_length()

        counts = self.lengths - q + 1
        width = self.points.shape[1]
        passage_ids = arrays.lengths_to_parent_indices(counts)
        offsets = arrays.concat_ranges(0, counts)
        self.slot_bits = (_SLOTS_PER_GRAM * len(passage_ids)).bit_length()
        slots = self._slots(self.points.ravel())[passage_ids * width + offsets]
        order = np.argsort(slots, kind="stable")
        self.owners = passage_ids[order].astype(np.int32)
        self.places = offsets[order].astype(np.int32)
        sizes = np.bincount(slots, minlength=2**self.slot_bits)
        self.is_used = sizes > 0
        self.slot_starts = arrays.lengths_to_offsets(sizes).astype(np.int32)

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, passage index, edit distance and end offset per matching pair."""
        normalized = NormalizedTexts.of(texts, keep_digits=True)
        # Leave a gap between texts so that no band contains hits from more than one.
        gap = self.points.shape[1] + (4 << self.bin_bits)
        text_starts = normalized.offsets[:-1] + gap * np.arange(1, len(texts) + 1)
        passage_ids, diagonals = self._promising_bands(normalized, text_starts)
        text_ids = np.searchsorted(text_starts - gap, diagonals, "right") - 1
        results = [np.empty((4, 0), np.int64)]
        for batch_start in range(0, len(passage_ids), _ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
            starts = diagonals[batch] - text_starts[text_ids[batch]]
            results.append(
                self._align(normalized, text_ids[batch], passage_ids[batch], starts)
            )
        results = np.concatenate(results, axis=1)
        results = results[:, np.lexsort(results[::-1])]
        return tuple(
            results[:, arrays.run_starts(results[0] * len(self.lengths) + results[1])]
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (arrays.gram_hashes(code_points, self.q) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _promising_bands(
        self, texts: NormalizedTexts, text_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index and first diagonal of each band that meets its hit threshold."""
        slots = self._slots(texts.points)
        positions = np.flatnonzero(self.is_used.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_starts.take(slots)
        sizes = self.slot_starts.take(slots + 1) - slot_starts
        hits_per_text = np.diff(np.searchsorted(positions, texts.offsets))
        positions += np.repeat(text_starts - texts.offsets[:-1], hits_per_text)

        bins = counts = np.empty(0, np.int64)
        for batch in arrays.batch_slices(sizes, _HIT_BATCH_SIZE):
            entries = arrays.concat_ranges(slot_starts[batch], sizes[batch])
            keys = np.repeat(positions[batch], sizes[batch]) - self.places.take(entries)
            keys >>= self.bin_bits
            keys |= np.left_shift(self.owners.take(entries), 32, dtype=np.int64)
            keys.sort()
            starts = arrays.run_starts(keys)
            hits = keys[starts], np.diff(starts, append=len(keys))
            bins, counts = (
                _sum_by_key(*map(np.append, (bins, counts), hits))
                if len(bins)
                else hits
            )
        counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
        bins = bins[counts >= self.thresholds.take(bins >> 32)]
        return bins >> 32, (bins & (2**32 - 1)) << self.bin_bits

    def _align(
        self,
        texts: NormalizedTexts,
        text_ids: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Align whole passages to text substrings by banded edit distance, vectorised over bands."""
        margin = int(self.budgets.max())
        max_length = self.points.shape[1]
        band = np.arange((2 << self.bin_bits) + 2 * margin, dtype=np.int16)
        positions = (diagonals - margin)[:, None] + np.arange(max_length + len(band))
        text_lengths = np.diff(texts.offsets)[text_ids]
        region = texts.points.take(
            texts.offsets[text_ids, None] + positions, mode="clip"
        )
        region[(positions < 0) | (positions >= text_lengths[:, None])] = 0

        code_points = self.points[passage_ids]
        lengths = self.lengths[passage_ids]
        costs, final_costs = np.zeros((2, len(passage_ids), len(band)), np.int16)
        for row in range(max_length):
            deletion_costs = costs[:, 1:] + 1
            costs = costs + (
                region[:, row : row + len(band)] != code_points[:, row, None]
            )
            np.minimum(costs[:, :-1], deletion_costs, out=costs[:, :-1])
            costs = np.minimum.accumulate(costs - band, axis=1) + band
            final_costs[lengths == row + 1] = costs[lengths == row + 1]

        edits = final_costs.min(axis=1)
        last_idx = (
            np.clip(
                diagonals - margin + lengths + final_costs.argmin(axis=1),
                1,
                text_lengths,
            )
            - 1
        )
        ends = (
            texts.sources[texts.offsets[text_ids] + last_idx]
            - texts.origins[text_ids]
            + 1
        )
        return np.stack([text_ids, passage_ids, edits, ends])[
            :, edits <= self.budgets[passage_ids]
        ]
