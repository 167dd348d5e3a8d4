"""Run-length Burrows-Wheeler transform (BWT) index for a single shard of strings.

The index stores one entry per BWT run and samples the suffix array at both ends of each run (Gagie
et al., "Optimal-time text indexing in BWT-runs bounded space", 2018), so repeats barely increase
its size. Matching statistics are streamed from right to left, as in Boucher et al., "PHONI" (2021):
a match is extended by one within a run and restarts from a sample at a run boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from repairlens.llm.arrays import lengths_to_offsets, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = 2**_BITS - 256


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes whose rank is already final."""
    symbol_bits = int(text.max()).bit_length() or 1
    prefix_length = 2 * _BITS // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: len(text[offset:])] |= text[offset:]
    rows = positions = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    while len(rows):
        keys <<= _BITS
        keys |= positions
        # After the first rounds only small groups remain unsorted, so merge sort performs best.
        keys.sort(kind="stable" if prefix_length > 16 else "quicksort")
        positions = keys & (2**_BITS - 1)
        starts = run_starts(keys >> _BITS)
        sizes = np.diff(starts, append=len(keys))
        ranks[positions] = group_ranks = np.repeat(rows[starts], sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] << _BITS | ranks[positions + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[ranks] = np.arange(len(text))
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct text positions."""
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    prefix_length = 0
    while len(pending):
        matched = np.flatnonzero(
            text[prefix_length:][left] == text[prefix_length:][right]
        )
        pending = pending[matched]
        left = left[matched]
        right = right[matched]
        prefix_length += 1
        lengths[pending] = prefix_length
    return lengths


@dataclass(frozen=True)
class RunIndex:
    """Run-length encoded BWT whose rows are the sorted suffixes of all copies of all strings.

    Each string has a unique terminator, so matches cannot span strings. ``boundaries`` is a bit
    vector marking the first row of each run, and ``runs_before`` is its cumulative popcount before
    each 64-bit word. ``runs`` stores each run's LF-mapping offset and the match lengths across its
    upper and lower boundaries. ``end_rows`` holds the row indices of the terminators.
    """

    boundaries: np.ndarray
    runs_before: np.ndarray
    runs: np.ndarray
    end_rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> RunIndex:
        """Index one or more byte strings. Additional copies of a string only lengthen its runs."""
        num_strings = len(copies)
        if len(data) + num_strings > MAX_SYMBOLS:
            raise ValueError(
                f"A shard holds at most {MAX_SYMBOLS} bytes and terminators"
            )
        symbols = data.astype(np.min_scalar_type(num_strings + 255)) + num_strings
        text = np.insert(symbols, offsets[1:], np.arange(num_strings))
        suffix_array = _build_suffix_array(text)
        rows = lengths_to_offsets(np.repeat(copies, np.diff(offsets) + 1)[suffix_array])

        # Treat each string as cyclic: its first byte is preceded by its own terminator.
        prev_positions = np.arange(-1, len(text) - 1)
        prev_positions[offsets[:-1] + np.arange(num_strings)] = offsets[1:] + np.arange(
            num_strings
        )
        bwt_positions = prev_positions[suffix_array]
        run_bounds = np.append(run_starts(text[bwt_positions]), len(text))
        first_samples = bwt_positions[run_bounds[:-1]]
        last_samples = bwt_positions[run_bounds[1:] - 1]
        starts = rows[run_bounds]

        # LF-mapping places the runs contiguously, sorted by symbol.
        order = np.argsort(text[first_samples], kind="stable")
        boundary_lcps = _common_prefix_lengths(
            text, last_samples[order[:-1]], first_samples[order[1:]]
        )
        runs = np.zeros((len(order), 3), np.int32)
        runs[order, 0] = lengths_to_offsets(np.diff(starts)[order])[:-1] - starts[order]
        runs[order[1:], 1] = runs[order[:-1], 2] = boundary_lcps

        bits = np.zeros((rows[-1] // 64 + 1) * 64, bool)
        bits[starts] = True
        boundaries = np.packbits(bits).view(">u8").astype(np.uint64)
        runs_before = lengths_to_offsets(np.bitwise_count(boundaries))
        return cls(boundaries, runs_before, runs, rows[:num_strings], offsets)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All strings are streamed through the index in lockstep, from last byte to first.
        """
        longest_first = np.argsort(-np.diff(self.offsets))
        rows = self.end_rows[longest_first]
        positions = self.offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.offsets[-1], np.int32)
        for num_active in (
            len(rows) - np.cumsum(np.bincount(np.diff(self.offsets)))[:-1]
        ):
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            boundary_bits = self._bits_up_to(rows)
            run_idx = self.runs_before[rows >> 6] + np.bitwise_count(boundary_bits) - 1
            lf_offsets, run_lcp_above, run_lcp_below = self.runs.take(run_idx, axis=0).T
            lcp_above = np.where(
                boundary_bits & 1, run_lcp_above, lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                self._bits_up_to(rows + 1) & 1,
                run_lcp_below,
                lcp_below[:num_active] + 1,
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_offsets
        return match_lengths

    def _bits_up_to(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's 64-bit boundary word, shifted so the row's bit is least significant."""
        return self.boundaries[rows >> 6] >> (~rows & 63).view(np.uint64)
