"""A static range asymmetric numeral system (rANS) codec for blocks of token ids (Duda, 2013).

Consecutive ids are interleaved across lanes, whose coders advance in lockstep and share one stream
of 32-bit words (Giesen, "Interleaved entropy coders", 2014). Frame layout (little-endian):

- a header: ``RANS``, the frequency table checksum, the token count and the lane count;
- a checkpoint every 512 steps: the word stream offset, the CRC-32 of the ids up to the next
  checkpoint, and each lane's state. Decoding can start at any checkpoint;
- the word stream.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from repairlens.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from repairlens.llm.tokens import ID_TYPE

SCALE_BITS = 20
CHECKPOINT_STEPS = 512
MAX_LANES = 1_024

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIII")
# Coder states stay in [2 ** 31, 2 ** 63).
_LOWEST_STATE = 2**31
_STATE_BITS = 63


class CorruptBlockError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** SCALE_BITS``, giving every observed id a nonzero frequency."""
    frequencies = (counts > 0).astype(np.int64)
    remaining_slots = 2**SCALE_BITS - frequencies.sum()
    if remaining_slots < 0:
        raise ValueError(f"At most {2**SCALE_BITS} different ids can be coded")
    if counts.any():
        frequencies += (counts / counts.sum() * remaining_slots).astype(np.int64)
        frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


def _checkpoint_type(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class Coder:
    """Encodes and decodes frames using a fixed frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = np.trim_zeros(frequencies, "b").astype(np.uint64)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.uint64)
        self._checksum = zlib.crc32(self._frequencies.astype("<u4"))

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return lengths_to_parent_indices(self._frequencies.astype(np.int64)).astype(
            ID_TYPE
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode one or more token ids as a frame. Every id must have a nonzero frequency."""
        n_lanes = min(max(len(ids) // (2 * CHECKPOINT_STEPS), 1), MAX_LANES)
        interval = n_lanes * CHECKPOINT_STEPS
        checkpoints = np.zeros(-(-len(ids) // interval), _checkpoint_type(n_lanes))
        states = np.full(n_lanes, _LOWEST_STATE, np.uint64)
        streams = []
        for i in reversed(range(len(checkpoints))):
            segment = ids[i * interval : (i + 1) * interval]
            streams.insert(0, self._push(segment, states))
            checkpoints[i] = 0, zlib.crc32(segment.astype(ID_TYPE)), states
        checkpoints["first_word"] = lengths_to_offsets(
            [len(stream) for stream in streams]
        )[:-1]
        header = _HEADER.pack(_MAGIC, self._checksum, len(ids), n_lanes)
        return b"".join([header, checkpoints.tobytes(), *streams])

    def decode(self, frame: bytes, start: int, end: int) -> np.ndarray:
        """Decode the ids at positions ``[start, end)`` from the nearest preceding checkpoint."""
        try:
            magic, table_checksum, n_tokens, n_lanes = _HEADER.unpack_from(frame)
            if (magic, table_checksum) != (_MAGIC, self._checksum) or end > n_tokens:
                raise ValueError("its header does not match")
            interval = n_lanes * CHECKPOINT_STEPS
            dtype = _checkpoint_type(n_lanes)
            n_checkpoints = -(-n_tokens // interval)
            checkpoints = np.frombuffer(frame, dtype, n_checkpoints, _HEADER.size)
            words = np.frombuffer(
                frame, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
            expected_states = [*checkpoints["states"][1:], _LOWEST_STATE]
            segments = []
            for i in range(start // interval, -(-end // interval)):
                first_word, checksum, states = checkpoints[i].copy()
                ids = self._pop(
                    min(interval, n_tokens - i * interval), states, words[first_word:]
                )
                if zlib.crc32(ids) != checksum or (states != expected_states[i]).any():
                    raise ValueError("it does not match its checkpoints")
                segments.append(ids)
        except (ValueError, ArithmeticError, struct.error) as exc:
            raise CorruptBlockError(
                f"A block of token ids cannot be read: {exc}"
            ) from exc
        return np.concatenate(segments)[start % interval :][: end - start]

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids in reverse, updating ``states`` in place, and return words in decode order."""
        frequencies = self._frequencies[ids]
        starts = self._starts[ids]
        words = []
        for offset in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[offset : offset + len(states)]
            state = states[: len(frequency)]
            overflow = np.flatnonzero(state >> (_STATE_BITS - SCALE_BITS) >= frequency)
            words.append(state[overflow].astype("<u4"))
            state[overflow] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS)
                + remainder
                + starts[offset : offset + len(states)]
            )
        return np.concatenate(words[::-1])

    def _pop(self, n_tokens: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        ids, read_pos = np.empty(n_tokens, ID_TYPE), 0
        for offset in range(0, n_tokens, len(states)):
            state = states[: n_tokens - offset]
            slots = state & (2**SCALE_BITS - 1)
            ids[offset : offset + len(states)] = decoded = self._id_of_slot.take(
                slots.view(np.int64)
            )
            state >>= SCALE_BITS
            state *= self._frequencies.take(decoded)
            state += slots - self._starts.take(decoded)
            underflow = np.flatnonzero(state < _LOWEST_STATE)
            state[underflow] = (
                state[underflow] << 32 | words[read_pos : read_pos + len(underflow)]
            )
            read_pos += len(underflow)
        return ids
