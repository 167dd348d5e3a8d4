"""Encode texts as token ids with a pretrained vocabulary.

A few frequent words make up most of a corpus. If a probe text shows that the tokenizer encodes
each word independently, every worker caches the token ids of the words it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from repairlens.llm import arrays
from repairlens.llm.arrays import Words

# Output format for token ids: little-endian unsigned 32-bit integers packed into binary values.
ID_TYPE = np.dtype("<u4")
# Each distinct word is looked up once per chunk, so large chunks amortize the lookups.
CHUNK_LIMITS = {"max_bytes": 2**22, "max_rows": 2**16}

_CACHE_BYTES = 192 * 2**20
_CACHE_ENTRY_BYTES = 128
_WORDS_PER_CALL = 1_024

# Latin-1 letters, and punctuation that never merges with a preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PROBE_TEXT = " ".join(
    [
        f" Two  words,\nthen\tit's {_LETTERS} Éé. \r\n12",
        *(f"é{mark}a{mark * 2}" for mark in _PUNCTUATION),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` JSON format, plus the end-of-document id.

    It is serialized with the job, so executors do not need a copy of the file.
    """

    definition: str = field(repr=False)
    size: int
    end_id: int

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 1
    ) -> Vocabulary:
        """Load a tokenizer from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, end_id)

    @property
    def compact_type(self) -> np.dtype:
        """The smallest dtype that fits every token id, used for storage between stages."""
        return np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending the end id to each text. Nulls count as empty."""
        ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    positions = (
        np.flatnonzero(
            np.isin(np.arange(256), list(_PUNCTUATION.encode())).take(data[2:])
        )
        + 2
    )
    prev_bytes = data[positions - 1]
    lead_bytes = data[positions - 2]
    prev_chars = np.where(
        lead_bytes == 0xC3,
        prev_bytes | 0xC0,
        np.where(prev_bytes < 0x80, prev_bytes, 0),
    )
    return positions[np.isin(prev_chars, list(_LETTERS.encode("latin-1")))]


class _Encoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type = vocabulary.compact_type
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        can_encode_by_word = np.array_equal(
            self._by_words(probe)[0], self._by_texts(probe)[0]
        )
        self.encode = self._by_words if can_encode_by_word else self._by_texts

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        packed_ids = self._tokenize(
            [text.decode(errors="replace") for text in raw_texts]
        )
        return self._flat_ids(pa.array(packed_ids, pa.large_binary()))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(
            texts, _find_punctuation_after_letters(arrays.flatten_bytes(texts)[0])
        )
        dict_encoded = words.encoded()
        ids, offsets = self._flat_ids(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, offsets[words.offsets]

    def _flat_ids(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(packed_ids)
        return data.view(self._type), offsets // self._type.itemsize

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        is_cache_miss = cached_ids.is_null()
        new_words = words[is_cache_miss.to_numpy(zero_copy_only=False)]
        new_ids = []
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            new_ids += self._tokenize_words(new_words[start : start + _WORDS_PER_CALL])
        self._known.update(zip(new_words, new_ids))
        self._known_bytes += _CACHE_ENTRY_BYTES * len(new_words) + sum(
            map(len, [*new_words, *new_ids])
        )
        return pc.replace_with_mask(
            cached_ids, is_cache_miss, pa.array(new_ids, pa.large_binary())
        )

    def _tokenize_words(self, words: np.ndarray) -> list[bytes]:
        """Tokenize words, passing letter-only ones directly to the model at a quarter of the cost."""
        strings = [word.decode(errors="replace") for word in words]
        plain_matches = list(map(_PLAIN_WORD.fullmatch, strings))
        fallback_ids = iter(
            self._tokenize(
                [word for word, match in zip(strings, plain_matches) if not match]
            )
        )
        model = self._tokenizer.model
        char_map = self._spelling
        typecode = self._type.char
        return [
            (
                array(
                    typecode,
                    [token.id for token in model.tokenize(word.translate(char_map))],
                ).tobytes()
                if match
                else next(fallback_ids)
            )
            for word, match in zip(strings, plain_matches)
        ]

    def _tokenize(self, strings: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [
            array(self._type.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _spelled(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        if pre_tokenizer is None:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
