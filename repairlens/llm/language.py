"""Language identification with a string kernel.

Similarity is the normalized count of character n-grams, of all lengths up to a limit, that two
texts share: the blended-spectrum presence kernel (Ionescu et al., "Can characters reveal your
native language?", 2014). The Nyström method approximates it using a few landmark passages
(Williams and Seeger, 2001), and one ridge regression per language is fitted on the landmark
similarities. Scoring is a matrix product per chunk of documents, with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm import arrays
from repairlens.llm.arrays import NormalizedTexts
from repairlens.llm.rows import pack_columns, unpack_columns, workspace
from repairlens.llm.tasks import CHUNK_ROWS, iter_chunks, compute_in_chunks, map_batches

UNDETERMINED = "und"
# These limits bound the size of the broadcast model regardless of corpus size.
MAX_LANGUAGES = 256
LANDMARK_CHARS = 1_024

_HAS_LETTER = r"\p{L}"
_MIN_LANDMARKS_PER_LANGUAGE = 4
# Resolution of the log2-scale histogram of sampling hashes.
_BINS_PER_DOUBLING = 16
_NGRAM_BATCH_SIZE = 2**13
_ROW_BITS = (CHUNK_ROWS - 1).bit_length()
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index of a chunk, mapping the sorted ``grams`` to the ``rows`` containing them."""

    grams: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, longest: int) -> _NgramIndex:
        normalized = NormalizedTexts.of(texts, keep_digits=False)
        parents = arrays.lengths_to_parent_indices(np.diff(normalized.offsets)).astype(
            np.uint16
        )
        hashes = np.zeros(len(parents), np.uint64)
        entries = []
        for shift in range(longest):
            count = len(parents[shift:])
            hashes = hashes[:count] ^ (hashes[:count] >> 32) ^ normalized.points[shift:]
            hashes *= _HASH_MULTIPLIER
            keys = hashes >> _ROW_BITS << _ROW_BITS | parents[:count]
            entries.append(
                arrays.sorted_distinct(keys[parents[:count] == parents[shift:]])
            )
        entries = np.sort(np.concatenate(entries), kind="stable")
        grams = entries >> _ROW_BITS
        rows = (entries & (2**_ROW_BITS - 1)).view(np.int64)
        starts = arrays.run_starts(grams)
        norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
        return cls(grams[starts], np.append(starts, len(rows)), rows, norms)

    def blocks(self, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``vocabulary`` indices and dense blocks of the n-gram by text presence matrix."""
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, self.grams), len(vocabulary) - 1
        )
        matched = np.flatnonzero(vocabulary[vocab_indices] == self.grams)
        for start in range(0, len(matched), _NGRAM_BATCH_SIZE):
            batch = matched[start : start + _NGRAM_BATCH_SIZE]
            doc_freqs = self.offsets[batch + 1] - self.offsets[batch]
            text_indices = self.rows[
                arrays.concat_ranges(self.offsets[batch], doc_freqs)
            ]
            presence = np.zeros((len(batch), len(self.norms)), np.float32)
            presence[arrays.lengths_to_parent_indices(doc_freqs), text_indices] = 1
            yield vocab_indices[batch], presence


class StringKernel:
    """Normalized presence kernel between input texts and a fixed list of landmarks."""

    def __init__(self, landmarks: pa.Array, longest: int) -> None:
        self.longest, self.size = longest, len(landmarks)
        starts = range(0, self.size, CHUNK_ROWS)
        chunks = [
            _NgramIndex.of(landmarks[start : start + CHUNK_ROWS], longest)
            for start in starts
        ]
        self.grams = arrays.sorted_distinct(
            np.concatenate([chunk.grams for chunk in chunks])
        )
        self._norms = np.concatenate([chunk.norms for chunk in chunks])
        self._bits = np.zeros((len(self.grams), -(-self.size // 8)), np.uint8)
        for start, chunk in zip(starts, chunks):
            for vocab_indices, presence in chunk.blocks(self.grams):
                packed = np.packbits(presence > 0, axis=1)
                self._bits[vocab_indices, start // 8 : start // 8 + packed.shape[1]] = (
                    packed
                )

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        matrices = []
        for (chunk,) in iter_chunks([texts]):
            index = _NgramIndex.of(chunk, self.longest)
            overlaps = np.zeros((len(chunk), self.size))
            for vocab_indices, presence in index.blocks(self.grams):
                overlaps += presence.T @ self._presence(vocab_indices)
            matrices.append(overlaps / np.outer(index.norms, self._norms))
        return np.concatenate(matrices)

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights so scoring can skip the kernel matrix."""
        scaled = coefficients / self._norms[:, None]
        batches = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // _NGRAM_BATCH_SIZE + 1
        )
        return np.concatenate(
            [self._presence(batch) @ scaled for batch in batches]
        ).astype(np.float32)

    def _presence(self, vocab_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[vocab_indices], axis=1, count=self.size).astype(
            np.float32
        )


def _sample_by_language(df: DataFrame, count: int) -> tuple[list[str], DataFrame]:
    """Return the languages and, for each, up to ``count`` distinct texts with the lowest hashes.

    Cutoffs come from a histogram of the hashes, so no task has to sort a language's rows.
    """
    hashed = df.select(
        "text", "lang", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    hash_bin = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("draw") + 1.0))
    bins = hashed.select("lang", "draw").distinct().groupBy("lang", hash_bin)
    histogram = bins.agg(F.count("*"), F.min("draw"), F.max("draw"))
    cutoffs, running_counts = {}, Counter()
    max_bins = 64 * _BINS_PER_DOUBLING * (MAX_LANGUAGES + 1)
    for lang, _, size, min_hash, max_hash in sorted(histogram.take(max_bins)):
        running_counts[lang] += size
        cutoffs[lang] = (
            max_hash if running_counts[lang] <= count else cutoffs.get(lang, min_hash)
        )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not cutoffs:
        return [], df
    cutoff_map = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))
    sampled = hashed.where(F.col("draw") <= cutoff_map[F.col("lang")])
    return list(cutoffs), sampled.dropDuplicates(["lang", "draw"]).select(
        "text", "lang"
    )


def _select_landmarks(examples: DataFrame, per_language: int) -> pa.Array:
    passages = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{LANDMARK_CHARS - 1}}}"), 0
    )
    _, sampled = _sample_by_language(
        examples.withColumn("text", F.explode(passages)), per_language
    )
    return sampled.toArrow()["text"].combine_chunks().sort()


def _compute_normal_equations(
    examples: DataFrame, kernel: StringKernel, languages: Sequence[str]
) -> np.ndarray:
    """Compute ``[K.T @ K, K.T @ Y]`` for the kernel matrix ``K`` and one-hot labels ``Y``."""
    shape = kernel.size, kernel.size + len(languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(shape)
        for batch in batches:
            similarities = kernel.similarities(batch["text"])
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            total += similarities.T @ np.hstack([similarities, targets])
        yield [np.flatnonzero(total), total[total != 0]]

    partial_sums = map_batches(
        examples.select("text", "lang"), accumulate, "cell int, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros(shape)
    moments.flat[flat_indices.to_numpy()] = values.to_numpy()
    return moments


@dataclass(frozen=True)
class LanguageModel:
    """One regression per language, stored as ``weights`` over the landmarks' sorted ``grams``."""

    languages: Sequence[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        examples_per_language: int = 1_000,
        landmarks: int = 256,
        longest: int = 4,
        reg_param: float = 0.1,
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, using n-grams of up to ``longest`` characters.

        Samples at most ``examples_per_language`` full texts per language. Duplicates and rows with
        a null label or no letters are dropped. If no rows remain, the model has no languages and
        predicts ``und`` for every text.
        """
        valid = labelled.where(F.isnotnull("lang") & F.col("text").rlike(_HAS_LETTER))
        languages, examples = _sample_by_language(valid, examples_per_language)
        if not languages:
            return cls(
                [], longest, np.empty(0, np.uint64), np.empty((0, 0), np.float32)
            )
        with workspace(labelled.sparkSession, "language-examples") as materialize:
            examples = materialize(examples)
            per_language = max(landmarks // len(languages), _MIN_LANDMARKS_PER_LANGUAGE)
            passages = _select_landmarks(examples, per_language)
            kernel = StringKernel(passages, longest)
            lhs, rhs = np.hsplit(
                _compute_normal_equations(examples, kernel, languages), [kernel.size]
            )
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.similarities(passages))
        is_significant = eigenvalues > 1e-8 * eigenvalues.max()
        projection = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        system = projection.T @ lhs @ projection + reg_param * np.eye(
            is_significant.sum()
        )
        coefficients = projection @ np.linalg.solve(system, projection.T @ rhs)
        return cls(languages, longest, kernel.grams, kernel.gram_weights(coefficients))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full ``text``.

        Existing columns with the same names are overwritten. Returns one row per input row. A text
        that is null or has no letters gets ``und`` with score 0. Ties are broken alphabetically.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        inputs = ["row.text", F.col("row.text").rlike(_HAS_LETTER)]
        ddl = "lang_pred string, score double"
        prediction = compute_in_chunks(
            lambda *chunk: broadcast_model.value._best(*chunk), inputs, ddl
        )
        return unpack_columns(pack_columns(docs).select("row", prediction))

    def _best(self, texts: pa.Array, has_letter: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        index = _NgramIndex.of(texts, self.longest)
        scores = np.zeros((len(texts), len(self.languages)))
        for vocab_indices, presence in index.blocks(self.grams):
            scores += presence.T @ self.weights[vocab_indices]
        is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        labels = np.where(
            is_valid, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return [labels, is_valid * np.clip(scores.max(axis=1) / index.norms, 0, 1)]
