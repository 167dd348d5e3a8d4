"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import itertools
import math
import re
from collections import Counter, defaultdict


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_sliding_windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def get_covered_positions(starts, length):
    return {start + offset for start in starts for offset in range(length)}


def compute_quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows := get_sliding_windows(words, 5))
    repeated = get_covered_positions(
        [i for i, window in enumerate(windows) if counts[window] > 1], 5
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def without_repeated_words(rows, length):
    """Remove word windows that also occur in a document with a lower doc_id.

    Yields (doc_id, n_words, n_removed, remaining words joined by spaces).
    """
    min_rank = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for window in get_sliding_windows(tuple(split_words(text)), length):
            min_rank[window] = min(min_rank[window], rank(doc_id))
    for doc_id, text in rows:
        words = tuple(split_words(text))
        windows = enumerate(get_sliding_windows(words, length))
        removed = get_covered_positions(
            [i for i, window in windows if min_rank[window] < rank(doc_id)], length
        )
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text


def find_minimal_spans(data, n_bytes, n_words):
    """Yield (start, end) for each minimal span with at least n_bytes bytes or n_words words.

    A span is minimal if trimming either end puts it below both thresholds.
    """

    def meets_threshold(start, end):
        return end - start >= n_bytes or len(data[start:end].split()) >= n_words

    end = 0
    for start in range(len(data)):
        while end < len(data) and not meets_threshold(start, end):
            end += 1
        if meets_threshold(start, end) and not meets_threshold(start + 1, end):
            yield start, end


def remove_long_repeats(rows, n_bytes, n_words):
    """Yield (doc_id, kept_bytes) after removing repeated windows and adjacent word fragments."""
    texts = [(text or "").encode() for _, text in rows]
    spans_by_doc = [list(find_minimal_spans(data, n_bytes, n_words)) for data in texts]
    counts = Counter(
        data[start:end]
        for data, spans in zip(texts, spans_by_doc)
        for start, end in spans
    )
    for (doc_id, _), data, spans in zip(rows, texts, spans_by_doc):
        removed = {
            i
            for start, end in spans
            if counts[data[start:end]] > 1
            for i in range(start, end)
        }
        for word in re.finditer(rb"\S+", data):
            if overlap := sorted(removed.intersection(range(*word.span()))):
                fragments = range(word.start(), overlap[0]), range(
                    overlap[-1] + 1, word.end()
                )
                removed.update(
                    i for fragment in fragments if len(fragment) <= 32 for i in fragment
                )
        yield doc_id, bytes(byte for i, byte in enumerate(data) if i not in removed)


def without_repeated_bytes(rows, length):
    """Remove every occurrence of each repeated byte window.

    Yields (doc_id, n_bytes, n_removed, n_spans, kept_bytes).
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(window)
        for _, data in encoded
        for window in get_sliding_windows(data, length)
    )
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for i, window in enumerate(get_sliding_windows(data, length)):
            if counts[hash(window)] > 1:
                removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), len(
            re.findall(b"\1+", removed_mask)
        ), kept_bytes


def remove_and_flag_repeats(rows, n_bytes, n_words):
    """Yield the rows of without_repeated_bytes with a has_repeat flag appended.

    The flag is true if the text contains a repeat of at least n_bytes bytes or n_words words.
    """
    deduplicated = remove_long_repeats(rows, n_bytes, n_words)
    for (doc_id, size, *fields), (_, kept_bytes) in zip(
        without_repeated_bytes(rows, n_bytes), deduplicated
    ):
        yield doc_id, size, *fields, len(kept_bytes) < size


def get_shingles(text, length):
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(get_sliding_windows(words, length)) or ({words} if words else set())


def find_near_duplicate_groups(rows, length, threshold_percent=80):
    """Yield (doc_id, n_shingles, component_id, kept) using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, length) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min((rows[member][0] for member in group), key=rank)
        yield doc_id, len(shingles), component_id, component_id == doc_id
