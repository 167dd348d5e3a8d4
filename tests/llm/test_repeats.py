"""Tests for word-level and byte-level substring deduplication, checked against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repairlens.llm import queries, repeated_bytes
from repairlens.llm.anchors import stretches
from repairlens.llm.arrays import flatten_bytes
from repairlens.llm.repeated_bytes import remove_repeated_bytes
from repairlens.llm.repeated_words import remove_repeated_words
from repairlens.llm.run_index import RunIndex
from repairlens.llm.windows import Window
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples


def generate_overlapping_texts(seed, alphabet, count, max_length):
    """Generate (doc_id, text) rows from a small alphabet to force overlaps, branches and cycles."""
    rng = random.Random(seed)
    return [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(max_length))))
        for doc_id in range(count)
    ]


def assert_words_match(spark, rows, window):
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words")
    result_df = remove_repeated_words(docs_df, window).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    actual = Counter(
        (*row[:3], " ".join(brute_force.split_words(row[3])))
        for row in collect_tuples(result_df)
    )
    assert actual == Counter(brute_force.without_repeated_words(rows, window))


def assert_bytes_match(spark, rows, window):
    result_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows), "removed"), window
    )
    actual_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
    )
    assert collect_multiset(actual_df) == Counter(
        brute_force.without_repeated_bytes(rows, window)
    )


@pytest.mark.parametrize("window", [2, 9])
def test_branching_word_graph_compaction_matches_brute_force(spark, window):
    periodic_rows = [
        (70, "a " * 40),
        (71, "a " * 9),
        (72, "a b " * 30),
        (73, "b a\n" * 5),
    ]
    assert_words_match(
        spark,
        generate_overlapping_texts(1, ["a ", "b\t", "A  "], 70, 90)
        + periodic_rows
        + EDGE_CASE_ROWS,
        window,
    )


def test_removes_only_repeated_passage_and_preserves_other_whitespace(spark):
    passage = generate_prose("shared", 50)
    short = generate_prose("short", 49)
    rows = [
        (1, f"{passage} then {short}"),
        (2, f"My\n\nown\t{passage}  end {short} \n"),
    ]
    result_df = remove_repeated_words(documents(spark, rows)).select(
        "doc_id", "removed", "kept_text"
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, [], rows[0][1]),
        (2, [{"start": 2, "end": 52}], f"My\n\nown\tend {short} \n"),
    ]


def test_finds_overlapping_byte_repeats_within_and_across_documents(spark):
    periodic_rows = [(70, "z" * 14), (71, "y" * 15), (72, "xw" * 40)]
    assert_bytes_match(
        spark,
        generate_overlapping_texts(2, "abé", 70, 120) + periodic_rows + EDGE_CASE_ROWS,
        14,
    )


def test_splitting_skewed_groups_preserves_byte_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", 1_500)
    contexts = [text for _, text in generate_overlapping_texts(3, "ab", 121, 60)]
    rows = [
        (n, contexts[n] + generate_prose("stock", 61)[:385] + contexts[n + 1])
        for n in range(120)
    ]
    assert_bytes_match(spark, rows, 400)


def test_long_periodic_text_is_split_into_few_segments(spark):
    text = "a" * 3_000_000
    text_indices, *_ = stretches(*flatten_bytes(pa.array([text])), 400, 100)
    assert len(text_indices) < len(text) / 200
    result_df = remove_repeated_bytes(documents(spark, [(1, f"<{text}>")]))
    assert collect_tuples(result_df.select("n_removed", "kept_bytes")) == [
        (len(text), b"<>")
    ]


def test_removing_whole_characters_preserves_valid_utf8(spark):
    rows = [(1, "é shared words é"), (2, "© shared words è")]
    result_df = remove_repeated_bytes(
        documents(spark, [(n, f"{n}{text}{n}") for n, text in rows]), 8, True
    )
    assert sorted(collect_tuples(result_df.select("kept_bytes"))) == [
        (b"11",),
        (b"22",),
    ]


def assert_either_limit_matches(spark, rows, n_bytes, n_words):
    result_df = remove_repeated_bytes(documents(spark, rows), n_bytes, words=n_words)
    expected = brute_force.remove_long_repeats(rows, n_bytes, n_words)
    assert collect_multiset(result_df.select("doc_id", "kept_bytes")) == Counter(
        expected
    )


def test_removes_repeats_meeting_byte_or_word_threshold(spark):
    periodic_rows = [
        (70, "q " * 8),
        (71, "r " * 9),
        (72, "s t\n" * 400),
        (73, " " * 50),
    ]
    unspaced_rows = [
        (74, "漢" * 3 + "0123456789" * 4 + generate_prose(74, 12).replace(" ", ""))
    ]
    rows = (
        generate_overlapping_texts(4, ["a ", "b\n", "é", "ab"], 70, 90)
        + periodic_rows
        + unspaced_rows
    )
    assert_either_limit_matches(spark, rows + EDGE_CASE_ROWS, 24, 8)


def test_splitting_skewed_groups_preserves_word_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", 1_500)
    contexts = [text for _, text in generate_overlapping_texts(5, "ab ", 121, 40)]
    rows = [
        (n, f"{contexts[n]} {generate_prose('stock', 48)} {contexts[n + 1]}")
        for n in range(120)
    ]
    assert_either_limit_matches(spark, rows, 400, 51)


@pytest.mark.parametrize("is_empty", [False, True])
def test_flagging_repeated_words_does_not_change_removed_bytes(spark, is_empty):
    periodic_rows = [
        (70, "q " * 8),
        (71, "r " * 9),
        (72, "s t\n" * 400),
        (73, " " * 50),
        (74, "z" * 25),
    ]
    duplicate_rows = [(75, "c d e f g h i j"), (None, "k l m n o p u v")] * 2
    rows = (
        generate_overlapping_texts(6, ["a ", "b\n", "é "], 70, 30)
        + periodic_rows
        + duplicate_rows
        + EDGE_CASE_ROWS
    )
    rows = [] if is_empty else rows
    docs_df = with_conflicting_columns(
        documents(spark, rows), "found", "settled", "has_repeat"
    )
    result_df = remove_repeated_bytes(docs_df, 24, flag_words=8)
    columns = (
        "doc_id",
        "n_bytes",
        "n_removed",
        "size(removed)",
        "kept_bytes",
        "has_repeat",
    )
    assert collect_multiset(result_df.selectExpr(*columns)) == Counter(
        brute_force.remove_and_flag_repeats(rows, 24, 8)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("ab \né", max_size=60), min_size=1),
    st.integers(1, 20),
    st.integers(3, 9),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, n_bytes, n_words
):
    window = Window(n_bytes, n_words)
    encoded = [text.encode() for text in texts]
    expected = [
        (text_idx, start, end)
        for text_idx, data in enumerate(encoded)
        for start, end in brute_force.find_minimal_spans(data, n_bytes, n_words)
    ]
    for gram in (window.first_gram(), window):
        segments, actual, anchors_by_window = (
            list(zip(*window.pieces(gram, pa.array(texts)))),
            [],
            {},
        )
        for text_idx, offset, length, anchor in segments:
            segment = encoded[text_idx][offset : offset + length]
            for start, end in brute_force.find_minimal_spans(segment, n_bytes, n_words):
                actual.append((text_idx, offset + start, offset + end))
                anchors_by_window.setdefault(segment[start:end], []).append(anchor)
        assert actual == expected
        segment_counts = Counter(anchor for *_, anchor in segments)
        for anchor, *others in anchors_by_window.values():
            assert not others or (
                set(others) == {anchor} and segment_counts[anchor] > 1
            )


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("ab\0é", max_size=14), st.integers(1, 3)), min_size=1)
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(entries):
    texts, counts = zip(*entries)
    index = RunIndex.of(*flatten_bytes(pa.array(texts)), np.array(counts))
    suffixes = [
        (text.encode()[i:], count)
        for text, count in entries
        for i in range(len(text.encode()))
    ]

    def get_max_lcp(suffix_idx):
        others = [
            other
            for i, (other, count) in enumerate(suffixes)
            if i != suffix_idx or count > 1
        ]
        return max(
            (
                len(os.path.commonprefix([suffixes[suffix_idx][0], other]))
                for other in others
            ),
            default=0,
        )

    assert index.matching_statistics().tolist() == list(
        map(get_max_lcp, range(len(suffixes)))
    )


def test_query_flags_repeats_over_fifty_words_below_byte_threshold(spark, tmp_path):
    below_threshold, short, quoted, long = (
        generate_prose(n, count) for n, count in enumerate((50, 51, 51, 100))
    )
    assert max(len(short), len(quoted)) + 2 < 400 < len(long)
    passages = [below_threshold, below_threshold, short, short, long, long, quoted]
    rows = [(n, f"from{n} {passage} {n}to") for n, passage in enumerate(passages)]
    source = f"{generate_prose('before', 40)} {quoted} {generate_prose('after', 40)}"
    docs_df = documents(spark, [*rows, (7, source), (8, source), (9, None)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_strings(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "has_repeat"
    )
    removed_counts = {
        4: len(long) + 2,
        5: len(long) + 2,
        7: len(source),
        8: len(source),
    }
    assert sorted(collect_tuples(result_df)) == [
        (n, removed_counts.get(n, 0), n not in (0, 1, 9)) for n in range(10)
    ]


def test_queries_match_brute_force_on_sample_data(spark, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert collect_multiset(queries.repeated_passages(spark, small_dir)) == Counter(
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in brute_force.without_repeated_words(rows, 50)
    )
    assert collect_multiset(queries.repeated_strings(spark, small_dir)) == Counter(
        (*counts, hashlib.sha256(kept_bytes).hexdigest(), has_repeat)
        for *counts, kept_bytes, has_repeat in brute_force.remove_and_flag_repeats(
            rows, 400, 51
        )
    )
