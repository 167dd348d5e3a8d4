"""Tests for benchmark leak detection, checked against unbanded all-pairs alignment."""

import random

import pyarrow as pa
import pytest

from repairlens.llm import decontamination
from repairlens.llm.decontamination import LeakCriteria, find_leaks
from repairlens.llm.qgram_filter import PassageIndex
from repairlens.llm.queries import benchmark_leaks, read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_tuples, values


def min_substring_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        row = [costs[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    costs[i] + (passage_char != text_char), costs[i + 1] + 1, row[i] + 1
                )
            )
        costs = row
    return min(costs)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "d", "d" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, rows):
    return frame(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("seed", range(4))
def test_qgram_filter_and_banded_alignment_match_brute_force(seed):
    rng = random.Random(seed)

    def random_text(size):
        return "".join(rng.choices("abc", k=size))

    passages = [random_text(rng.randint(12, 50)) for _ in range(7)] + ["a" * 30]
    texts = [
        random_text(rng.choice([0, 40]))
        + apply_random_edits(rng, passage, n_edits)
        + random_text(rng.choice([0, 40]))
        for passage in passages
        for n_edits in range(9)
    ]
    index = PassageIndex(passages, q=4, max_edit_percent=15)
    expected = {
        (text_idx, passage_idx, distance)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := min_substring_edit_distance(passage, text))
        <= index.budgets[passage_idx]
    }
    assert 20 < len(expected)
    assert set(zip(*index.matches(pa.array(texts))[:3])) == expected


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 800])
def test_finds_reformatted_edited_and_partial_quotations(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    short = generate_prose("short item", 10)
    long = generate_prose("long item", 150)
    items = [
        (1, short),
        (1, short),
        (None, long),
        (3, None),
        (4, ""),
        (5, "Too short."),
    ]
    quotations = {
        1: short,
        2: "!! ".join(short.upper().split()),
        3: short[:20] + "ZZ" + short[23:],
        4: long[300:460],
        5: long[300:350],
        6: "Too short.",
    }
    rows = [
        (n, f"{generate_prose(n, 30)} {quote} {generate_prose(-n, 30)}")
        for n, quote in quotations.items()
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "leaks", "found"
    )
    result_df = find_leaks(docs_df, benchmark(spark, items))
    leaks_by_doc = dict(
        collect_tuples(result_df.where("contaminated").select("doc_id", "leaks"))
    )
    assert {
        doc_id: {leak["item_id"] for leak in leaks_by_doc[doc_id]}
        for doc_id in leaks_by_doc
    } == {
        1: {1},
        2: {1},
        3: {1},
        4: {None},
    }
    assert [leaks_by_doc[doc_id][0]["edits"] for doc_id in (1, 2, 3)] == [0, 0, 3]
    assert rows[0][1][: leaks_by_doc[1][0]["text_end"]].endswith(short[:-1])
    assert result_df.count() == len(rows + EDGE_CASE_ROWS)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, generate_prose(1, 20))])
    ).isEmpty()
    result_df = find_leaks(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert values(result_df, "contaminated") == [False] * len(EDGE_CASE_ROWS)


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="lower q"):
        LeakCriteria(max_edit_percent=20)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    items = values(read_table(spark, medium_dir, "benchmark"), "text")
    rows = collect_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        doc_id
        for doc_id, text in rows
        if any(item.lower() in text.lower() for item in items)
    ]
    assert expected
    assert (
        values(benchmark_leaks(spark, medium_dir).where("contaminated"), "doc_id")
        == expected
    )
