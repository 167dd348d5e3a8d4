"""Tests for near-duplicate grouping (against all-pairs comparison) and sketch properties."""

import random
from collections import Counter

import numpy as np
import pytest

from repairlens.llm import near_duplicates, queries
from repairlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from repairlens.llm.sketches import SimilarityConfig, fast_sketches
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, collect_tuples


def generate_variants(seed, count, max_edits):
    """Yield copies of one text with random words replaced, many near the similarity threshold."""
    rng = random.Random(seed)
    for _ in range(count):
        tokens = words(seed, 80)
        for i in rng.sample(range(80), rng.randint(0, max_edits)):
            tokens[i] = rng.choice("xy")
        yield " ".join(tokens)


def test_transitive_groups_thresholds_and_edge_cases_match_brute_force(spark):
    base = words("chain", 400)
    rows = [(100 - step, " ".join(base[5 * step :][:60])) for step in range(40)]
    at_threshold = words("enough", 6)
    below_threshold = words("few", 5)
    texts = [at_threshold, at_threshold[:-1], below_threshold, below_threshold[:-1]]
    rows += [
        *enumerate([*map(" ".join, texts), "One", "oNE", "É", "é"]),
        *EDGE_CASE_ROWS,
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(2)
    )
    assert collect_multiset(groups_df) == Counter(
        brute_force.find_near_duplicate_groups(rows, 2)
    )


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 12)
    monkeypatch.setattr(near_duplicates, "_MIN_BLOCKS_LEFT", 1)
    texts = [
        *generate_variants(1, 150, 9),
        *generate_variants(2, 60, 2),
        *generate_variants(3, 9, 6),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = Counter(brute_force.find_near_duplicate_groups(rows, 2))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        collect_multiset(
            near_duplicate_groups(documents(spark, rows), SimilarityConfig(2))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [*EDGE_CASE_ROWS[:6], EDGE_CASE_ROWS[7], *EDGE_CASE_ROWS[10:]]
    assert collect_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [3, 3_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(0).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    set_indices = np.repeat(np.arange(200), size * 2 // 3)
    left, right = (
        fast_sketches(subset.ravel(), set_indices, 200, 256)
        for subset in (elements[:, : size * 2 // 3], elements[:, size // 3 :])
    )
    assert left.max() < np.iinfo(np.uint64).max
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(2 / 9 / 256)


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = Counter(brute_force.find_near_duplicate_groups(rows, 2))
    assert collect_multiset(queries.near_duplicates(spark, small_dir)) == expected
