"""Tests for quality metrics, the label model, and its predictions against unseen labels."""

import random
from collections import Counter

import pytest

from repairlens.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, score_quality
from repairlens.llm.queries import document_quality, read_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, frame, get_physical_plan, collect_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    parts = ["a", "b", "a b", "#", "<é>", " ", " ", "\n", "\r\n", "\x0b", "\u00a0"]
    rows = EDGE_CASE_ROWS + [(n, "".join(rng.choices(parts, k=n))) for n in range(150)]
    rows += [(n, "x " * n) for n in range(4, 12)]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows), "n_words", "votes")
    )
    expected = Counter(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    )
    assert collect_multiset(scored_df.select("doc_id", *METRIC_COLUMNS)) == expected
    assert set(collect_tuples(scored_df.select("row", "doc"))) == {("row", "doc")}
    results = collect_tuples(
        scored_df.select("n_words", "n_repeat_words", "base_failed", "kept")
    )
    for n_words, n_repeats, base_failed, is_kept in results:
        assert base_failed == (n_words < 10 or 100 * n_repeats > 20 * n_words)
        assert not (base_failed and is_kept)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = random.Random(2)
    true_accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]

    def sample_votes():
        label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            label if rng.random() < accuracy else -label for accuracy in true_accuracies
        ]
        return [ABSTAIN if rng.random() < 0.3 else vote for vote in votes]

    model = LabelModel.fit(
        frame(spark, [(sample_votes(),) for _ in range(30_000)], "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimate, accuracy in zip(model.accuracies, true_accuracies):
        assert (estimate.on_good, estimate.on_bad) == pytest.approx(
            (accuracy, accuracy), abs=0.03
        )


def test_keeps_all_clean_documents_despite_single_negative_vote(spark):
    rows = [(n, generate_prose(n, 100 + n)) for n in range(50)] + [
        (50, generate_prose(50, 200).replace(".", ""))
    ]
    scored_df = score_quality(documents(spark, rows))
    assert collect_tuples(
        scored_df.where("array_contains(votes, -1)").select("doc_id")
    ) == [(50,)]
    assert scored_df.where("NOT kept").isEmpty()


def test_predictions_match_unseen_labels_without_python_udfs(spark, medium_dir):
    predictions_df = document_quality(spark, medium_dir)
    labelled_df = predictions_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    confusion_matrix = collect_multiset(
        labelled_df.where("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert "Python" not in get_physical_plan(predictions_df)
