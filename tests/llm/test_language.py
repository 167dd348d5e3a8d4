"""Tests for the string kernel (against n-gram sets) and the classifier (on held-out documents)."""

import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repairlens.llm.language import LanguageModel, StringKernel
from repairlens.llm.queries import document_languages, read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns, words
from tests.support import frame, collect_tuples, values

ALPHABETS = {"el": "αβγδεζηθ", "ru": "абвгдежз", "xx": "abcdefgh"}


def generate_sentence(seed, lang):
    """Generate random characters from the alphabet for lang. The text is not real language."""
    return "".join(random.Random(seed).choices(ALPHABETS[lang] + "  ", k=200))


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    def get_ngrams(text):
        return {
            f"{text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 2 - n)
        }

    def similarity(left, right):
        return len(left & right) / math.sqrt(len(left) * len(right))

    landmarks, texts = (
        [" ".join(words(seed + n, 9)) for n in range(300)] for seed in (0, 290)
    )
    kernel = StringKernel(pa.array(landmarks), 3)
    expected = [
        [similarity(get_ngrams(text), get_ngrams(landmark)) for landmark in landmarks]
        for text in texts[:20]
    ]
    unnormalized_texts = pa.array(
        [text.upper().replace(" ", "!! 1 ") for text in texts[:20]]
    )
    assert kernel.similarities(unnormalized_texts) == pytest.approx(np.array(expected))


def test_predict_handles_edge_cases_and_uses_full_text(spark):
    examples = [
        (generate_sentence(n, lang), lang) for n in range(30) for lang in ALPHABETS
    ] * 2
    examples += [(None, "el"), ("123", "none"), (generate_sentence(0, "ru"), None)]
    model = LanguageModel.fit(
        frame(spark, examples, "text string, lang string"), 20, landmarks=24
    )
    assert model.languages == list(ALPHABETS)
    long_prefix_text = generate_sentence(1, "xx")[:20] * 5_000 + " ".join(
        generate_sentence(n, "ru") for n in range(40, 50)
    )
    rows = [
        (1, generate_sentence(99, "el")),
        (2, long_prefix_text),
        (3, "1 + 2 😀"),
        *EDGE_CASE_ROWS,
    ]
    predictions_df = model.predict(
        with_conflicting_columns(documents(spark, rows), "score")
    )
    actual = collect_tuples(
        predictions_df.select("doc_id", "text", "lang_pred", "score")
    )
    assert len(actual) == len(rows)
    assert sorted(
        (doc_id, lang) for doc_id, _, lang, _ in actual if doc_id in (1, 2)
    ) == [(1, "el"), (2, "ru")]
    for _, text, lang, score in actual:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(documents(spark, []).withColumn("lang", F.lit("en")))
    assert values(model.predict(documents(spark, [(1, "Words")])), "lang_pred") == [
        "und"
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    pairs = collect_tuples(held_out_df.select("lang", "lang_pred"))
    assert 150 < len(pairs) < 250
    assert statistics.fmean(lang == predicted for lang, predicted in pairs) > 0.98
