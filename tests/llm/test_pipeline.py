"""Tests for the corpus pipeline on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from repairlens.storage import files
from repairlens.storage.code import distribute_package
from repairlens.storage.scratch import get_shared_dir, stage
from tests.llm.samples import generate_prose, with_conflicting_columns
from tests.support import frame, collect_tuples, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_prose("item", 30)
PASSAGE = generate_prose("passage", 100)
TEXTS = {
    **{doc_id: generate_prose(doc_id, 300) for doc_id in range(30)},
    30: None,
    31: "### ".join(generate_prose(31, 300).split()),
    32: generate_prose(0, 300),
    33: generate_prose(1, 300) + " One more sentence.",
    34: f"{generate_prose(34, 300)} «{PASSAGE}»",
    35: f"{generate_prose(35, 300)} ë{PASSAGE}°",
    36: f"{generate_prose(36, 300)} {ITEM}",
}


def write_input_dir(spark, input_dir, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows + rows[:1], DOCUMENTS_SCHEMA), "leaks", "n_removed"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = frame(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    input_dir = write_input_dir(spark, tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    dropped_ids = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, input_dir), f"{input_dir}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            set(values(docs_df, "doc_id")) - set(values(output_df, "doc_id"))
        )
        docs_df = output_df
    assert dropped_ids == [{30, 31}, {32, 33}, set(), {36}]
    expected = {n: TEXTS[n] for n in range(30)} | {
        n: generate_prose(n, 300) + " " for n in (34, 35)
    }
    actual = sorted(
        collect_tuples(docs_df.select("doc_id", "text", "n_chars", "KEPT", "leaks"))
    )
    assert actual == [
        (doc_id, text, len(text), "KEPT", "leaks") for doc_id, text in expected.items()
    ]


def test_removes_repeats_over_fifty_words_below_byte_threshold(spark):
    passages = (
        generate_prose("long enough", 51),
        " ".join(generate_prose(1, 20).replace(" ", "")[:51]),
        generate_prose(2, 50),
    )
    assert all(len(passage) < 400 for passage in passages)
    texts = [f"from{n} {passages[n // 2]} {n}to" for n in range(6)]
    docs_df = frame(spark, list(enumerate(texts)), "doc_id bigint, text string")
    expected = [f"from{n}  {n}to" for n in range(4)] + texts[4:]
    result_df = corpus_pipeline.cut_repeated_strings(spark, docs_df, "")
    assert sorted(collect_tuples(result_df)) == list(enumerate(expected))


@pytest.mark.parametrize(("texts", "packed"), [(TEXTS, [*range(30), 34, 35]), ({}, [])])
def test_full_run_packs_remaining_documents_and_leaves_only_token_ids_in_scratch(
    spark, tmp_path, texts, packed
):
    distribute_package(spark)
    scratch_glob = f"{get_shared_dir(spark)}/repairlens/*"
    existing_paths = files.matching(spark, scratch_glob)
    pieces_df = corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, texts))
    assert values(pieces_df.where("start = 0"), "doc_id") == packed
    [new_path] = set(files.matching(spark, scratch_glob)) - set(existing_paths)
    assert "/token-ids-" in new_path
