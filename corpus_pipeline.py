"""Corpus pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <output folder>

Each stage reads the previous stage's full output back from Parquet, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns. See
each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm.decontamination import find_leaks
from repairlens.llm.near_duplicates import drop_near_duplicates
from repairlens.llm.packing import pack_documents
from repairlens.llm.quality import score_quality
from repairlens.llm.queries import read_table
from repairlens.llm.repeated_bytes import remove_repeated_bytes
from repairlens.llm.rows import WORD_PATTERN, short_lived_results, workspace
from repairlens.llm.tokens import Vocabulary
from repairlens.session import build_session

# A repeated substring is removed once it reaches either the byte or the word threshold.
REPEAT_BYTES, REPEAT_WORDS = 400, 51


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` so that operators cannot overwrite them."""
    column_names = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return docs.toDF(*column_names)


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select only the columns that came from ``docs`` and restore their original names."""
    return df.select(_prefix_passthrough_columns(docs).columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return _restore_columns(
        score_quality(_prefix_passthrough_columns(docs)).where("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated substrings and drop documents that lose all their words as a result."""
    deduped_df = remove_repeated_bytes(
        _prefix_passthrough_columns(docs),
        REPEAT_BYTES,
        whole_characters=True,
        words=REPEAT_WORDS,
    )
    is_unchanged = F.col("n_removed") == 0
    new_text = F.col("kept_bytes").cast("string")
    new_values = {"text": new_text, "n_chars": F.length(new_text)}
    updates = {
        column: F.when(is_unchanged, F.col(column)).otherwise(
            new_values[name].cast(data_type)
        )
        for name, (column, data_type) in zip(
            docs.columns, _prefix_passthrough_columns(docs).dtypes
        )
        if name in new_values
    }
    return _restore_columns(
        deduped_df.where(is_unchanged | new_text.rlike(WORD_PATTERN)).withColumns(
            updates
        ),
        docs,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark table in ``sf_dir``."""
    flagged_df = find_leaks(
        _prefix_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.where("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-stages") as checkpoint:
        for _, stage in cleaning_stages:
            with short_lived_results(spark):
                docs = checkpoint(stage(spark, docs, sf_dir))
        # Packing materializes the token ids, so its result stays valid after workspace cleanup.
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    input_dir, output_dir = sys.argv[1:]
    run(build_session("corpus-pipeline"), input_dir).write.parquet(output_dir)
