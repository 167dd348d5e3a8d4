"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm.decontamination import find_leaks
from repairlens.llm.language import LanguageModel
from repairlens.llm.main_text import extract_main_text
from repairlens.llm.near_duplicates import near_duplicate_groups
from repairlens.llm.packing import pack_documents
from repairlens.llm.quality import score_quality
from repairlens.llm.repeated_bytes import remove_repeated_bytes
from repairlens.llm.repeated_words import remove_repeated_words
from repairlens.llm.sketches import SimilarityConfig
from repairlens.llm.token_files import read_token_files, write_token_files
from repairlens.llm.tokens import Vocabulary
from repairlens.llm.url_filters import ALLOW, BLOCK, classify_urls, build_rule_table
from repairlens.operators.frames import estimate_input_bytes
from repairlens.storage.scratch import make_scratch_path

# Allow and block rules for domains and paths. These take precedence over the URL patterns.
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Number of folds; one is held out when training the language classifier.
FOLDS = 5

_REPARTITION_SIZE_RANGE = range(2**21, 2**27)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory.

    A single file too small to have multiple row groups would be read by one task. Text processing
    costs far more than a shuffle, so such a file is first repartitioned across all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if (
        estimate_input_bytes(df) in _REPARTITION_SIZE_RANGE
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality filter."""
    scored = score_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *metrics, "base_failed", "kept", "quality_probability"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and count the matched items and passages."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("leaks.item_id")).alias("n_items"),
        F.size("leaks").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())
    piece_columns = "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")
    return pieces.select(*piece_columns, "doc_tokens", "sequence_id", "offset")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as compressed token ids, read them back and return counts and checksums."""
    path = output_dir or make_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, Vocabulary.load())
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that occur in earlier documents."""
    deduped = remove_repeated_words(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "n_template_lines"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching site rule or pattern."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, build_rule_table(spark, SITE_RULES)).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once.

    Duplicate passages of over 50 words are often shorter than 400 bytes and are then retained.
    ``has_repeat`` flags documents that contained either kind of duplicate.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, flag_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "has_repeat",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the held-out fold and null ids from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")
