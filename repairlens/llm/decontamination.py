"""Detect benchmark contamination in documents, including fuzzy and partial matches.

Benchmark items are normalized to lowercase words and split into overlapping passages. The passages
are broadcast in fixed-size blocks, and each block is matched in one pass over the corpus (see
``qgram_filter``). The corpus is never shuffled.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from repairlens.llm.arrays import NormalizedTexts, build_struct_lists
from repairlens.llm.qgram_filter import PassageIndex
from repairlens.llm.rows import pack_columns, unpack_columns
from repairlens.llm.tasks import compute_in_chunks, map_chunks
from repairlens.storage.scratch import materialize

# Maximum passage characters per broadcast block, which keeps its index within 50 MB.
BLOCK_CHARS = 500_000

_LEAK_TYPE = "struct<item_id: bigint, item_start: int, length: int, edits: int, text_end: bigint>"
_LEAK_ARRAY_TYPE = f"array<{_LEAK_TYPE}>"


@dataclass(frozen=True)
class LeakCriteria:
    """Match thresholds. A leak is a benchmark passage matched within ``max_edit_percent`` edits.

    Passages have ``passage_chars`` characters and overlap by half, so any quotation 1.5 times that
    length contains one. A shorter item is a single passage; items under ``min_chars`` are skipped
    because they would match by chance. Case, punctuation and spacing do not count as edits.
    """

    passage_chars: int = 96
    min_chars: int = 24
    max_edit_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars <= 2**14:
            raise ValueError("Expected 1 <= q <= min_chars <= passage_chars <= 16384")
        if not 0 <= self.q * self.max_edit_percent < 100:
            raise ValueError("With that many edits no q-gram need survive; lower q")

    def passages(self, texts: pa.Array, item_ids: pa.Array) -> list:
        """Normalize and split benchmark items into passage, item id and start offset columns."""
        normalized = NormalizedTexts.of(texts, keep_digits=True)
        columns = ([], [], [])
        for item_id, bounds in zip(
            item_ids.to_pylist(), itertools.pairwise(normalized.offsets)
        ):
            text = (
                normalized.points[slice(*bounds)]
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
                .strip()
            )
            if len(text) < self.min_chars:
                continue
            last_start = max(len(text) - self.passage_chars, 0)
            for start in [
                *range(0, last_start, -(-self.passage_chars // 2)),
                last_start,
            ]:
                row = text[start : start + self.passage_chars], item_id, start
                for column, value in zip(columns, row):
                    column.append(value)
        return list(columns)


def _iter_passage_blocks(
    benchmark: DataFrame, criteria: LeakCriteria
) -> Iterator[list[Row]]:
    """Yield blocks of deduplicated passages, keeping the smallest item id for each passage."""
    ddl = "passage string, item_id bigint, item_start int"
    passages = map_chunks(benchmark.select("text", "item_id"), criteria.passages, ddl)
    first_occurrence = F.min(
        F.struct(F.isnull("item_id"), "item_id", "item_start")
    ).alias("first")
    deduplicated = passages.groupBy("passage").agg(first_occurrence)
    rows = deduplicated.select(
        "passage", "first.item_id", "first.item_start"
    ).toLocalIterator()
    while block := list(
        itertools.islice(rows, max(BLOCK_CHARS // criteria.passage_chars, 1))
    ):
        yield block


def _search_passages(df: DataFrame, block: list[Row], criteria: LeakCriteria) -> Column:
    passages, item_ids, item_starts = zip(*block)
    index = PassageIndex(list(passages), criteria.q, criteria.max_edit_percent)
    metadata = {
        "item_id": pa.array(item_ids, pa.int64()),
        "item_start": pa.array(item_starts),
    }
    broadcast_index = df.sparkSession.sparkContext.broadcast((index, metadata))

    def find_matches(texts: pa.Array) -> list:
        index, metadata = broadcast_index.value
        text_indices, passage_indices, edits, ends = index.matches(texts)
        fields = {
            name: column.take(passage_indices) for name, column in metadata.items()
        }
        fields |= {
            "length": index.lengths[passage_indices],
            "edits": edits,
            "text_end": ends,
        }
        return [build_struct_lists(text_indices, len(texts), **fields)]

    return compute_in_chunks(find_matches, ["row.text"], f"found {_LEAK_ARRAY_TYPE}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add ``leaks``, the benchmark passages found in each ``text``, and a ``contaminated`` flag.

    Each leak holds its ``item_id``, its ``item_start`` and ``length`` in the normalized item, the
    minimum edit distance (``edits``), and the character position where that match ends in the text.
    A passage shared by several items is attributed to the smallest id. Existing columns with the
    same names are overwritten.

    Returns one row per input row. Ids are not used for matching, so they may be null or duplicated.
    A null or empty text, on either side, matches nothing. An empty benchmark flags no documents.
    """
    df = pack_columns(docs, leaks=F.array().cast(_LEAK_ARRAY_TYPE))
    for block_index, block in enumerate(_iter_passage_blocks(benchmark, criteria)):
        # Materialize between passes so that a task holds only one block at a time.
        df = materialize(df) if block_index else df
        with_matches = df.select("*", _search_passages(df, block, criteria))
        df = with_matches.select(
            "row", F.sort_array(F.concat("leaks", "found")).alias("leaks")
        )
    return unpack_columns(df.withColumn("contaminated", F.size("leaks") > 0))
