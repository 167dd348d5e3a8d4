"""Round-trip tests for tokenisation, packing and token files against the reference tokenizer."""

import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from repairlens.llm import cutting_stock, queries
from repairlens.llm.packing import pack_documents, build_padded_sequences
from repairlens.llm.rans import Coder, CorruptBlockError, normalize_frequencies
from repairlens.llm.token_files import read_token_files, write_token_files
from repairlens.llm.tokens import ID_TYPE, Vocabulary
from repairlens.settings import overriding
from tests.llm.brute_force import rank
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_COALESCE_CONFIG, collect_tuples, values

CHUNK_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@cache
def tokenizer_of(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def encode_token_ids(vocabulary, text):
    ids = tokenizer_of(vocabulary).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], ID_TYPE).tobytes()


def check_packing_efficiency(chunks, sequence_length):
    """Assert that chunks are contiguous and fit their sequences, then return the fill ratio."""
    token_counts = defaultdict(int)
    for _, _, size, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += size
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= sequence_length
    )
    return sum(token_counts.values()) / (sequence_length * len(token_counts))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(1)
    vocabulary = Vocabulary.load(name)
    fragments = [*"aZéÉßÿ×÷ÃµİΣς1'.,!#<|> \n\t\x0b\x1c\x85\u00a0\u0301\u2003\0😀漢"]
    fragments += ["'s", "<|endoftext|>"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    ids, offsets = vocabulary.encode(pa.array(texts))
    actual = [
        token_ids.tobytes()
        for token_ids in np.split(ids.astype(ID_TYPE), offsets[1:-1])
    ]
    assert actual == [encode_token_ids(vocabulary, text) for text in texts]


def test_knapsack_finds_highest_value_pattern():
    sizes = np.array([3, 5, 7, 11])
    rng = np.random.default_rng(0)
    patterns = [p for p in itertools.product(range(8), repeat=4) if sizes @ p <= 23]
    for prices in rng.normal(1, 1, (20, 4)) * sizes:
        best = cutting_stock.find_best_pattern(sizes, prices, 23)
        assert sizes @ best <= 23 and prices @ best == pytest.approx(
            max(patterns @ prices)
        )


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    plan = cutting_stock.solve(sizes, demand, 100)
    assert sum(count for _, count in plan) <= 9 * 10**9 + 2
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(sizes @ pattern <= 100 for pattern, _ in plan)


@pytest.mark.parametrize("length", [2_048, 301])
def test_packing_edge_cases_assigns_each_token_to_exactly_one_chunk(
    spark, vocabulary, length
):
    rows = EDGE_CASE_ROWS + [(n, generate_prose(n, 3 * n)) for n in range(150)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, length
    )
    chunks = collect_tuples(packed_df.select(CHUNK_COLUMNS))
    assert check_packing_efficiency(chunks, length) > 0.97
    actual = Counter(
        (doc_id, doc_tokens, position, token)
        for doc_id, start, _, ids, doc_tokens, *_ in chunks
        for position, token in enumerate(np.frombuffer(ids, ID_TYPE).tolist(), start)
    )
    tokenized_docs = [
        (doc_id, np.frombuffer(encode_token_ids(vocabulary, text), ID_TYPE))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids.tolist())
    )

    ids_by_sequence = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk[5:]):
        ids_by_sequence[chunk[5]] += chunk[3]
    sequences = values(build_padded_sequences(packed_df, length), "ids")
    assert sequences == sorted(
        ids.ljust(4 * length, b"\0") for ids in ids_by_sequence.values()
    )


def test_packing_splits_documents_to_avoid_half_empty_sequences(spark, vocabulary):
    docs_df = documents(spark, [(n, "a " * 1_100) for n in range(300)])
    assert (
        check_packing_efficiency(
            collect_tuples(pack_documents(docs_df, vocabulary).select(CHUNK_COLUMNS)),
            2_048,
        )
        > 0.98
    )


def test_packing_query_splits_only_long_documents_with_low_padding(spark, medium_dir):
    chunks = collect_tuples(queries.packed_pieces(spark, medium_dir))
    assert check_packing_efficiency(chunks, 2_048) > 0.99
    assert all(start % 2_048 == 0 for _, start, *_ in chunks)


@pytest.mark.parametrize("count", [1, 513, 5_000, 1_200_001])
def test_frames_round_trip_from_any_checkpoint_and_compress_near_entropy(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.2, count), 70_000).astype(
        ID_TYPE
    )
    counts = np.bincount(ids)
    coder = Coder(normalize_frequencies(counts))
    frame = coder.encode(ids)
    for start, end in (
        (0, count),
        (count // 2, count // 2 + 1),
        (count * 9 // 10, count),
    ):
        assert np.array_equal(coder.decode(frame, start, end), ids[start:end])
    assert len(frame) < 1.08 * -np.log2(counts[ids] / count).sum() / 8 + 64


def test_decode_rejects_corrupt_frame_or_mismatched_frequency_table():
    ids = np.arange(3_000, dtype=ID_TYPE) % 50
    coder = Coder(normalize_frequencies(np.bincount(ids)))
    frame = coder.encode(ids)
    # Simulate corruption with synthetic bit flips and truncation.
    flipped_frames = [
        frame[:i] + bytes([frame[i] ^ 16]) + frame[i + 1 :] for i in range(0, 2_000, 21)
    ]
    for corrupt_frame in (*flipped_frames, frame[:-8], b""):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_frame, 0, len(ids))
    with pytest.raises(CorruptBlockError):
        Coder(normalize_frequencies(np.ones(51))).decode(frame, 0, 1)


def test_token_files_round_trip_edge_cases_in_order_and_support_range_reads(
    spark, vocabulary, tmp_path
):
    rows = EDGE_CASE_ROWS + [(n, generate_prose(n, 200)) for n in range(200)]
    path = str(tmp_path / "ids")
    with overriding(spark, NO_COALESCE_CONFIG):
        write_token_files(
            with_conflicting_columns(documents(spark, rows)), path, vocabulary
        )
    doc_ids, starts, sizes, ids = zip(
        *collect_tuples(read_token_files(spark, path).orderBy("start"))
    )
    assert Counter(zip(doc_ids, ids)) == Counter(
        (doc_id, encode_token_ids(vocabulary, text)) for doc_id, text in rows
    )
    assert list(doc_ids) == sorted(doc_ids, key=rank)
    assert list(starts) == [0, *itertools.accumulate(sizes)][:-1]

    part_files = sorted((tmp_path / "ids" / "blocks").glob("shard=*/*.parquet"))
    stored_doc_ids = [
        pq.read_table(part_file)["doc_ids"].combine_chunks().flatten()
        for part_file in part_files
    ]
    assert (
        len(part_files) > 1
        and tuple(pa.concat_arrays(stored_doc_ids).to_pylist()) == doc_ids
    )
    expected = [
        row for row in zip(doc_ids, starts, sizes, ids) if 60 <= rank(row[0]) <= 99
    ]
    assert sorted(collect_tuples(read_token_files(spark, path, (60, 99)))) == expected


def test_stored_tokens_query_round_trips_every_document(spark, vocabulary, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    actual = collect_tuples(
        queries.stored_tokens(spark, small_dir).select("doc_id", "ids_crc32")
    )
    assert sorted(actual) == [
        (doc_id, zlib.crc32(encode_token_ids(vocabulary, text)))
        for doc_id, text in rows
    ]


def test_empty_input_produces_no_chunks_and_empty_token_files(
    spark, vocabulary, tmp_path
):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
