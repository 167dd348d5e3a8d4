"""Results must not change when every step loses some shuffle output and recomputes it."""

import pytest

from repairlens.llm import queries, rows
from repairlens.settings import overriding
from tests.support import NO_COALESCE_CONFIG, NO_BROADCAST_CONFIG, collect_multiset
from tests.test_lost_work import drop_first_shuffle_map_outputs

SHUFFLING_QUERIES = [
    queries.repeated_passages,
    queries.repeated_strings,
    queries.near_duplicates,
    queries.stored_tokens,
    queries.packed_pieces,
]


def recompute_after_shuffle_loss(df):
    df.toArrow()
    drop_first_shuffle_map_outputs(df.sparkSession)
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema.toNullable())


@pytest.mark.parametrize("query", SHUFFLING_QUERIES, ids=lambda query: query.__name__)
def test_salts_ranks_and_positions_are_deterministic_after_shuffle_loss(
    spark, small_dir, monkeypatch, query
):
    expected = collect_multiset(query(spark, small_dir))
    original_store = rows._store
    monkeypatch.setattr(
        rows,
        "_store",
        lambda df, path: original_store(recompute_after_shuffle_loss(df), path),
    )
    with overriding(
        spark,
        NO_COALESCE_CONFIG
        | NO_BROADCAST_CONFIG
        | {"spark.sql.shuffle.partitions": "3"},
    ):
        assert (
            collect_multiset(recompute_after_shuffle_loss(query(spark, small_dir)))
            == expected
        )
