"""Tests that the corpus queries expressible in SQL match their DuckDB reference results."""

import duckdb
import pytest

from repairlens.llm import queries, sql
from tests.support import assert_same_rows, collect_tuples

REFERENCE_SQL = {
    queries.repeated_passages: sql.WITHOUT_REPEATED_PASSAGES_SQL,
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.url_verdicts: sql.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query])
        result_df = query(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())
