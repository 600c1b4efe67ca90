from __future__ import annotations

import duckdb
import pytest

from showledger.llm import queries
from showledger.llm.expected import read_expected_sql
from tests.support import assert_same_table

EXACT_QUERIES = (
    queries.repeated_span_removal,
    queries.benchmark_hits,
    queries.repeated_line_removal,
    queries.near_duplicate_components,
)


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dataset, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dataset}/{table}.parquet'"
            )
        expected = conn.sql(read_expected_sql(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, medium_dataset), expected)
