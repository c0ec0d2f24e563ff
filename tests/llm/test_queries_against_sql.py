"""Test the corpus queries against their reference SQL and on empty input tables."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railhouse.llm import queries
from railhouse.plans.specs import get_spec_path, load_spec_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if get_spec_path(query).exists()]
)
def test_query_matches_reference_sql(spark, recorded_feed, query):
    assert_same_rows(
        query(spark, recorded_feed), run_sql(recorded_feed, load_spec_sql(query))
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, recorded_feed, tmp_path, query):
    for table_name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(Path(recorded_feed, f"{table_name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
