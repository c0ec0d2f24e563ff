"""Compare each query that has a SQL spec with the result of running that spec in DuckDB."""

import pyarrow as pa
import pytest

from railhouse.plans.specs import get_spec_path, load_spec_sql
from railhouse.queries import find_queries
from tests.compare import assert_same_rows, run_sql
from tests.together import start_cases

QUERIES_WITH_SPECS = {
    name: query
    for name, query in find_queries().items()
    if get_spec_path(query).exists()
}

# Prefixes of queries whose tables are partitioned or logged by day.
WRITING_QUERY_PREFIXES = ("silver_", "fact_", "gold_", "stream_", "file_arrival")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def prepare_comparison(name, feed):
        query = QUERIES_WITH_SPECS[name]
        feed_dir = request.getfixturevalue(feed)
        return lambda: assert_same_rows(
            query(spark, feed_dir), run_sql(feed_dir, load_spec_sql(query))
        )

    yield from start_cases(request, prepare_comparison)


@pytest.mark.parametrize("feed", ["recorded_feed", "odd_feed", "empty_feed"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(request, comparisons, name, feed):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("feed", ["extreme_feed"])
@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_SPECS if name.startswith(WRITING_QUERY_PREFIXES)],
)
def test_stored_tables_handle_extreme_dates(request, comparisons, name, feed):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_sql_spec_returns_rows_for_edge_case_feed(odd_feed, name):
    assert run_sql(odd_feed, load_spec_sql(QUERIES_WITH_SPECS[name])).num_rows > 0


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1, 3], "b": [0.5, None]},
        {"a": [1, 2], "b": [0.5001, None]},
        {"a": [1, 2], "b": [0.5, 0.0]},
        {"a": [1, None], "b": [0.5, None]},
        {"a": [1, 2, 2], "b": [0.5, None, None]},
        {"a": [1.0, 2.0], "b": [0.5, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(spark, other):
    table = pa.table({"a": [2, 1], "b": [None, 0.5]})
    assert_same_rows(spark.createDataFrame(table), table)
    with pytest.raises(AssertionError):
        assert_same_rows(spark.createDataFrame(table), pa.table(other))
