"""Test the generic operators against simple reference implementations."""

from collections import Counter
from itertools import pairwise
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railhouse.errors import SchemaMismatch
from railhouse.operators import quantiles
from railhouse.operators.bloom import build_filter, probe_filter
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.conform import conform, require_exact_columns
from railhouse.operators.latest import latest_per_key
from railhouse.operators.numbering import with_row_number
from railhouse.operators.repeats import find_duplicate_candidates
from railhouse.operators.sequences import running_totals, with_previous_row
from railhouse.schemas import INT, LONG, STRING, struct
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import Scratch
from tests.compare import collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

SERIES_SCHEMA = struct(key=LONG, place=LONG, value=LONG)
series_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-30, 30), st.none() | st.integers(-5, 5)),
    min_size=15,
    unique_by=lambda row: row[:2],
)


@HYPOTHESIS_SETTINGS
@given(rows=series_strategy)
def test_latest_per_key_returns_entire_latest_row(spark, rows):
    latest_by_key = {row[0]: row for row in sorted(rows)}
    actual_df = latest_per_key(
        local_frame(spark, rows, SERIES_SCHEMA), ["key"], "place"
    )
    assert collect_tuples(actual_df) == list(latest_by_key.values())


@HYPOTHESIS_SETTINGS
@given(rows=series_strategy, width=st.sampled_from([1, 4, 100]))
def test_with_previous_row_crosses_bucket_boundaries(spark, rows, width):
    expected = [
        (curr[0], curr[1], prev[1], prev[2])
        for prev, curr in pairwise(sorted(rows))
        if prev[0] == curr[0]
    ]
    bucket_expr = F.floor(F.col("place") / width)
    pairs_df = with_previous_row(
        local_frame(spark, rows, SERIES_SCHEMA), ["key"], ["place"], bucket_expr
    )
    assert (
        collect_tuples(
            pairs_df.select("key", F.col("place").alias("own"), "previous.*")
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(rows=series_strategy, width=st.sampled_from([1, 4, 100]))
def test_running_totals_accumulate_across_buckets(spark, rows, width):
    expected = []
    for key, position, _ in sorted(rows):
        window_values = [
            v for k, p, v in rows if k == key and p <= position and v is not None
        ]
        expected.append(
            (key, position, sum(window_values), max(window_values, default=None))
        )
    df = local_frame(spark, rows, SERIES_SCHEMA).withColumn("peak", F.col("value"))
    bucket_expr = F.floor(F.col("place") / width)
    totals_df = running_totals(
        df, ["key"], ["place"], bucket_expr, sums=["value"], maxima=["peak"]
    )
    assert collect_tuples(totals_df) == expected


@HYPOTHESIS_SETTINGS
@given(values=st.lists(st.integers(-4, 4), min_size=1, max_size=30))
def test_quantiles_match_sorted_values(spark, values):
    df = local_frame(spark, [(0, 0, value) for value in values], SERIES_SCHEMA)
    actual_df = quantiles.histogram(df, ["key"], "value").agg(
        quantiles.median("value").alias("median"),
        quantiles.percentile("value", 90).alias("p90"),
    )
    assert collect_tuples(actual_df) == [
        (median(values), sorted(values)[-(-len(values) * 90 // 100) - 1])
    ]


@pytest.mark.parametrize("at_most", [None, 2000])
def test_row_numbers_are_consecutive_and_ordered_in_one_or_many_partitions(
    spark, with_settings, at_most
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    codes = [
        None,
        "",
        *(f"{n * 7919 % 1000:03}" for n in range(1000)),
        "Ａ",
        "\U0001f682",
    ]
    df = local_frame(spark, [(code,) for code in codes], struct(code=STRING))
    with Scratch(spark, "test") as scratch:
        numbered_rows = collect_tuples(
            with_row_number(df, ["code"], "id", scratch, first=11, at_most=at_most)
        )
    assert numbered_rows == list(
        zip([None, *sorted(codes[1:])], range(11, 11 + len(codes)))
    )


def test_duplicate_candidates_include_all_rows_with_duplicate_keys(spark):
    rows = [(None, 1, 1), (None, 2, 1), (1, 3, 1), (2, 4, 1), (2, 4, 1)]
    candidates_df = find_duplicate_candidates(
        local_frame(spark, rows, SERIES_SCHEMA), "key"
    )
    assert collect_tuples(candidates_df) == rows[:2] + rows[3:]


@pytest.mark.parametrize("size", [10, 200_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    bloom_df = build_filter(spark.range(size), ["id"], size)
    probed_df = probe_filter(spark.range(size + 50_000), ["id"], bloom_df, "maybe")
    hits_by_membership = Counter(
        dict(probed_df.filter("maybe").groupBy(F.col("id") < size).count().collect())
    )
    assert hits_by_membership[True] == size
    assert hits_by_membership[False] < 0.01 * 50_000
    assert bloom_df.count() * 64 <= 1.5 * size + 64


def test_conform_matches_exact_names_and_nulls_invalid_values(spark):
    df = spark.sql("SELECT 'x' AS extra, 2.0D AS b, 'y' AS A, double('NaN') AS c")
    schema = struct(a=STRING, b=LONG, c=INT)
    assert collect_tuples(conform(df, schema)) == [(None, 2, None)]
    with pytest.raises(SchemaMismatch) as exc_info:
        conform(df, schema, strict=True)
    assert exc_info.value.missing == ["a"]


def test_require_exact_columns_ignores_only_order():
    require_exact_columns(["b", "a"], ["a", "b"])
    with pytest.raises(SchemaMismatch) as exc_info:
        require_exact_columns(["a", "B"], ["a", "b"])
    assert (exc_info.value.missing, exc_info.value.extra) == (["b"], ["B"])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark.range(3).count, lambda: 1 / 0)
