"""Compare sketch estimates with exact results to verify their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from railhouse.operators.conform import conform
from railhouse.plans.sketches.delays import (
    QUANTILES,
    approx_delay_hotspots,
    approx_delay_quantiles,
)
from railhouse.plans.sketches.known_events import approx_new_key_filter
from railhouse.plans.sketches.traffic import (
    approx_distinct_runs,
    build_daily_train_sketches,
)
from railhouse.schemas import BRONZE
from railhouse.sources.feed import Feed
from tests.compare import expected_rows, collect_tuples
from tests.feeds import write_feed


@pytest.fixture(scope="module")
def crowded_feed(spark, tmp_path_factory):
    """Build a feed with more trains, stations and delays than any sketch can represent exactly."""
    events_df = spark.range(120_000).selectExpr(
        "id AS row_id",
        "'a' AS file_path",
        "concat('2025-02-0', 1 + id % 2) AS departureDate",
        "id % 90001 AS trainNumber",
        "IF(id % 3 = 0, 'HUB', concat('S', 120000 DIV (id + 1), '/', id % 30011))"
        " AS stationShortCode",
        "format_string('2025-02-01T%02d:00:00.000Z', int(sqrt(id % 577)) % 24) AS scheduledTime",
        "id * 7919 % 10007 AS differenceInMinutes",
    )
    events = conform(events_df, BRONZE).toArrow().to_pylist()
    return write_feed(tmp_path_factory.mktemp("crowded"), train_events=events)


@pytest.fixture(params=["recorded", "odd", "empty", "crowded"])
def feed(request):
    return request.getfixturevalue(f"{request.param}_feed")


def get_exact_results_by_key(
    feed, num_key_columns: int, query: str
) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in expected_rows(feed, query)]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_distinct_run_and_train_counts_are_within_tolerance(spark, feed):
    expected = get_exact_results_by_key(
        feed,
        2,
        """SELECT station_short_code, date_trunc('month', departure_date)::DATE AS month,
            count(DISTINCT (train_number, departure_date)), count(DISTINCT train_number)
        FROM typed_rows WHERE station_short_code IS NOT NULL AND departure_date IS NOT NULL
        GROUP BY station_short_code, ROLLUP (month)""",
    )
    actual = collect_tuples(approx_distinct_runs(spark, feed))
    assert len(actual) == len(expected)
    for row in actual:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.03)


def test_daily_sketch_size_is_bounded(spark, crowded_feed):
    sketches_df = build_daily_train_sketches(Feed(spark, crowded_feed).rows())
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000


def test_quantiles_are_within_rank_error_bounds(spark, feed):
    expected = get_exact_results_by_key(
        feed,
        2,
        """SELECT operator_short_code, date_trunc('week', departure_date)::DATE,
            list_sort(list(difference_in_minutes))
        FROM typed_rows WHERE difference_in_minutes IS NOT NULL AND departure_date IS NOT NULL
        GROUP BY ALL""",
    )
    actual = collect_tuples(approx_delay_quantiles(spark, feed))
    assert len(actual) == len(expected)
    for operator, week, count, *estimates in actual:
        (delays,) = expected[operator, week]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_rank = bisect_left(delays, estimate)
            upper_rank = bisect_right(delays, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_hotspots_include_heavy_hitters_with_bounded_count_error(spark, feed):
    expected = get_exact_results_by_key(
        feed,
        2,
        """SELECT station_short_code, hour(scheduled_time), count(*) FROM typed_rows
        WHERE station_short_code IS NOT NULL AND scheduled_time IS NOT NULL
            AND difference_in_minutes > 5 GROUP BY ALL""",
    )
    total = sum(count for (count,) in expected.values())
    actual = {
        row[:2]: row[2:] for row in collect_tuples(approx_delay_hotspots(spark, feed))
    }
    assert {key for key, (count,) in expected.items() if count >= 0.002 * total} <= set(
        actual
    )
    for key, (estimate, reported_total) in actual.items():
        (count,) = expected[key]
        assert reported_total == total
        assert count >= 0.001 * total and abs(estimate - count) <= 0.0005 * total


def test_key_filter_has_no_false_negatives_and_bounded_false_positives(spark, any_feed):
    expected = get_exact_results_by_key(
        any_feed,
        4,
        """SELECT train_number, station_short_code, event_type, scheduled_time, bool_or(logged)
        FROM keyed_rows GROUP BY ALL HAVING NOT bool_and(logged)""",
    )
    actual = collect_tuples(approx_new_key_filter(spark, any_feed))
    assert len(actual) == len(expected)
    assert all(row[4] is True for row in actual if expected[row[:4]] == (True,))
    false_positive_flags = [row[4] for row in actual if expected[row[:4]] == (False,)]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
