"""Test reports on small datasets whose expected results can be calculated by hand."""

from datetime import date, datetime

import pytest

from railhouse.plans.events import latest_events, read_events
from railhouse.plans.network.incidents import delay_incidents
from railhouse.plans.network.journeys import find_earliest_arrivals
from railhouse.plans.reports.lookups import get_station_day_events
from railhouse.plans.reports.passengers import departure_gaps, find_planned_connections
from railhouse.plans.reports.punctuality import late_streaks, line_weeks
from railhouse.plans.reports.rides import direct_rides, origin_destination_matrix
from railhouse.plans.reports.runs import daily_peaks, summarize_runs
from railhouse.plans.reports.station_delays import trailing_punctuality
from railhouse.plans.specs import load_spec_sql
from railhouse.plans.star.history import delays_by_version
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.feeds import bronze, row, make_bronze_row


def train(train_number: int, timetable: str, **overrides) -> list[dict]:
    """Build alternating departure and arrival rows from a timetable like ``"A 10:00, B 10:10"``."""
    rows = []
    for index, entry in enumerate(timetable.split(", ")):
        station, time_of_day = entry.split()
        timestamp = f"2025-02-03T{time_of_day}:00.000Z"
        event_type = "ARRIVAL" if index % 2 else "DEPARTURE"
        fields = {
            "stationShortCode": station,
            "type": event_type,
            "scheduledTime": timestamp,
            "actualTime": timestamp,
        }
        rows.append(
            row(
                train_number * 100 + index,
                trainNumber=train_number,
                **fields | overrides,
            )
        )
    return rows


@pytest.fixture
def events(spark):
    return lambda *runs: latest_events(
        bronze(spark, *(event for run in runs for event in run))
    )


CIRCULAR_ROUTE = "A 10:00, B 10:10, B 10:11, A 10:20, A 10:21, B 11:30"


def test_circular_route_lists_every_station_visit(events):
    assert collect_tuples(
        summarize_runs(events(train(1, CIRCULAR_ROUTE))), "route", "events"
    ) == [("A>B>A>B", 6)]


@pytest.mark.parametrize("calls_per_stretch", [1, 4, 100])
def test_circular_route_counts_rides_from_every_station_visit(
    events, calls_per_stretch
):
    rides_df = direct_rides(events(train(1, CIRCULAR_ROUTE)), calls_per_stretch)
    assert collect_tuples(
        rides_df, "origin", "rides", "fastest_seconds", "mean_seconds"
    ) == [
        ("A", 3, 600, (10 + 90 + 69) * 60 / 3),
        ("B", 1, 540, 540),
    ]


@pytest.mark.parametrize("calls_per_stretch", [2, 7])
def test_direct_rides_are_independent_of_chunk_size(spark, odd_feed, calls_per_stretch):
    rides_df = direct_rides(read_events(spark, odd_feed), calls_per_stretch)
    assert_same_rows(
        rides_df, run_sql(odd_feed, load_spec_sql(origin_destination_matrix))
    )


def test_connection_is_first_other_train_within_transfer_window(events):
    runs = (
        train(1, "A 10:00, H 10:50, H 10:56, B 12:00"),
        train(2, "H 10:54"),
        train(4, "H 11:20"),
        train(3, "H 11:20"),
        train(5, "B 12:31"),
    )
    connections_df = find_planned_connections(events(*runs))
    assert collect_tuples(
        connections_df, "station_short_code", "onward.train_number"
    ) == [("H", 3)]


def test_bunched_departures_increase_expected_wait(events):
    runs = train(1, "A 10:00"), train(2, "A 10:00"), train(3, "A 10:10")
    gaps_df = departure_gaps(events(*runs)).drop("station_short_code", "day")
    assert collect_tuples(gaps_df) == [(3, 0, 600, 1, 300.0)]


def test_daily_peaks_do_not_count_back_to_back_runs_as_concurrent(events):
    runs = [
        train(n, f"A {n}:00, B {end}:00") for n, end in ((10, 11), (11, 13), (12, 14))
    ]
    peaks = collect_tuples(
        daily_peaks(events(*runs)), "trains", "peak_trains", "peak_time"
    )
    assert peaks == [(3, 2, datetime(2025, 2, 3, 12))]


def test_transfer_requires_at_least_three_minutes(events):
    runs = (
        train(1, "A 03:59, C 04:10"),
        train(2, "A 04:00, B 04:30"),
        train(3, "B 04:32, C 04:40"),
        train(4, "B 04:33, C 05:00"),
    )
    assert collect_tuples(
        find_earliest_arrivals(events(*runs), "A"), "station_short_code", "arrival_time"
    ) == [
        ("B", datetime(2025, 2, 3, 4, 30)),
        ("C", datetime(2025, 2, 3, 5)),
    ]


def test_delay_incidents_link_arrivals_by_run_and_station(events):
    timetables = (
        "A 09:00, B 09:30, B 09:31, H 10:58",
        "C 10:00, H 11:03",
        "D 10:00, H 11:09",
    )
    runs = (
        train(n, timetable, differenceInMinutes=6)
        for n, timetable in enumerate(timetables, 1)
    )
    incidents = collect_tuples(
        delay_incidents(events(*runs)), "first_station", "arrivals", "runs"
    )
    assert incidents == [("B", 3, 2), ("H", 1, 1)]


def daily(delays: dict[str, int | None], **overrides) -> list[dict]:
    indexed_delays = enumerate(delays.items())
    return [
        make_bronze_row(day, n, differenceInMinutes=delay, **overrides)
        for n, (day, delay) in indexed_delays
    ]


def test_only_on_time_run_ends_late_streak(events):
    delays = dict(zip((1, 2, 5, 6, 7, 8, 9), (6, None, 9, 7, 5, 6, 6)))
    runs = daily({f"2025-02-0{day}": delay for day, delay in delays.items()})
    assert collect_tuples(late_streaks(events(runs))) == [
        (1, date(2025, 2, 1), date(2025, 2, 6), 3, 9)
    ]


def test_previous_week_lookup_crosses_iso_year_boundary(events):
    weeks_df = line_weeks(
        events(daily({"2024-12-29": 1, "2024-12-30": 2, "2025-01-13": 3}))
    )
    actual = collect_tuples(weeks_df, "iso_year", "iso_week", "previous_mean_delay")
    assert actual == [(2024, 52, None), (2025, 1, 1.0), (2025, 3, None)]


def test_trailing_punctuality_includes_days_without_arrivals(events):
    trend_df = trailing_punctuality(
        events(daily({"2025-02-01": 5, "2025-02-09": 6}, type="ARRIVAL"))
    )
    on_time_rates = [
        record[1:]
        for record in collect_tuples(trend_df, "day", "on_time_7d", "on_time_28d")
    ]
    assert on_time_rates == [(1.0, 1.0)] * 7 + [(None, 1.0), (0.0, 0.5)]


def test_station_day_lookup_excludes_event_corrected_to_another_date(spark):
    bronze_df = bronze(
        spark, row(1), row(2, departureDate="2025-02-02"), row(3, trainNumber=2)
    )
    assert collect_tuples(
        get_station_day_events(bronze_df, "AAA", date(2025, 2, 3)), "train_number"
    ) == [(2,)]


def test_events_join_to_train_version_effective_on_their_date(spark):
    days = enumerate(zip("AABA", (1, 3, 7, 0)), 1)
    rows = (
        make_bronze_row(f"2025-02-0{n}", n, trainType=t, differenceInMinutes=d)
        for n, (t, d) in days
    )
    delays_df = delays_by_version(bronze(spark, *rows))
    assert collect_tuples(
        delays_df, "version_no", "train_type", "events", "delay_change"
    ) == [
        (1, "A", 2, None),
        (2, "B", 1, 5.0),
        (3, "A", 1, -7.0),
    ]
