"""Test reports and audits against hand-calculated results, covering ties, nulls and boundaries."""

from datetime import UTC, date, datetime
from itertools import count

import pytest

from railhouse.queries import find_queries
from tests.compare import collect_tuples
from tests.feeds import row, make_bronze_row, write_feed

DAY, MONTH = date(2025, 2, 3), date(2025, 2, 1)
ROW_IDS = count(1)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        return collect_tuples(
            find_queries()[name](spark, write_feed(tmp_path, **tables)), *columns
        )

    return run_query


def format_timestamp(time_str: str | None) -> str | None:
    """Format a time such as ``10:05`` or ``10:05:30.5`` as a feed timestamp on ``DAY``."""
    return time_str and f"{DAY}T{time_str}{'00:00:00.000'[len(time_str):]}Z"


def make_timetable_row(
    train: int,
    event_type: str,
    station: str,
    scheduled: str,
    actual=None,
    delay=None,
    **more,
) -> dict:
    fields = {
        "trainNumber": train,
        "stationShortCode": station,
        "differenceInMinutes": delay,
    }
    times = {
        "scheduledTime": format_timestamp(scheduled),
        "actualTime": format_timestamp(actual),
    }
    return row(
        next(ROW_IDS),
        type={"a": "ARRIVAL", "d": "DEPARTURE"}[event_type],
        **fields | times | more,
    )


def document(train: int, version: int, *stops: dict, **more) -> dict:
    header = {"trainNumber": train, "departureDate": str(DAY), "version": version}
    return header | {"timeTableRows": list(stops)} | more


def stop(station: str, **more) -> dict:
    return {
        "stationShortCode": station,
        "type": "ARRIVAL",
        "scheduledTime": format_timestamp("10:00"),
    } | more


def test_operator_punctuality(result):
    events = [
        make_timetable_row(1, "a", "A", "10:00", delay=50),
        make_timetable_row(1, "a", "B", "11:00", delay=5),
        make_timetable_row(2, "a", "B", "11:00", delay=0),
        make_timetable_row(2, "a", "B", "11:00", delay=6),
        make_timetable_row(3, "a", "B", "11:00", delay=0, cancelled=True),
        make_timetable_row(4, "d", "B", "11:00", delay=0),
        make_timetable_row(5, "a", "B", "11:00", operatorShortCode=None),
    ]
    assert result("operator_punctuality", train_events=events) == [
        (MONTH, None, "Commuter", 1, 0, 0, None, None),
        (MONTH, "op", "Commuter", 3, 2, 1, 0.5, 5.5),
    ]


def test_weekday_hour_profile(result):
    events = [
        make_timetable_row(1, "a", "A", "21:59", "22:00", delay=1),
        make_timetable_row(2, "a", "A", "22:30", delay=4),
        make_timetable_row(3, "a", "A", "22:30"),
        # Both fall in the local hour that repeats when daylight saving time ends.
        make_timetable_row(
            4, "a", "A", "10:00", delay=2, actualTime="2024-10-27T00:30:00.000Z"
        ),
        make_timetable_row(
            5, "a", "A", "10:00", delay=-8, actualTime="2024-10-27T01:30:00.000Z"
        ),
    ]
    columns = "local_hour", "events", "mon", "tue", "sun"
    rows = result("weekday_hour_profile", *columns, train_events=events)
    assert rows == [(0, 2, None, 2.5, None), (3, 2, None, None, -3.0)]


def test_cancellation_summary(result):
    events = [
        make_timetable_row(1, "d", "A", "10:00", cancelled=True),
        make_timetable_row(
            1, "a", "B", "10:10", cancelled=True, operatorShortCode="other"
        ),
        make_timetable_row(2, "d", "A", "10:00", cancelled=True, commercialStop=None),
        make_timetable_row(2, "a", "B", "10:10", cancelled=None),
        make_timetable_row(3, "d", "A", "10:00", departureDate="2025-02-09"),
        make_timetable_row(
            4, "d", "A", "10:00", departureDate="2025-02-30", cancelled=True
        ),
    ]
    assert result("cancellation_summary", train_events=events) == [
        (DAY, "op", 3, 1, 1, 1)
    ]


def test_section_running_times(result):
    arrivals = {1: "10:11:00.9", 2: "10:11:01", 3: "09:59:59", 4: None}
    events = [
        make_timetable_row(train, "d", "A", "10:00", "10:00")
        for train in (*arrivals, 5)
    ]
    events += [
        make_timetable_row(train, "a", "B", "10:10", actual)
        for train, actual in arrivals.items()
    ]
    events.append(make_timetable_row(5, "a", "B", "10:10", "10:50", cancelled=True))
    rows = result("section_running_times", train_events=events)
    assert rows == [("A", "B", 3, 600.0, (660 + 661 - 1) / 3, 61, 1)]


def test_station_dwell_times(result):
    departures = {1: "10:01:30", 2: "10:01:31", 3: "09:59:50", 4: "10:00:45"}
    events = [
        make_timetable_row(train, "a", "A", "10:00", "10:00") for train in departures
    ]
    events += [
        make_timetable_row(train, "d", "A", "10:01", actual)
        for train, actual in departures.items()
    ]
    events += [
        make_timetable_row(5, event_type, "A", "10:00", "10:00", trainStopping=False)
        for event_type in "ad"
    ]
    rows = result("station_dwell_times", train_events=events)
    assert rows == [("A", "Commuter", 4, 60.0, (45 + 90) / 2, 1)]


def test_section_delay_regression(result):
    section_delays = [("B", 0, 1), ("B", 1, 5), ("B", 2, 3), ("B", 3, None)]
    section_delays += [("C", 0, 7), ("C", 4, 7), ("D", 2, 0), ("D", 2, 9)]
    events = []
    for train, (station, departure_delay, arrival_delay) in enumerate(section_delays):
        events.append(
            make_timetable_row(train, "d", "A", "10:00", delay=departure_delay)
        )
        events.append(
            make_timetable_row(train, "a", station, "11:00", delay=arrival_delay)
        )
    assert result("section_delay_regression", train_events=events) == [
        pytest.approx(("A", "B", 3, 1.0, 2.0, 0.25)),
        pytest.approx(("A", "C", 2, 0.0, 7.0, None)),
    ]


def test_station_day_anomalies(result):
    delays = {"A": [-9, 0, 0, 5, 6], "B": [1, 3, 7, 40]}
    events = [
        make_bronze_row(
            f"2025-02-0{day}",
            next(ROW_IDS),
            stationShortCode=code,
            differenceInMinutes=delay,
        )
        for code in delays
        for day, delay in enumerate(delays[code], 1)
    ]
    assert result("station_day_anomalies", train_events=events) == [
        ("A", date(2025, 2, 5), 6, 0.0, 0.0, 6.0),
        ("B", date(2025, 2, 4), 40, 5.0, 3.0, 35 / 3),
    ]


def test_flatten_documents(result):
    nested_fields = {
        "trainReady": {"source": "PHONE", "timestamp": format_timestamp("09:58")},
        "causes": [{}, {}],
    }
    stops = stop("A", cancelled=False, **nested_fields), stop("B", scheduledTime="soon")
    documents = [document(1, 1, *stops, cancelled=True), *[document(2, 1)] * 2]
    columns = (
        "position",
        "train_cancelled",
        "row_cancelled",
        "scheduled_time",
        "ready_time",
    )
    assert result(
        "flatten_documents", *columns, "cause_count", train_documents=documents
    ) == [
        *[(None, None, None, None, None, 0)] * 2,
        (1, True, False, datetime(2025, 2, 3, 10), datetime(2025, 2, 3, 9, 58), 2),
        (2, True, None, None, None, 0),
    ]


def test_latest_document_versions(result):
    latest_stops = [
        stop("A", actualTime=format_timestamp("10:00")),
        stop("B", actualTime="?"),
    ]
    latest_stops.append(stop("C", cancelled=True))
    documents = [
        *[document(1, 9, *latest_stops)] * 2,
        document(
            1, 2, stop("Z", actualTime=format_timestamp("10:00")), runningCurrently=True
        ),
        document(2, 1, timeTableRows=None),
        document(3, 1, departureDate="2025-2-3"),
    ]
    assert result("latest_document_versions", train_documents=documents) == [
        (1, DAY, 9, 2, 3, 1, "A", False),
        (2, DAY, 1, 1, 0, 0, None, True),
    ]


def test_delay_cause_ranking(result):
    def make_stop_with_causes(delay, *codes):
        return stop(
            "A", differenceInMinutes=delay, causes=[{"categoryCode": c} for c in codes]
        )

    stops = (
        make_stop_with_causes(6, "A", "A", "B"),
        make_stop_with_causes(2, "B"),
        make_stop_with_causes(None),
        make_stop_with_causes(9, None),
    )
    documents = [document(1, 2, *stops), document(1, 1, make_stop_with_causes(50, "C"))]
    assert result("delay_cause_ranking", train_documents=documents) == [
        (MONTH, None, 1, 1, 0.0, 3),
        (MONTH, "A", 2, 1, 4.0, 1),
        (MONTH, "B", 2, 1, 2.0, 1),
    ]


def test_live_estimate_accuracy(result):
    estimates = {"A": "10:01:00.9", "B": "09:58:59", "C": "10:00", "D": None}
    earlier_doc = document(
        1,
        1,
        *(
            stop(code, liveEstimateTime=format_timestamp(t))
            for code, t in estimates.items()
        ),
    )
    final_doc = document(
        1, 2, *(stop(code, actualTime=format_timestamp("10:00")) for code in "ABXD")
    )
    rows = result(
        "live_estimate_accuracy", train_documents=[earlier_doc, earlier_doc, final_doc]
    )
    assert rows == [(None, None, 2, -0.5, 60.5, 1)]


def test_timetable_revisions(result):
    revised_stops = (
        stop("A", actualTime=format_timestamp("10:00")),
        stop("B", cancelled=True),
        stop("D"),
        stop("D"),
    )
    documents = [
        document(1, 1, *map(stop, "ABC")),
        document(1, 4, *revised_stops),
        document(1, 5),
    ]
    assert result("timetable_revisions", train_documents=documents) == [
        (1, DAY, 4, 1, 1, 1, 1, 1),
        (1, DAY, 5, 4, 0, 3, 0, 0),
    ]


def test_json_field_census(result):
    # The last response body is intentionally truncated.
    bodies = [
        '[{"b":null},{"timeTableRows":[{"b":1},{}]}]',
        '{"b":{"k":1,"k":2}}',
        "{}",
        '{"b":',
    ]
    fetched_at = datetime(2025, 3, 1, tzinfo=UTC)
    responses = [
        (n, date(2025, 2, 9 - n), fetched_at, body) for n, body in enumerate(bodies)
    ]
    assert result("json_field_census", train_responses=responses) == [
        ("document", "b", 2, 1, 2, date(2025, 2, 8), 2 / 4),
        ("document", "timeTableRows", 1, 0, 1, date(2025, 2, 9), 1 / 4),
        ("row", "b", 1, 0, 1, date(2025, 2, 9), 1 / 2),
    ]


def test_column_profile(result):
    values = [(1, 9, "b"), (2, 10, ""), (3, 10, "B"), (4, 9, None)]
    events = [
        row(row_id, trainNumber=train, trainType=train_type, actualTime=None)
        for row_id, train, train_type in values
    ]
    profile = {
        name: tuple(stats)
        for name, *stats in result("column_profile", train_events=events)
    }
    assert len(profile) == 15
    assert profile["trainNumber"] == (0, 2, "9", "10", "9", 2)
    assert profile["trainType"] == (1, 3, "", "b", "", 1)
    assert profile["actualTime"] == (4, 0, None, None, None, 0)


def test_data_quality_report(result):
    events = [
        make_timetable_row(1, "a", "A", "10:00", "10:03:00", delay=2),
        make_timetable_row(
            1, "a", "A ", "10:00", "10:03:01", delay=2, operatorShortCode=""
        ),
        make_timetable_row(1, "a", None, "10:00", delay=720, trainStopping=None),
        make_timetable_row(1, "a", "A", "10:00", delay=-721, cancelled=True),
    ]
    tables = {"train_events": events, "stations": [("Aho", "A")] * 2}
    assert dict(result("data_quality_report", "rule", "failed_share", **tables)) == {
        "no_actual": 1 / 4,
        "unknown_station": 2 / 4,
        "no_operator": 1 / 4,
        "delay_mismatch": 1 / 4,
        "extreme_delay": 1 / 4,
        "stop_conflict": 1 / 4,
    }


def test_imputation_audit(result):
    events = [
        make_timetable_row(1, "a", "A", "10:00", "10:07:30", delay=9),
        make_timetable_row(2, "a", "A", "10:00", "09:57:30"),
        make_timetable_row(3, "a", "A", "10:00", cancelled=True),
        make_timetable_row(4, "a", "A", "10:00", file_path="b"),
    ]
    assert result("imputation_audit", train_events=events) == [
        ("a", 1, 1, 1, 1, 2, 9.0, (9 - 3 + 2) / 3),
        ("b", 0, 0, 1, 0, 0, None, 0.0),
    ]


def test_missing_day_gaps(result):
    days_by_operator = {"op": [1, 2, 2, 6], "other": [4], None: [3, 9]}
    events = [
        make_bronze_row(f"2025-02-0{day}", next(ROW_IDS), operatorShortCode=code)
        for code in days_by_operator
        for day in days_by_operator[code]
    ]
    assert result("missing_day_gaps", train_events=events) == [
        ("op", DAY, date(2025, 2, 5), 3, 2)
    ]


def test_watermark_lost_events(result):
    events = [
        row(1),
        row(2, file_path="b"),
        make_bronze_row("2025-02-04", 3, file_path="b"),
    ]
    events += [
        make_bronze_row("2025-02-01", row_id, file_path="b") for row_id in (4, 5)
    ]
    events.append(make_bronze_row("2025-03-01", 6, file_path="unlisted"))
    landing_files = [(path, datetime(2025, 3, 1, tzinfo=UTC), None) for path in "cba"]
    assert result(
        "watermark_lost_events", train_events=events, landing_files=landing_files
    ) == [
        ("a", None, 0, 0, 0),
        ("b", DAY, 3, 1, 3),
        ("c", date(2025, 2, 4), 0, 0, 0),
    ]


def test_bronze_log_reconciliation(result):
    earlier_ts, later_ts = (datetime(2025, 3, day, tzinfo=UTC) for day in (1, 2))
    log = [("a", earlier_ts, 1), ("b", earlier_ts, None), ("e", earlier_ts, 0)]
    log += [("c", earlier_ts, 9), ("c", later_ts, None), ("c", later_ts, 2)]
    assert result(
        "bronze_log_reconciliation",
        train_events=[row(1), row(2, file_path="d")],
        landing_files=[(path, earlier_ts, None) for path in "abcd"],
        bronze_log=log,
    ) == [
        ("a", 1, 1, 1, "ok"),
        ("b", 1, None, 0, "count_differs"),
        ("c", 3, 2, 0, "logged_twice"),
        ("d", 0, None, 1, "unlogged"),
        ("e", 1, 0, 0, "unlisted"),
    ]


def test_fact_change_feed(result):
    events = [
        row(row_id, differenceInMinutes=delay)
        for row_id, delay in enumerate([1, 1, None, None, 1])
    ]
    events.append(row(9, trainNumber=2, differenceInMinutes=7))
    columns = "row_id", "previous_row_id", "old_delay", "new_delay"
    rows = result("fact_change_feed", *columns, train_events=events)
    assert rows == [(2, 1, 1, None), (4, 3, None, 1)]
