"""Streaming jobs produce the same results regardless of arrival order, crashes and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railhouse.plans.specs import load_spec_sql, with_vocabulary
from railhouse.schemas import BRONZE, RESPONSE
from railhouse.session import CLUSTER_DEFAULTS
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse
from railhouse.streaming import episodes, facts, ingest, monitors, stops
from railhouse.streaming.runtime import catch_up, read_file_stream
from tests.compare import assert_same_rows, expected_rows, run_sql, collect_tuples
from tests.faults import crash_before, list_data_files, make_unreadable
from tests.feeds import write_landing_file, row, make_bronze_row
from tests.together import start_cases

LATEST_EVENTS_SQL = with_vocabulary(
    """SELECT train_number, station_short_code, event_type, scheduled_time, row_id, actual_time,
    difference_in_minutes, cancelled FROM latest_events"""
)

# Each entry holds a streaming job, its sink table and the query whose SQL spec defines the output.
JOBS = {
    "bronze": (
        ingest.ingest_bronze,
        ingest.streamed_bronze,
        ingest.stream_bronze_ingest,
    ),
    "copies": (ingest.drop_copies, ingest.distinct_rows, ingest.stream_dedup_events),
    "hourly": (
        monitors.monitor_stations,
        monitors.station_windows,
        monitors.stream_station_hourly,
    ),
    "board": (monitors.track_runs, monitors.status_board, monitors.stream_train_status),
    "episodes": (
        episodes.detect_episodes,
        episodes.episodes,
        episodes.stream_disruption_sessions,
    ),
    "stops": (stops.match_stops, stops.completed_stops, stops.stream_stop_matching),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def resume_stream(inbox, warehouse, job, schema=BRONZE):
    stream_df = read_file_stream(warehouse.spark, str(inbox), schema, files_per_batch=1)
    catch_up(job(stream_df, warehouse))


@pytest.fixture
def resume(inbox, warehouse):
    return partial(resume_stream, inbox, warehouse)


def split_into_random_thirds(path: str):
    table = pq.read_table(path)
    shuffled_indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[start::3]) for start in range(3)]


def remove_last_commit(warehouse):
    """Delete the last checkpoint commit so the batch replays, as after a post-write crash."""
    (commits_dir,) = Path(warehouse.root, "streams").glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def stream_with_replays(inbox, warehouse, job, path, schema=BRONZE):
    for batch_index, batch in enumerate(split_into_random_thirds(path)):
        pq.write_table(batch, inbox / f"{batch_index}.parquet")
        if batch_index:
            remove_last_commit(warehouse)
        resume_stream(inbox, warehouse, job, schema)
    files_before = list_data_files(warehouse.root)
    resume_stream(inbox, warehouse, job, schema)
    assert list_data_files(warehouse.root) == files_before


@pytest.fixture(scope="module")
def replays(request, spark, odd_feed, tmp_path_factory):
    def assert_job_matches_spec(inbox, job, get_sink, query):
        warehouse = Warehouse.temporary(spark)
        stream_with_replays(inbox, warehouse, job, f"{odd_feed}/train_events.parquet")
        actual = get_sink(warehouse)
        actual = actual.read().drop("batch_id") if isinstance(actual, Table) else actual
        assert_same_rows(actual, run_sql(odd_feed, load_spec_sql(query)))

    def prepare_case(name):
        return partial(
            assert_job_matches_spec, tmp_path_factory.mktemp("inbox"), *JOBS[name]
        )

    yield from start_cases(request, prepare_case)


@pytest.mark.parametrize("name", JOBS)
def test_shuffled_rows_and_replayed_batches(request, replays, name):
    replays[request.node.nodeid].result()


def test_fact_upsert_handles_shuffled_rows_and_replayed_batches(
    odd_feed, inbox, warehouse
):
    path = f"{odd_feed}/train_events.parquet"
    stream_with_replays(inbox, warehouse, facts.upsert_events, path)
    fact_df = facts.live_events(warehouse).read()
    key_columns = ["station_short_code", "station_id"]
    assert_same_rows(fact_df.drop("station_id"), run_sql(odd_feed, LATEST_EVENTS_SQL))
    assert_same_rows(
        fact_df.select(*key_columns).distinct(),
        warehouse.dim_stations.read().select(*key_columns),
    )


def test_streamed_fact_has_latest_events_and_one_id_per_station(spark, any_feed):
    fact_df = facts.stream_fact_upsert(spark, any_feed)
    assert_same_rows(fact_df.drop("station_id"), run_sql(any_feed, LATEST_EVENTS_SQL))
    code_id_pairs = set(collect_tuples(fact_df, "station_short_code", "station_id"))
    assert sorted(dict(code_id_pairs).values()) == list(
        range(1, len(code_id_pairs) + 1)
    )


def test_responses_are_landed_or_quarantined_exactly_once(odd_feed, inbox, warehouse):
    path = f"{odd_feed}/train_responses.parquet"
    stream_with_replays(inbox, warehouse, ingest.land_responses, path, RESPONSE)
    landed_sql = (
        "SELECT * EXCLUDE (request_date, has_stop) FROM landed_rows WHERE has_stop"
    )
    landed_df = ingest.landed_rows(warehouse).read().drop("request_date", "batch_id")
    assert_same_rows(landed_df, run_sql(odd_feed, with_vocabulary(landed_sql)))
    rejected_sql = (
        "SELECT * FROM train_responses ANTI JOIN accepted_responses USING (response_id)"
    )
    assert collect_tuples(
        ingest.quarantined_responses(warehouse).read(), "response_id", "body"
    ) == sorted(
        (response["response_id"], response["body"])
        for response in expected_rows(odd_feed, rejected_sql)
    )


def test_bronze_log_recovers_from_crash_between_data_and_log_writes(
    inbox, warehouse, resume
):
    write_landing_file(
        inbox, "1.parquet", 1, row(1), row(2), row(3, file_path="b"), schema=BRONZE
    )
    with crash_before("replace_partitions", "streamed_bronze_log"):
        resume(ingest.ingest_bronze)
    resume(ingest.ingest_bronze)
    assert ingest.streamed_bronze(warehouse).read().count() == 3
    log_df = ingest.streamed_bronze_log(warehouse).read()
    assert collect_tuples(log_df, "file_path", "new_rows") == [("a", 2), ("b", 1)]


def test_station_ids_are_stable_across_batches(inbox, warehouse, resume):
    for upload_time, code in enumerate("BA"):
        event = row(upload_time, stationShortCode=code)
        write_landing_file(inbox, f"{code}.parquet", upload_time, event, schema=BRONZE)
        resume(facts.upsert_events)
    fact_df = facts.live_events(warehouse).read()
    assert collect_tuples(fact_df, "station_short_code", "station_id") == [
        ("A", 2),
        ("B", 1),
    ]


def test_each_batch_publishes_only_changed_runs(inbox, warehouse, resume):
    write_landing_file(
        inbox, "1.parquet", 1, row(1), row(2, trainNumber=2), schema=BRONZE
    )
    write_landing_file(inbox, "2.parquet", 2, row(3, trainNumber=2), schema=BRONZE)
    resume(monitors.track_runs)
    changes_df = monitors.status_changes(warehouse).read()
    published = collect_tuples(changes_df, "batch_id", "train_number", "reports")
    assert published == [(0, 1, 1), (0, 2, 1), (1, 2, 2)]


def test_monitor_resumes_with_cluster_state_store_config(
    inbox, warehouse, resume, with_settings
):
    with_settings(
        {
            name: value
            for name, value in CLUSTER_DEFAULTS.items()
            if "stateStore" in name
        }
    )
    for file_number in (1, 2):
        write_landing_file(
            inbox,
            f"{file_number}.parquet",
            file_number,
            row(file_number),
            schema=BRONZE,
        )
        resume(monitors.track_runs)
    assert collect_tuples(monitors.status_board(warehouse).read(), "reports") == [(2,)]


def test_late_arriving_row_merges_two_episodes(inbox, warehouse, resume):
    def make_delayed_row(train_number, time_of_day):
        return row(
            1,
            trainNumber=train_number,
            actualTime=f"2025-02-03T{time_of_day}Z",
            differenceInMinutes=10,
        )

    rows = (
        make_delayed_row(1, "10:00:00.000"),
        make_delayed_row(2, "11:00:00.000"),
        make_delayed_row(3, "11:30:00.001"),
    )
    write_landing_file(inbox, "1.parquet", 1, *rows, schema=BRONZE)
    resume(episodes.detect_episodes)
    assert episodes.episodes(warehouse).count() == 3
    write_landing_file(
        inbox, "2.parquet", 2, make_delayed_row(1, "10:30:00.000"), schema=BRONZE
    )
    resume(episodes.detect_episodes)
    assert collect_tuples(episodes.episodes(warehouse), "last_time", "trains") == [
        (datetime(2025, 2, 3, 11), 2),
        (datetime(2025, 2, 3, 11, 30, 0, 1000), 1),
    ]


def test_late_arriving_row_merges_multi_day_episodes(inbox, warehouse, resume):
    start = datetime(2025, 2, 1, 23)
    timestamps = [
        f"{start + timedelta(minutes=30 * n):%Y-%m-%dT%H:%M}:00.000Z"
        for n in range(300)
    ]
    rows = [
        row(n, trainNumber=n % 7, actualTime=timestamp, differenceInMinutes=10 + n)
        for n, timestamp in enumerate(timestamps)
    ]
    write_landing_file(inbox, "1.parquet", 1, *rows[:200], *rows[201:], schema=BRONZE)
    write_landing_file(inbox, "2.parquet", 2, rows[200], schema=BRONZE)
    resume(episodes.detect_episodes)
    end = start + timedelta(minutes=30 * 299)
    assert collect_tuples(episodes.episodes(warehouse)) == [("AAA", start, end, 7, 309)]


@pytest.mark.parametrize(
    "job",
    [
        episodes.detect_episodes,
        stops.match_stops,
        ingest.drop_copies,
        facts.upsert_events,
    ],
)
def test_late_arriving_row_does_not_read_or_rewrite_other_partitions(
    inbox, warehouse, resume, job
):
    days = [f"2025-02-{day:02}" for day in range(1, 15)]
    history = [
        make_bronze_row(day, 1, type=event_type, differenceInMinutes=20)
        for day in days
        for event_type in ("ARRIVAL", "DEPARTURE")
    ]
    write_landing_file(inbox, "1.parquet", 1, *history, schema=BRONZE)
    resume(job)
    late_day = days.pop(5)
    other_partitions = [
        folder for day in days for folder in Path(warehouse.root).glob(f"*/day={day}")
    ]
    unaffected_files = set().union(*map(make_unreadable, other_partitions))
    files_before = list_data_files(warehouse.root)

    late_row = make_bronze_row(
        late_day, 2, actualTime=f"{late_day}T10:25:00.000Z", differenceInMinutes=25
    )
    write_landing_file(inbox, "2.parquet", 2, late_row, schema=BRONZE)
    resume(job)
    assert (
        other_partitions
        and unaffected_files < list_data_files(warehouse.root) != files_before
    )
