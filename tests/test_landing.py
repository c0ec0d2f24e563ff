import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railhouse.errors import SchemaMismatch
from railhouse.plans.bronze.loads import load_pending_files
from railhouse.plans.landing.compaction import BY_DAY, compact_by_year
from railhouse.plans.landing.gate import validate_files
from railhouse.plans.landing.inspection import validate_responses
from railhouse.plans.landing.responses import (
    land_archive,
    land_week,
    get_previous_week,
    get_weekly_dataset_name,
    summarize_by_year,
)
from railhouse.schemas import LANDING
from railhouse.sources.feed import Feed
from railhouse.sources.landing_folder import LandingFolder
from railhouse.sources.response_files import read_response_files
from railhouse.sources.station_csv import read_station_csv, write_station_csv
from tests.compare import assert_same_rows, collect_tuples
from tests.faults import list_data_files
from tests.feeds import FILES, register, write_responses


@pytest.mark.parametrize("as_of", [date(2025, 1, 6), date(2025, 1, 12)])
def test_previous_week_spans_year_boundary(as_of):
    assert get_previous_week(as_of) == (date(2024, 12, 30), date(2025, 1, 5))
    assert get_weekly_dataset_name(as_of) == "trains_2024_week_1"


def test_rerun_overwrites_only_target_week(spark, tmp_path):
    source = write_responses(
        tmp_path / "json", "2025-01-05", "2025-01-06", "2025-01-12"
    )
    responses_df = read_response_files(spark, source)
    target = tmp_path / "landing"
    land_week(responses_df, str(target), date(2025, 1, 8))
    for _ in range(2):
        landed = land_week(responses_df, str(target), date(2025, 1, 15))
        assert collect_tuples(landed.rows.groupBy("departureDate").count()) == [
            ("2025-01-06", 2),
            ("2025-01-12", 2),
        ]
    first_week = pq.read_table(target / "2024-12-30" / "trains_2024_week_1")
    assert (first_week.num_rows, first_week.column_names) == (2, LANDING.names)


def test_archive_lands_by_year_and_reports_rejected_files(spark, tmp_path):
    target = str(tmp_path / "landing")
    source = write_responses(
        tmp_path / "json [ä]", "2024-12-30", "2024-12-31", "2025-01-01"
    )
    # Synthetic inputs: a truncated response, a train run with no timetable and an empty file.
    Path(source, "2025-01-02_trains.json").write_text(
        '[{"trainNumber": 1, "timeTableRo'
    )
    Path(source, "2025-01-03_trains.json").write_text(
        json.dumps({"departureDate": "2025-01-03"})
    )
    Path(source, "2025-01-04_trains.json").touch()
    landed = land_archive(spark, source, target)
    files_before = list_data_files(target)
    assert (
        land_archive(spark, source, target).rows.isEmpty()
        and list_data_files(target) == files_before
    )

    assert collect_tuples(summarize_by_year(landed.rows)) == [
        (2024, 4, date(2024, 12, 30), date(2024, 12, 31)),
        (2025, 3, date(2025, 1, 1), date(2025, 1, 3)),
    ]
    assert [
        Path(p).name for (p,) in collect_tuples(landed.rejected, "response_path")
    ] == [
        "2025-01-02_trains.json",
        "2025-01-04_trains.json",
    ]
    assert len(list_data_files(f"{target}/archive")) == 2


def loaded_counts_by_date(spark, landing_path, warehouse):
    load_pending_files(
        LandingFolder(spark, landing_path), warehouse.bronze, warehouse.bronze_log
    )
    return dict(
        collect_tuples(warehouse.bronze.read().groupBy("departureDate").count())
    )


def test_partial_year_archives_load_to_bronze_exactly_once(spark, tmp_path, warehouse):
    target, expected = str(tmp_path / "landing"), {}
    for folder, day in (
        ("one", "2025-01-31"),
        ("other", "2025-02-01"),
        ("one", "2025-03-01"),
    ):
        land_archive(spark, write_responses(tmp_path / folder, day), target)
        expected[day] = 2
        assert loaded_counts_by_date(spark, target, warehouse) == expected


def test_weeks_with_same_dataset_name_both_load_to_bronze(spark, tmp_path, warehouse):
    source = write_responses(tmp_path / "json", "2024-01-01", "2024-12-30")
    for as_of in (date(2024, 1, 8), date(2025, 1, 6)):
        assert get_weekly_dataset_name(as_of) == "trains_2024_week_1"
        land_week(read_response_files(spark, source), str(tmp_path / "landing"), as_of)
        counts_by_date = loaded_counts_by_date(
            spark, str(tmp_path / "landing"), warehouse
        )
    assert counts_by_date == {"2024-01-01": 2, "2024-12-30": 2}


def test_timetable_row_cancelled_flag_overrides_train_flag(spark, tmp_path):
    body = {"cancelled": False, "timeTableRows": [{"cancelled": True}, {}]}
    (tmp_path / "2025-01-06.json").write_text(json.dumps(body))
    responses_df = read_response_files(spark, str(tmp_path))
    landed = land_week(responses_df, str(tmp_path / "out"), date(2025, 1, 13))
    assert collect_tuples(landed.rows, "cancelled") == [(None,), (True,)]


def test_invalid_responses_are_quarantined_with_their_bodies(
    spark, odd_feed, warehouse
):
    responses_df = Feed(spark, odd_feed).responses()
    invalid_df = validate_responses(responses_df, warehouse).filter(
        "status IN ('blank', 'malformed')"
    )
    quarantine_df = spark.read.parquet(f"{warehouse.root}/response_quarantine")
    expected = collect_tuples(
        responses_df.join(invalid_df, "response_id"), "response_id", "body"
    )
    assert expected and collect_tuples(quarantine_df, "response_id", "body") == expected


def test_validation_accepts_valid_files_and_records_rejections(
    spark, odd_feed, warehouse
):
    feed = Feed(spark, odd_feed)
    validation = validate_files(feed.listing(), feed.rows(), warehouse)
    assert {
        path for (path,) in collect_tuples(validation.admitted, "file_path")
    } == set(FILES[:2])
    rejected_df = spark.read.parquet(f"{warehouse.root}/refused_files")
    expected = dict.fromkeys(FILES[2:6], "mismatch") | {"no rows": "empty"}
    assert dict(collect_tuples(rejected_df, "file_path", "status")) == expected


def test_compaction_preserves_rows_and_writes_one_file_per_small_year(
    spark, odd_feed, warehouse
):
    source_df = Feed(spark, odd_feed).rows()
    daily_df = warehouse.publish("daily", source_df, BY_DAY)
    for _ in range(2):
        assert_same_rows(compact_by_year(daily_df, warehouse).drop("year"), source_df)
    compacted_files = list_data_files(f"{warehouse.root}/yearly")
    assert len(compacted_files) == 3 < len(list_data_files(f"{warehouse.root}/daily"))
    assert {
        pq.read_metadata(f).row_group(0).column(0).compression for f in compacted_files
    } == {"SNAPPY"}


def test_station_csv_is_standard_utf8(spark, tmp_path):
    path = write_station_csv(
        register(spark, ÄB='Say "hi", Ö').coalesce(1), str(tmp_path)
    )
    (part_file,) = Path(path).glob("*.csv")
    assert (
        part_file.read_text("utf-8")
        == 'stationName,stationShortCode\n"Say ""hi"", Ö",ÄB\n'
    )
    assert collect_tuples(read_station_csv(spark, path)) == [('Say "hi", Ö', "ÄB")]


def test_station_export_requires_both_columns(spark, tmp_path):
    with pytest.raises(SchemaMismatch):
        write_station_csv(register(spark, A="a").drop("stationName"), str(tmp_path))
    assert not list(tmp_path.iterdir())
