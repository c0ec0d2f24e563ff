from datetime import date
from hashlib import sha256

import pytest

from railhouse.errors import SchemaMismatch
from railhouse.functions.keys import event_key_text
from railhouse.plans.chain.setup import initialize
from railhouse.plans.events import typed_rows
from railhouse.plans.silver.loads import backfill, load_new_days, load_with_lookback
from railhouse.plans.silver.quarantine import load_with_quarantine, quarantine_table
from railhouse.plans.silver.refine import to_silver
from railhouse.sources.feed import Feed
from tests.compare import collect_tuples
from tests.faults import crash_before, list_data_files
from tests.feeds import bronze, row, make_bronze_row


def get_refined_values(spark, column, *row_overrides, **options):
    bronze_df = bronze(
        spark,
        *(row(row_id, **overrides) for row_id, overrides in enumerate(row_overrides)),
    )
    return [
        value
        for _, value in collect_tuples(
            to_silver(typed_rows(bronze_df), **options), "row_id", column
        )
    ]


def make_timing_fields(time_of_day, reported_delay=None):
    return {
        "actualTime": time_of_day and f"2025-02-03T{time_of_day}Z",
        "differenceInMinutes": reported_delay,
    }


def test_delay_falls_back_from_reported_to_computed_to_batch_mean(spark):
    # Both timed rows are 2.5 minutes late: row delays round half away from zero, the mean half to even.
    late_batch = (
        make_timing_fields("10:02:30.000", 5),
        make_timing_fields("10:02:30.999"),
        make_timing_fields(None),
    )
    assert get_refined_values(spark, "difference_in_minutes", *late_batch) == [5, 3, 2]
    early_batch = make_timing_fields("09:57:30.000", 2**31), make_timing_fields(None)
    assert get_refined_values(spark, "difference_in_minutes", *early_batch) == [-3, -2]
    assert get_refined_values(
        spark, "difference_in_minutes", make_timing_fields(None)
    ) == [0]


def test_event_key_skips_nulls_and_trailing_zeros(spark):
    row_overrides = (
        {},
        {"stationShortCode": None},
        {"scheduledTime": "2025-02-03T10:00:00.120Z"},
    )
    hash_inputs = [
        b"1||AAA||DEPARTURE||2025-02-03 10:00:00",
        b"1||DEPARTURE||2025-02-03 10:00:00",
        b"1||AAA||DEPARTURE||2025-02-03 10:00:00.12",
    ]
    assert get_refined_values(spark, "event_nk", *row_overrides) == [
        sha256(text).hexdigest() for text in hash_inputs
    ]


def test_null_token_prevents_event_key_collisions(spark):
    null_key_rows = row(1, stationShortCode=None, type="X"), row(
        2, stationShortCode="X", type=None
    )
    typed_df = typed_rows(bronze(spark, *null_key_rows))
    key_counts = [
        typed_df.select(event_key_text(token)).distinct().count()
        for token in (None, "?")
    ]
    assert key_counts == [1, 2]


def test_actual_hour_falls_back_to_scheduled_time(spark):
    assert get_refined_values(
        spark,
        "actual_hour",
        make_timing_fields("11:00:00.000"),
        make_timing_fields(None),
    ) == [11, 10]


def test_commercial_stop_source_flag_is_configurable(spark):
    row_overrides = {"commercialStop": None}, {"trainStopping": None}
    assert get_refined_values(spark, "commercial_stop", *row_overrides) == [True, False]
    assert get_refined_values(
        spark, "commercial_stop", *row_overrides, stop_flag="commercial_stop"
    ) == [False, True]


@pytest.fixture
def tables(warehouse):
    initialize(warehouse)
    return warehouse.silver, warehouse.silver_log


def logged(warehouse):
    log_df = warehouse.silver_log.read().filter("row_count > 0")
    return collect_tuples(log_df, "latest_data_date", "row_count")


def test_weekly_load_advances_watermark_and_skips_loaded_days(spark, warehouse, tables):
    rows = [
        make_bronze_row("2025-02-03", 1),
        make_bronze_row("2025-02-04", 2),
        make_bronze_row("2025-02-31", 3),
    ]
    assert collect_tuples(load_new_days(bronze(spark, *rows), *tables), "row_id") == [
        (1,),
        (2,),
    ]
    files_before = list_data_files(warehouse.root)
    assert (
        load_new_days(
            bronze(spark, *rows, make_bronze_row("2025-02-04", 4)), *tables
        ).count()
        == 0
    )
    assert list_data_files(warehouse.root) == files_before
    assert logged(warehouse) == [(date(2025, 2, 4), 2)]


def test_weekly_load_retry_after_failed_log_write_adds_no_duplicates(
    spark, warehouse, tables
):
    with crash_before("append", "silver_log"):
        load_new_days(bronze(spark, row(1)), *tables)
    load_new_days(bronze(spark, row(1), row(2)), *tables)
    assert collect_tuples(warehouse.silver.read(), "row_id") == [(1,), (2,)]


def test_weekly_load_requires_exact_landing_columns(spark, warehouse, tables):
    bronze_df = bronze(spark, row(1))
    for drifted_df in (
        bronze_df.drop("type"),
        bronze_df.withColumn("track", bronze_df.type),
    ):
        with pytest.raises(SchemaMismatch):
            load_new_days(drifted_df, *tables)
    assert not warehouse.silver.exists()
    assert load_new_days(bronze_df.drop("row_id", "file_path"), *tables).count() == 1


def test_lookback_loads_late_rows_once_without_lowering_watermark(
    spark, warehouse, tables
):
    rows = [make_bronze_row("2025-02-10", 1)]
    load_new_days(bronze(spark, *rows), *tables)
    rows += [
        make_bronze_row("2025-02-03", 2),
        make_bronze_row("2025-02-04", 3),
        make_bronze_row("2025-02-04", 4),
    ]
    inserted_df = load_with_lookback(bronze(spark, *rows), *tables)
    assert collect_tuples(inserted_df, "row_id", "is_late") == [(3, True), (4, True)]
    assert load_with_lookback(bronze(spark, *rows), *tables).count() == 0
    assert logged(warehouse) == [(date(2025, 2, 10), 1), (date(2025, 2, 10), 2)]


def test_lookback_retry_after_failed_log_write_logs_all_rows(spark, warehouse, tables):
    with crash_before("append", "silver_log"):
        load_with_lookback(bronze(spark, row(1)), *tables)
    load_with_lookback(bronze(spark, row(1), row(2)), *tables)
    assert collect_tuples(warehouse.silver.read(), "row_id") == [(1,), (2,)]
    assert logged(warehouse) == [(date(2025, 2, 3), 2)]


def test_backfill_overwrites_table_and_log_and_imputes_mean_per_file(
    spark, warehouse, tables
):
    bronze_df = bronze(
        spark,
        row(1),
        row(2, **make_timing_fields(None)),
        row(3, file_path="b", **make_timing_fields(None)),
    )
    load_new_days(bronze_df, *tables)
    for _ in range(2):
        backfill(bronze_df, *tables)
        delays = collect_tuples(
            warehouse.silver.read(), "row_id", "difference_in_minutes"
        )
        assert delays == [(1, 1), (2, 1), (3, 0)]
        assert collect_tuples(
            warehouse.silver_log.read(), "file_path", "row_count"
        ) == [("a", 2), ("b", 1)]


def test_every_row_is_loaded_to_silver_or_quarantined(spark, odd_feed, warehouse):
    bronze_df = Feed(spark, odd_feed).rows()
    quarantine = quarantine_table(warehouse)
    for _ in range(2):
        load_with_quarantine(bronze_df, warehouse.silver, quarantine)
    stored_ids = collect_tuples(warehouse.silver.read(), "row_id") + collect_tuples(
        quarantine.read(), "row_id"
    )
    assert sorted(stored_ids) == collect_tuples(bronze_df, "row_id")
    assert warehouse.silver.read().filter("scheduled_time IS NULL").isEmpty()
