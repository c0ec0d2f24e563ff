"""Tests that updates to stored facts and aggregates are idempotent and touch only affected data."""

from datetime import date
from railhouse.plans.gold.aggregates import rebuild_gold
from railhouse.plans.gold.station_days import event_delays, refresh_station_days
from railhouse.schemas import struct
from tests.compare import collect_tuples
from tests.faults import list_data_files, make_unreadable
from tests.feeds import bronze, register, row, make_bronze_row


def test_refresh_lowers_max_delay_without_affecting_other_days(spark, warehouse):
    table = warehouse.gold_station_days
    days = ["2025-01-06", "2025-02-03", "2025-02-04"]
    initial_df = bronze(
        spark,
        *(
            make_bronze_row(day, n, differenceInMinutes=30)
            for n, day in enumerate(days)
        ),
    )
    correction_df = bronze(spark, make_bronze_row(days[1], 9))
    refresh_station_days(initial_df, warehouse, load_no=1)
    make_unreadable(f"{event_delays(warehouse).path}/day={days[2]}")
    other_week_files = list_data_files(f"{table.path}/week=2025-01-06")
    for _ in range(2):
        refresh_station_days(correction_df, warehouse, load_no=2)
        aggregates = collect_tuples(
            table.read(), "scheduled_date", "events", "delay_max", "load_no"
        )
        assert [group[1:] for group in aggregates] == [
            (1, 30, 1),
            (1, 1, 2),
            (1, 30, 1),
        ]
    assert other_week_files and other_week_files < list_data_files(table.path)


def test_rebuild_gold_overwrites_existing_tables(spark, warehouse):
    for train_count in (3, 2):
        bronze_df = bronze(spark, *(row(n, trainNumber=n) for n in range(train_count)))
        rebuild_gold(bronze_df, register(spark), warehouse)
    assert collect_tuples(
        spark.read.parquet(f"{warehouse.root}/gold_daily"), "events"
    ) == [(2,)]
    assert (
        collect_tuples(spark.read.parquet(f"{warehouse.root}/gold_cube"), "runs")
        == [(2,)] * 16
    )
