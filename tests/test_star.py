from datetime import date

import pytest
from pyspark.sql import functions as F

from railhouse.errors import MissingCalendar
from railhouse.plans.audits.keys import fact_unmatched_rows
from railhouse.plans.chain.setup import initialize
from railhouse.plans.events import typed_rows
from railhouse.plans.gold.report_page import compute_page_metrics, read_star_view
from railhouse.plans.silver.refine import to_silver
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.plans.star.dimensions import STATIONS, extend_dimension, rebuild
from railhouse.plans.star.loads import build_complete_star, load_star, star_first_load
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from tests.compare import expected_rows, collect_tuples
from tests.faults import crash_before, list_data_files
from tests.feeds import bronze, register, row


def make_typed_rows_for_stations(spark, station_codes):
    return typed_rows(
        bronze(spark, *(row(1, stationShortCode=code) for code in station_codes))
    )


def station_ids(warehouse):
    return dict(
        collect_tuples(
            warehouse.dim_stations.read(), "station_short_code", "station_id"
        )
    )


def set_flags(warehouse, *flags):
    warehouse.parameters.overwrite(
        local_frame(warehouse.spark, flags, warehouse.parameters.schema)
    )


@pytest.fixture
def ready(warehouse):
    initialize(warehouse)
    maintain_calendar(warehouse, date(2025, 3, 1))
    return warehouse


def test_extend_preserves_surrogate_keys_and_rebuild_reassigns_them(spark, warehouse):
    extend_dimension(STATIONS, make_typed_rows_for_stations(spark, "DB"), warehouse)
    for _ in range(2):
        extend_dimension(
            STATIONS,
            make_typed_rows_for_stations(spark, ["C", "B", "A", None]),
            warehouse,
        )
        assert station_ids(warehouse) == {"B": 1, "D": 2, None: 3, "A": 4, "C": 5}
    rebuild(STATIONS, make_typed_rows_for_stations(spark, "DA"), warehouse)
    assert station_ids(warehouse) == {"A": 1, "D": 2}
    assert warehouse.dim_stations.read().filter("updated_at IS NULL").isEmpty()


def test_initial_calendar_build_overwrites_table_and_clears_only_its_flag(
    spark, warehouse
):
    spark.range(3).write.parquet(warehouse.dim_date.path)
    set_flags(
        warehouse, ("dim_date_is_first_run", 1), ("is_first_run", 1), ("other", None)
    )
    maintain_calendar(warehouse, date(2025, 1, 5), start=date(2024, 12, 30))
    days = collect_tuples(
        spark.read.parquet(warehouse.dim_date.path).drop("added_on", "updated_at")
    )
    assert days[0] == (date(2024, 12, 30), 2024, 12, 30, 2, "Monday", False, 1, 4, 1)
    assert days[6:] == [(date(2025, 1, 5), 2025, 1, 5, 1, "Sunday", True, 1, 1, 7)]
    expected_flags = [
        ("dim_date_is_first_run", 0),
        ("is_first_run", 1),
        ("other", None),
    ]
    assert collect_tuples(warehouse.parameters.read()) == expected_flags


def test_existing_calendar_rows_are_unchanged(ready):
    rows_before = collect_tuples(ready.dim_date.read())
    files_before = list_data_files(ready.dim_date.path)
    maintain_calendar(ready, date(2025, 2, 1))
    assert list_data_files(ready.dim_date.path) == files_before
    maintain_calendar(ready, date(2025, 3, 4))
    assert collect_tuples(ready.dim_date.read())[:-3] == rows_before


def test_incremental_load_inserts_events_and_refreshes_names_without_updating_facts(
    spark, ready
):
    load_star(
        to_silver(make_typed_rows_for_stations(spark, "B")),
        register(spark, B="Old"),
        ready,
    )
    assert dict(collect_tuples(ready.parameters.read()))["is_first_run"] == 0

    incremental_df = to_silver(make_typed_rows_for_stations(spark, "AAB")).withColumn(
        "difference_in_minutes", F.lit(9)
    )
    for _ in range(2):
        load_star(incremental_df, register(spark, B="New"), ready, load_no=2)
        columns = "station_short_code", "stationName", "difference_in_minutes"
        assert collect_tuples(read_star_view(ready), *columns) == [
            ("A", None, 9)
        ] * 2 + [("B", "New", 1)]


def test_setting_first_run_flag_rebuilds_star(spark, ready):
    load_star(
        to_silver(make_typed_rows_for_stations(spark, "B")), register(spark), ready
    )
    set_flags(ready, ("is_first_run", 1))
    load_star(
        to_silver(make_typed_rows_for_stations(spark, "C")), register(spark), ready
    )
    assert collect_tuples(
        read_star_view(ready), "station_short_code", "station_id"
    ) == [("C", 1)]
    assert ready.fact_trains.read().count() == 1


def test_initial_load_reruns_after_crash_before_clearing_flag(spark, ready):
    silver_df = to_silver(make_typed_rows_for_stations(spark, "AB"))
    with crash_before("rewrite", "run_parameters"):
        load_star(silver_df, register(spark), ready)
    load_star(silver_df, register(spark), ready)
    assert collect_tuples(read_star_view(ready), "station_short_code") == [
        ("A",),
        ("B",),
    ]


def test_load_without_calendar_raises_and_writes_nothing(spark, warehouse):
    with pytest.raises(MissingCalendar):
        load_star(
            to_silver(make_typed_rows_for_stations(spark, "A")),
            register(spark),
            warehouse,
        )
    assert not list_data_files(warehouse.root)


def test_daily_run_extends_calendar_after_full_build(spark, warehouse):
    initialize(warehouse)
    build_complete_star(bronze(spark, row(1)), register(spark), warehouse)
    maintain_calendar(warehouse, date(2025, 2, 5))
    assert collect_tuples(read_star_view(warehouse), "date") == [(date(2025, 2, 3),)]
    assert warehouse.dim_date.greatest("date") == date(2025, 2, 5)


def test_loaded_and_unmatched_counts_reconcile_with_source(spark, odd_feed):
    loaded_df = star_first_load(spark, odd_feed)
    unmatched_df = fact_unmatched_rows(spark, odd_feed)
    assert (
        loaded_df.count() + unmatched_df.count() == Feed(spark, odd_feed).rows().count()
    )


def test_complete_star_joins_every_event_to_one_row_of_each_dimension(
    spark, odd_feed, warehouse
):
    feed = Feed(spark, odd_feed)
    build_complete_star(feed.rows(), feed.stations(), warehouse)
    events = expected_rows(odd_feed, "SELECT * FROM latest_events ORDER BY row_id")
    columns = "row_id", "station_short_code", "operator_short_code", "train_type"
    assert collect_tuples(read_star_view(warehouse), *columns, "date") == [
        (*(event[name] for name in columns), event["departure_date"])
        for event in events
    ]

    cargo_totals_df = (
        compute_page_metrics(warehouse, "train_category = 'Cargo'")
        .groupBy("panel")
        .sum("events")
    )
    expected_total = sum(event["train_category"] == "Cargo" for event in events)
    assert [count for _, count in collect_tuples(cargo_totals_df)] == [
        expected_total
    ] * 8
