"""Corrections propagate to the star schema, and the report page is served without a fact scan."""

from datetime import date

from railhouse.plans.audits.integrity import require_star_integrity
from railhouse.plans.chain.report_run import run_to_report
from railhouse.plans.gold.report_page import (
    compute_page_metrics,
    refresh_page,
    read_star_view,
    read_stored_page,
)
from railhouse.plans.silver.loads import backfill
from railhouse.plans.specs import with_vocabulary
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.plans.star.catch_up import (
    catch_up_star,
    get_pending_batches,
    star_catch_up_load,
)
from railhouse.plans.star.loads import build_complete_star
from railhouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.faults import crash_before, list_data_files, make_unreadable
from tests.feeds import bronze, register, row, make_bronze_row

FIRST_BATCH = [row(10), row(11, trainNumber=2), make_bronze_row("2025-03-03", 12)]
SECOND_BATCH = [
    row(20, file_path="b", operatorShortCode=None, differenceInMinutes=30),
    row(5, file_path="b", trainNumber=2, cancelled=True),
    make_bronze_row("2024-12-30", 21, file_path="c"),
    row(22, file_path="c", trainNumber=3, departureDate="soon"),
]

CATCH_UP_SQL = """
    WITH offered AS (
        SELECT *, greatest(2 - logged::INT, 1 + (departure_date > '2025-03-09')::INT
            + (departure_date > '2025-03-30')::INT) AS load_no
        FROM silver_rows SEMI JOIN keyed_rows USING (row_id)
        WHERE cut = 'by log' AND departure_date BETWEEN '2025-01-01' AND '2025-04-09')
    SELECT row_id, event_nk, event_type, scheduled_time, actual_time, difference_in_minutes,
        cancelled, (departure_date - DATE '2024-12-31')::INT AS date_id, station_short_code,
        operator_short_code, train_number, train_type,
        min(load_no) OVER event AS first_load, load_no AS last_load
    FROM offered
    WINDOW event AS (PARTITION BY train_number, station_short_code, event_type, scheduled_time)
    QUALIFY row_id = max(row_id) OVER event"""


def test_interrupted_incremental_runs_match_full_build(spark, warehouse):
    stations_df = register(spark, AAA="Aho")
    bronze_df = bronze(spark, *FIRST_BATCH, *SECOND_BATCH)
    run_to_report(bronze(spark, *FIRST_BATCH), stations_df, warehouse, "two_runs")
    assert spark.table("two_runs.fact_trains").count() == 3
    for table in ("silver_log", "star_offers", "gold_page"):
        with crash_before("_save", table):
            run_to_report(bronze_df, stations_df, warehouse, "two_runs")
    run_to_report(bronze_df, stations_df, warehouse, "two_runs")

    require_star_integrity(warehouse)
    assert collect_tuples(
        spark.table("two_runs.fact_trains"), "row_id", "first_load", "load_no"
    ) == [
        (11, 1, 1),
        (12, 1, 1),
        (20, 1, 2),
        (21, 2, 2),
        (22, 2, 2),
    ]
    full_build_warehouse = Warehouse.temporary(spark)
    build_complete_star(bronze_df, stations_df, full_build_warehouse)
    assert collect_tuples(read_stored_page(warehouse)) == collect_tuples(
        compute_page_metrics(full_build_warehouse)
    )

    files_before = list_data_files(warehouse.root)
    run_to_report(bronze_df, stations_df, warehouse, "two_runs")
    assert list_data_files(warehouse.root) == files_before


def test_run_skips_unaffected_weeks_and_stored_page_does_not_read_fact_table(
    spark, warehouse
):
    run_to_report(bronze(spark, *FIRST_BATCH), register(spark), warehouse)
    make_unreadable(warehouse.silver.path)
    make_unreadable(f"{warehouse.fact_trains.path}/week=2025-03-03")
    unaffected_files = list_data_files(f"{warehouse.gold_page.path}/week=2025-03-03")
    run_to_report(bronze(spark, SECOND_BATCH[0]), register(spark), warehouse)
    week_total_df = compute_page_metrics(warehouse, "week < '2025-03-01'").filter(
        "panel = 'total'"
    )
    assert collect_tuples(week_total_df, "events") == [(2,)]
    make_unreadable(warehouse.fact_trains.path)

    assert unaffected_files and unaffected_files < list_data_files(
        warehouse.gold_page.path
    )
    operators_df = read_stored_page(warehouse).filter("panel = 'operator'")
    assert collect_tuples(operators_df, "label", "events", "late_events") == [
        (None, 1, 1),
        ("op", 2, 0),
    ]


def test_run_handles_null_fields_and_duplicate_rows(spark, warehouse):
    rows = [
        row(1),
        row(1),
        row(1, trainNumber=2, departureDate=None, operatorShortCode=None),
        make_bronze_row("2025-02-05", 2, trainNumber=None, stationShortCode="BBB"),
        row(3, file_path="b", scheduledTime=None),
        row(4, file_path=None, trainNumber=3),
    ]
    run_to_report(bronze(spark, *rows), register(spark), warehouse)
    log_entries = collect_tuples(
        warehouse.silver_log.read(), "file_path", "row_count", "latest_data_date"
    )
    assert log_entries == [("a", 3, date(2025, 2, 5)), ("b", 0, None)]
    assert collect_tuples(warehouse.fact_trains.read(), "row_id", "date_id") == [
        (1, 0),
        (1, 1),
    ]
    assert collect_tuples(warehouse.dim_stations.read(), "station_short_code") == [
        ("AAA",)
    ]
    assert warehouse.dim_date.greatest("date") == date(2025, 2, 5)


def test_pending_batch_from_failed_run_is_merged_with_next_batch(spark, warehouse):
    with crash_before("_save", "dim_date"):
        run_to_report(bronze(spark, *FIRST_BATCH), register(spark), warehouse)
    run_to_report(bronze(spark, *SECOND_BATCH), register(spark), warehouse)
    assert collect_tuples(read_star_view(warehouse), "row_id") == [
        (11,),
        (12,),
        (20,),
        (21,),
        (22,),
    ]


def test_page_refresh_drops_weeks_missing_from_rebuilt_star(spark, warehouse):
    for rows in (FIRST_BATCH, FIRST_BATCH[:1]):
        build_complete_star(bronze(spark, *rows), register(spark), warehouse)
        refresh_page(warehouse)
        assert collect_tuples(
            read_stored_page(warehouse).filter("panel = 'total'"), "events"
        ) == [(len(rows),)]


def test_rows_are_deferred_until_calendar_covers_their_date(spark, warehouse):
    backfill(bronze(spark, *FIRST_BATCH), warehouse.silver, warehouse.silver_log)
    for end_date, expected_count in ((date(2025, 3, 2), 2), (date(2025, 3, 3), 3)):
        maintain_calendar(warehouse, end_date)
        catch_up_star(register(spark), warehouse)
        assert read_star_view(
            warehouse
        ).count() == expected_count and not get_pending_batches(warehouse)

    files_before = list_data_files(warehouse.fact_trains.path)
    warehouse.star_offers.clear()
    catch_up_star(register(spark), warehouse)
    assert list_data_files(warehouse.fact_trains.path) == files_before


def test_catch_up_loads_match_reference_sql(spark, any_feed):
    fact_df = star_catch_up_load(spark, any_feed).drop(
        "station_id", "operator_id", "train_id"
    )
    assert_same_rows(fact_df, run_sql(any_feed, with_vocabulary(CATCH_UP_SQL)))
