"""End-to-end pipeline tests across all layers."""

import os
from datetime import date

import pytest

from railhouse.plans.bronze.loads import load_pending_files
from railhouse.plans.chain.arrivals import layer_counts, run_arrivals
from railhouse.plans.chain.setup import initialize
from railhouse.plans.chain.weekly import STEPS, RunStopped, run_weekly, stop_after
from railhouse.plans.gold.report_page import read_star_view
from railhouse.plans.landing.responses import land_archive
from railhouse.plans.silver.loads import load_new_days
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.sources.landing_folder import LandingFolder
from railhouse.sources.warehouse import file_keys
from tests.compare import collect_tuples
from tests.faults import crash_before, list_data_files, make_unreadable
from tests.feeds import (
    bronze,
    write_landing_file,
    register,
    row,
    make_bronze_row,
    write_responses,
)

ROWS_BY_FILE = {
    "z.parquet": [
        make_bronze_row("2024-12-31", 0),
        make_bronze_row("2025-02-03", 0),
        make_bronze_row("2025-02-03", 0),
    ],
    "empty.parquet": [],
    "late.parquet": [make_bronze_row("2025-02-01", 0)],
    "a.parquet": [
        row(0, departureDate="2025-02-04"),
        make_bronze_row("2025-02-05", 0, stationShortCode="A"),
    ],
}

EXPECTED_COUNTS = [
    ("a.parquet", 4, 2, 2, date(2025, 2, 5), 1),
    ("empty.parquet", 2, 0, 0, date(2025, 2, 3), 0),
    ("late.parquet", 3, 1, 0, date(2025, 2, 3), 0),
    ("z.parquet", 1, 3, 3, date(2025, 2, 3), 2),
]


@pytest.fixture
def landing(spark, tmp_path, warehouse):
    initialize(warehouse)
    maintain_calendar(warehouse, date(2025, 3, 1))
    return LandingFolder(spark, str(tmp_path / "landing"))


def test_loads_files_incrementally_as_they_arrive(spark, tmp_path, landing, warehouse):
    for uploaded_at, (name, rows) in enumerate(ROWS_BY_FILE.items()):
        write_landing_file(tmp_path / "landing", name, uploaded_at, *rows)
        run_arrivals(landing, register(spark, A="Aho"), warehouse)
    assert collect_tuples(layer_counts(landing.listing(), warehouse)) == EXPECTED_COUNTS
    assert collect_tuples(read_star_view(warehouse), "stationName") == [
        (None,),
        (None,),
        ("Aho",),
    ]
    assert dict(collect_tuples(warehouse.parameters.read()))["is_first_run"] == 0


def test_multi_file_load_recovers_from_crashes_and_is_idempotent(
    spark, tmp_path, landing, warehouse
):
    for uploaded_at, (name, rows) in enumerate(ROWS_BY_FILE.items()):
        write_landing_file(tmp_path / "landing", name, uploaded_at, *rows)
    for log_table in ("bronze_log", "silver_log", "star_log"):
        with crash_before("append", log_table):
            run_arrivals(landing, register(spark), warehouse)
    run_arrivals(landing, register(spark), warehouse)
    assert collect_tuples(layer_counts(landing.listing(), warehouse)) == EXPECTED_COUNTS

    files_before = list_data_files(warehouse.root)
    run_arrivals(landing, register(spark), warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_first_run_includes_rows_from_standalone_layer_loads(
    spark, tmp_path, landing, warehouse
):
    write_landing_file(tmp_path / "landing", "a.parquet", 1, row(0))
    load_pending_files(landing, warehouse.bronze, warehouse.bronze_log)
    load_new_days(warehouse.bronze.read(), warehouse.silver, warehouse.silver_log)
    run_arrivals(landing, register(spark), warehouse)
    assert (warehouse.silver.read().count(), read_star_view(warehouse).count()) == (
        1,
        1,
    )


def test_archive_partitions_load_in_year_order_regardless_of_mtime(
    spark, tmp_path, landing, warehouse
):
    source = write_responses(tmp_path / "json", "2024-12-31", "2025-01-02")
    archive = land_archive(spark, source, landing.root)
    for path in list_data_files(f"{landing.root}/{archive.name}/archive_year=2025"):
        os.utime(path, (1, 1))
    results_df = run_arrivals(landing, register(spark), warehouse)
    assert collect_tuples(results_df, "load_order", "last_date", "silver_rows") == [
        (1, date(2024, 12, 31), 2),
        (2, date(2025, 1, 2), 2),
    ]


@pytest.mark.parametrize("step", STEPS)
def test_weekly_run_resumes_after_stopping_at_any_step(spark, warehouse, step):
    initial_rows = [row(1), row(2, trainNumber=2)]
    new_rows = [row(3, file_path="b"), row(4, file_path="c", departureDate="soon")]
    run_weekly(bronze(spark, *initial_rows), warehouse)
    with pytest.raises(RunStopped):
        run_weekly(bronze(spark, *initial_rows, *new_rows), warehouse, stop_after(step))
    run_weekly(bronze(spark, *initial_rows, *new_rows), warehouse)
    files_before = list_data_files(warehouse.root)
    run_weekly(bronze(spark, *initial_rows, *new_rows), warehouse)

    assert list_data_files(warehouse.root) == files_before
    assert collect_tuples(warehouse.bronze.read(), "row_id") == [(1,), (2,), (3,), (4,)]
    assert collect_tuples(warehouse.silver.read(), "row_id") == [(1,), (2,), (3,)]
    assert collect_tuples(warehouse.fact_events.read(), "row_id") == [(2,), (3,)]
    log_entries = collect_tuples(warehouse.silver_log.read(), "file_path", "row_count")
    assert log_entries == [("a", 2), ("b", 1), ("c", 0)]


def test_restart_rewrites_only_incomplete_batches(spark, warehouse):
    silver = warehouse.silver
    bronze_df = bronze(
        spark,
        *(row(1), row(1), make_bronze_row("2025-02-04", 2, stationShortCode=None)),
        *(row(number, file_path="b", trainNumber=number) for number in (3, 4)),
        row(5, file_path="c", trainNumber=5),
        row(6, file_path="d", departureDate=None),
        row(7, file_path=None),
    )
    with pytest.raises(RunStopped):
        run_weekly(bronze_df, warehouse, stop_after("silver written"))
    intact_partition, corrupt_partition = (
        f"{silver.path}/batch={key}" for key in file_keys(["a", "c"])
    )
    intact_files = list_data_files(intact_partition)
    # Simulate a missing row and a corrupt file.
    silver.rewrite(silver.read().filter("row_id = 3"))
    make_unreadable(corrupt_partition)
    run_weekly(bronze_df, warehouse)

    assert intact_files and list_data_files(intact_partition) == intact_files
    assert collect_tuples(silver.read(), "row_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_tuples(warehouse.fact_events.read(), "row_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_tuples(
        warehouse.silver_log.read(), "file_path", "row_count", "latest_data_date"
    ) == [
        ("a", 3, date(2025, 2, 4)),
        ("b", 2, date(2025, 2, 3)),
        ("c", 1, date(2025, 2, 3)),
        ("d", 0, None),
    ]
