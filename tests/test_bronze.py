"""Tests for bronze ingestion from an on-disk folder of plain Parquet files."""

import pytest

from railhouse.errors import EmptyLandingFile, SchemaMismatch
from railhouse.plans.bronze.loads import load_newest_file, load_pending_files
from railhouse.schemas import DOUBLE, LANDING, STRING, struct
from railhouse.sources.landing_folder import LandingFolder
from tests.compare import collect_tuples
from tests.faults import crash_before, list_data_files
from tests.feeds import write_landing_file, row

SPECIAL_CHARS_FILENAME = "week 4 [1] (ä)+%20;x.parquet"
LANDING_WITHOUT_DATE = LANDING[1:]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing [zone]"


@pytest.fixture
def load(spark, folder, warehouse):
    def run(job, **options):
        landing = LandingFolder(spark, str(folder))
        return job(landing, warehouse.bronze, warehouse.bronze_log, **options)

    return run


def test_newest_file_is_loaded_and_logged_once(folder, warehouse, load):
    write_landing_file(folder, "old.parquet", 100, row(0))
    write_landing_file(folder, SPECIAL_CHARS_FILENAME, 200, row(0), row(0))
    write_landing_file(folder, "z.parquet", 200, row(0))
    assert collect_tuples(load(load_newest_file), "row_id", "file_path") == [
        (1, SPECIAL_CHARS_FILENAME),
        (2, SPECIAL_CHARS_FILENAME),
    ]
    files_before = list_data_files(warehouse.root)
    assert load(load_newest_file).count() == 0
    assert list_data_files(warehouse.root) == files_before
    assert collect_tuples(warehouse.bronze_log.read(), "file_path", "new_rows") == [
        (SPECIAL_CHARS_FILENAME, 2)
    ]


def test_invalid_newest_file_is_rejected_before_any_write(folder, warehouse, load):
    write_landing_file(folder, "empty.parquet", 100)
    with pytest.raises(EmptyLandingFile):
        load(load_newest_file)
    write_landing_file(
        folder, "narrow.parquet", 200, row(0), schema=LANDING_WITHOUT_DATE
    )
    with pytest.raises(SchemaMismatch):
        load(load_newest_file)
    assert not list_data_files(warehouse.root)


def test_invalid_files_do_not_block_valid_files(folder, warehouse, load):
    write_landing_file(folder, "c.parquet", 100, row(0))
    write_landing_file(folder, "empty.parquet", 200)
    write_landing_file(
        folder, "narrow.parquet", 300, row(0), schema=LANDING_WITHOUT_DATE
    )
    write_landing_file(folder, "a.parquet", 400, row(0), row(0))
    assert collect_tuples(
        load(load_pending_files), "load_order", "file_path", "status", "new_rows"
    ) == [
        (1, "c.parquet", "loaded", 1),
        (2, "empty.parquet", "empty", 0),
        (3, "narrow.parquet", "mismatch", 0),
        (4, "a.parquet", "loaded", 2),
    ]
    files_before = list_data_files(warehouse.root)
    assert collect_tuples(load(load_pending_files), "status") == [
        ("empty",),
        ("mismatch",),
    ]
    assert list_data_files(warehouse.root) == files_before
    assert collect_tuples(warehouse.bronze_log.read(), "file_path") == [
        ("a.parquet",),
        ("c.parquet",),
    ]
    drift_accepted_df = load(load_pending_files, accept_drift=True)
    assert collect_tuples(drift_accepted_df, "status") == [("empty",), ("loaded",)]


def test_partially_uploaded_file_is_skipped_until_complete(folder, load):
    write_landing_file(folder, "a.parquet", 100, row(0))
    content = (folder / "a.parquet").read_bytes()
    (folder / "b.parquet").write_bytes(content[:-20])
    assert collect_tuples(load(load_pending_files), "status") == [
        ("loaded",),
        ("unreadable",),
    ]
    (folder / "b.parquet").write_bytes(content)
    assert collect_tuples(load(load_pending_files), "file_path", "new_rows") == [
        ("b.parquet", 1)
    ]


def test_row_ids_follow_arrival_order_across_loads_and_crashes(folder, warehouse, load):
    write_landing_file(
        folder, "b.parquet", 100, row(0, trainNumber=1), row(0, trainNumber=2)
    )
    load(load_pending_files)
    write_landing_file(folder, "c.parquet", 200, row(0, trainNumber=3))
    with crash_before("append", "bronze_log"):
        load(load_pending_files)
    write_landing_file(
        folder, "a.parquet", 300, row(0, trainNumber=4), row(0, trainNumber=5)
    )
    load(load_pending_files)
    assert collect_tuples(warehouse.bronze.read(), "row_id", "trainNumber") == [
        (n, n) for n in range(1, 6)
    ]


def test_schema_drift_is_resolved_by_exact_column_name(spark, folder):
    case_mismatch_schema = struct(LANDING[:4], commuterLineId=STRING)
    write_landing_file(folder, "1.parquet", 1, row(0), schema=LANDING[::-1])
    write_landing_file(
        folder, "2.parquet", 2, row(0, commuterLineId="K"), schema=case_mismatch_schema
    )
    write_landing_file(
        folder,
        "3.parquet",
        3,
        row(0),
        schema=struct(LANDING, differenceInMinutes=DOUBLE),
    )
    landing = LandingFolder(spark, str(folder))
    landing_df = landing.read_all()
    assert landing_df.columns[2:] == LANDING.names
    assert collect_tuples(
        landing_df, "row_id", "commuterLineID", "differenceInMinutes"
    ) == [
        (1, "K", 1),
        (2, None, None),
        (3, "K", 1),
    ]
    with pytest.raises(SchemaMismatch, match="commuterLineID"):
        landing.read_all(strict=True)
