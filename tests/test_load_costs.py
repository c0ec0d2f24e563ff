"""Test the shuffle cost, storage footprint and task size limits of the loads."""

import re
from collections import namedtuple
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railhouse.plans.audits.deliveries import watermark_lost_events
from railhouse.plans.audits.funnel import load_funnel
from railhouse.plans.audits.keys import shared_keys
from railhouse.plans.chain import weekly
from railhouse.plans.chain.report_run import run_to_report
from railhouse.plans.chain.weekly import run_weekly
from railhouse.plans.events import keyed_rows, typed_rows
from railhouse.plans.gold.report_page import report_page_feed
from railhouse.plans.landing.responses import land_archive
from railhouse.plans.silver.loads import backfill
from railhouse.plans.silver.quarantine import silver_quarantine
from railhouse.plans.silver.refine import to_silver
from railhouse.plans.silver.versions import dedup_latest_events
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.plans.star.catch_up import catch_up_star
from railhouse.plans.star.loads import build_complete_star, load_star
from railhouse.session import bounded_tasks
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from railhouse.sources.table import Table
from railhouse.sources.warehouse import LandingZone
from railhouse.streaming.facts import live_events, store_events
from railhouse.streaming.ingest import stream_dedup_events
from tests.compare import collect_tuples
from tests.faults import list_data_files, make_unreadable
from tests.feeds import (
    bronze,
    register,
    row,
    make_bronze_row,
    write_feed,
    write_responses,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# ``shuffles`` lists the input columns of each shuffle; ``split`` is the maximum input split size.
# ``scans`` lists the columns and filters of each Parquet scan.
Write = namedtuple("Write", "path shuffles split scans")


def explain_plan(df) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffle_inputs(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df))


def get_parquet_scans(df) -> list[str]:
    return re.findall(r"\) Scan parquet *\n((?:.+\n)+)", explain_plan(df))


def get_scans_with_column(column: str, writes: list[Write]) -> list[str]:
    return [scan for write in writes for scan in write.scans if f"{column}#" in scan]


def count_shuffles_with_column(column: str, writes: list[Write]) -> int:
    return sum(
        f"{column}#" in columns for write in writes for columns in write.shuffles
    )


@pytest.fixture
def writes():
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        split_size = writer._spark.conf.get(MAX_PARTITION_BYTES_KEY)
        recorded_writes.append(
            Write(
                path,
                get_shuffle_inputs(writer._df),
                split_size,
                get_parquet_scans(writer._df),
            )
        )
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield recorded_writes


def test_report_run_shuffles_events_twice_and_preserves_non_derivable_keys(
    spark, warehouse, writes
):
    fact_table = warehouse.fact_trains
    run_to_report(
        bronze(spark, row(1), row(2, trainNumber=2)), register(spark), warehouse
    )
    event_keys = dict(collect_tuples(fact_table.read(), "row_id", "event_nk"))
    # Inject a synthetic corrupt key.
    fact_table.rewrite(fact_table.read().replace(event_keys[2], "damaged", "event_nk"))
    writes.clear()
    run_to_report(bronze(spark, row(3, file_path="b")), register(spark), warehouse)
    assert collect_tuples(fact_table.read(), "row_id", "event_nk") == [
        (2, "damaged"),
        (3, event_keys[1]),
    ]
    assert (
        count_shuffles_with_column("actual_time", writes),
        count_shuffles_with_column("event_nk", writes),
    ) == (2, 0)


def test_events_in_new_week_partitions_are_shuffled_once(spark, warehouse, writes):
    run_to_report(bronze(spark, row(1), row(2)), register(spark), warehouse)
    run_to_report(
        bronze(spark, make_bronze_row("2025-03-03", 3, file_path="b")),
        register(spark),
        warehouse,
    )
    facts = collect_tuples(
        warehouse.fact_trains.read(), "row_id", "first_load", "load_no"
    )
    assert facts == [(2, 1, 1), (3, 2, 2)]
    assert count_shuffles_with_column("actual_time", writes) == 2


def test_merge_avoids_redundant_scans_of_batch_and_stored_versions(
    spark, warehouse, writes
):
    run_to_report(
        bronze(spark, row(1), row(2, trainNumber=2)), register(spark), warehouse
    )
    writes.clear()
    original_partitions_of = Table.partitions_of
    with patch.object(
        Table, "partitions_of", autospec=True, side_effect=original_partitions_of
    ) as partitions_spy:
        run_to_report(bronze(spark, row(3, file_path="b")), register(spark), warehouse)
    assert warehouse.silver.path not in "".join(
        partitions_spy.call_args.args[1].inputFiles()
    )
    # Events are scanned once each to store, summarize and merge. Logs are built from the summary.
    date_scans = get_scans_with_column("departure_date", writes)
    assert sum(not re.search("row_count#|keyed#", scan) for scan in date_scans) == 3
    version_scans = get_scans_with_column("offered", writes)
    assert version_scans and all(
        re.search("PartitionFilters: .*offered", scan) for scan in version_scans
    )


@pytest.mark.parametrize(("given", "within"), [("1GB", "8m"), ("4096", "4096")])
def test_bounded_tasks_caps_split_size_and_restores_config(
    spark, with_settings, given, within
):
    with_settings({MAX_PARTITION_BYTES_KEY: given})
    original_conf = spark.conf.getAll
    with bounded_tasks(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
    assert spark.conf.getAll == original_conf


def test_landing_datasets_use_snappy_compression(spark, tmp_path):
    LandingZone(spark, str(tmp_path)).publish("rows", bronze(spark, row(1)))
    assert {path.suffixes[-2] for path in list_data_files(tmp_path)} == {".snappy"}


def test_catch_up_retries_only_deferred_rows(spark, warehouse):
    fact_table = warehouse.fact_trains
    backfill(
        bronze(spark, row(1), make_bronze_row("2025-03-03", 2)),
        warehouse.silver,
        warehouse.silver_log,
    )
    maintain_calendar(warehouse, date(2025, 3, 2))
    catch_up_star(register(spark), warehouse)
    make_unreadable(f"{fact_table.path}/week=2025-02-03")
    maintain_calendar(warehouse, date(2025, 3, 3))
    catch_up_star(register(spark), warehouse)
    assert collect_tuples(fact_table.read(["2025-03-03"]), "row_id", "first_load") == [
        (2, 2)
    ]


def test_weekly_run_shuffles_events_once(spark, warehouse, writes):
    run_weekly(bronze(spark, row(1), row(2)), warehouse)
    assert collect_tuples(warehouse.fact_events.read(), "row_id", "action") == [
        (2, "inserted")
    ]
    assert count_shuffles_with_column("scheduled_time", writes) == 1


def test_weekly_run_writes_silver_log_without_scanning_silver(spark, warehouse, writes):
    run_weekly(bronze(spark, row(1), row(2)), warehouse)
    (log_write,) = (
        write for write in writes if write.path == warehouse.silver_log.path
    )
    assert log_write.scans and all("row_count#" in scan for scan in log_write.scans)


def test_new_file_discovery_pushes_down_logged_file_filter(spark, tmp_path, warehouse):
    log_entries = [(f"f{i}", 1, i, i) for i in range(250)]
    bronze_log = warehouse.bronze_log
    bronze_log.append(
        local_frame(spark, [*log_entries, (None, 1, 999, 0)], bronze_log.schema)
    )
    rows = [row(i, file_path=f"f{i}") for i in range(251)]
    source_df = Feed(spark, write_feed(tmp_path / "feed", train_events=rows)).rows()
    with patch.object(
        weekly, "unfinished", side_effect=weekly.unfinished
    ) as unfinished_spy:
        assert weekly.store_new_files(source_df, warehouse) == ["f250"]
    (scan,) = get_parquet_scans(unfinished_spy.call_args.args[0])
    assert "Not(In(file_path" in scan


def test_initial_load_derives_keys_after_shuffle(spark, warehouse, writes):
    silver_df = to_silver(typed_rows(bronze(spark, row(1), row(2, type=None))))
    maintain_calendar(warehouse, date(2025, 3, 2))
    load_star(silver_df, register(spark), warehouse)
    assert collect_tuples(warehouse.fact_trains.read(), "event_nk") == collect_tuples(
        silver_df, "event_nk"
    )
    assert count_shuffles_with_column("event_nk", writes) == 0


def test_full_star_build_shuffles_events_once(spark, warehouse, writes):
    build_complete_star(bronze(spark, row(1), row(2)), register(spark), warehouse)
    assert collect_tuples(warehouse.fact_trains.read(), "row_id") == [(2,)]
    assert count_shuffles_with_column("actual_time", writes) == 1


def test_stored_silver_row_is_smaller_than_uncompressed_key(spark, warehouse):
    bronze_df = bronze(spark, *(row(i, trainNumber=i) for i in range(5000)))
    backfill(bronze_df, warehouse.silver, warehouse.silver_log)
    assert warehouse.silver.read().count() == 5000
    assert (
        sum(path.stat().st_size for path in list_data_files(warehouse.silver.path))
        < 5000 * 64
    )


def test_large_silver_file_is_split_across_bounded_tasks(spark, warehouse):
    # Synthetic data: each row ID appears twice, and every tenth row has a null station.
    column_overrides = {
        "row_id": F.expr("id DIV 2"),
        "trainNumber": F.col("id"),
        "stationShortCode": F.expr("IF(id % 10 = 0, NULL, 'AAA')"),
    }
    bronze_df = (
        spark.range(400_000)
        .crossJoin(bronze(spark, row(0)))
        .withColumns(column_overrides)
        .drop("id")
    )
    backfill(bronze_df.coalesce(1), warehouse.silver, warehouse.silver_log)

    (path,) = list_data_files(warehouse.silver.path)
    file_size = path.stat().st_size
    assert file_size / pq.read_metadata(path).num_row_groups < 8 << 20 < file_size
    with bounded_tasks(spark):
        partition_counts = (
            warehouse.silver.read().groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(partition["count"] for partition in partition_counts) < 300_000
    count_exprs = (
        F.count("*"),
        F.count("station_short_code"),
        F.count_distinct("row_id"),
    )
    assert tuple(warehouse.silver.read().agg(*count_exprs).first()) == (
        400_000,
        360_000,
        200_000,
    )


@pytest.fixture
def feed(tmp_path) -> str:
    """Write a feed with a logged file (two events) and a pending file (a correction, a stale row)."""
    rows = [row(1), row(4, trainNumber=2), row(3, file_path="b")]
    return write_feed(
        tmp_path / "feed",
        train_events=[*rows, row(2, file_path="b", trainNumber=2)],
        bronze_log=[("a", 1, 2)],
        landing_files=[("a", 1, []), ("b", 2, [])],
    )


def test_accepted_rows_are_written_by_bounded_tasks(spark, feed, writes):
    assert silver_quarantine(spark, feed).isEmpty()
    assert [write.split for write in writes if write.path.endswith("/silver")] == ["8m"]


def assert_event_partitions_bounded(result_df, writes):
    split_sizes = {
        write.split
        for write in writes
        if count_shuffles_with_column("scheduled_time", [write])
    }
    assert split_sizes == {"8m"} and "scheduled_time" not in "".join(
        get_shuffle_inputs(result_df)
    )


def test_dedup_latest_events_uses_bounded_tasks(spark, feed, writes):
    events_df = dedup_latest_events(spark, feed)
    assert_event_partitions_bounded(events_df, writes)
    assert collect_tuples(events_df, "row_id", "deliveries", "first_row_id") == [
        (3, 2, 1),
        (4, 2, 2),
    ]


def test_archive_listing_avoids_per_file_calls(spark, tmp_path):
    source = write_responses(tmp_path / "json", "2025-02-03", "2025-02-04")
    (tmp_path / "json" / "2025-02-05 empty.json").touch()
    with patch.object(type(spark.range(0)), "inputFiles", side_effect=AssertionError):
        landed = land_archive(spark, source, str(tmp_path / "landing"))
    assert (landed.rows.count(), collect_tuples(landed.rejected, "body")) == (
        4,
        [("",)],
    )


def test_key_audit_shuffles_key_strings_once(spark, writes):
    rows = [
        row(1),
        row(2, file_path="b"),
        row(3, cancelled=None),
        row(4, trainNumber=2),
    ]
    duplicate_keys_df = shared_keys(bronze(spark, *rows))
    assert count_shuffles_with_column("key", writes) == 1 and not get_shuffle_inputs(
        duplicate_keys_df
    )
    assert collect_tuples(
        duplicate_keys_df, "row_count", "files", "variants", "kind"
    ) == [(3, 2, 2, "revision")]


def test_report_page_does_not_shuffle_event_keys(spark, feed, writes):
    assert collect_tuples(
        report_page_feed(spark, feed).filter("panel = 'total'"), "events"
    ) == [(2,)]
    assert count_shuffles_with_column("event_nk", writes) == 0


def test_stream_dedup_shuffles_each_batch_once_in_bounded_tasks(spark, feed, writes):
    deduplicated_df = stream_dedup_events(spark, feed)
    assert collect_tuples(deduplicated_df, "trainNumber") == [(1,), (2,)]
    assert count_shuffles_with_column("scheduledTime", writes) == 2
    assert {write.split for write in writes} == {"8m"}


def test_incremental_load_shuffles_new_facts_without_event_keys(
    spark, warehouse, writes
):
    fact_table = warehouse.fact_trains
    silver_df = to_silver(typed_rows(bronze(spark, row(1), row(2, trainNumber=2))))
    maintain_calendar(warehouse, date(2025, 3, 2))
    load_star(silver_df.filter("row_id = 1"), register(spark), warehouse)
    load_star(silver_df, register(spark), warehouse, load_no=2)
    assert collect_tuples(fact_table.read(), "event_nk") == collect_tuples(
        silver_df, "event_nk"
    )
    assert (
        writes[-1].path == fact_table.path
        and count_shuffles_with_column("event_nk", writes[-1:]) == 0
    )


def test_upsert_shuffles_each_batch_once(spark, warehouse, writes):
    for batch_id in range(2):
        store_events(keyed_rows(bronze(spark, row(batch_id))), batch_id, warehouse)
    assert collect_tuples(live_events(warehouse).read(), "row_id") == [(1,)]
    assert count_shuffles_with_column("actual_time", writes) == 2


def test_load_funnel_uses_bounded_tasks(spark, feed, writes):
    funnel_df = load_funnel(spark, feed)
    assert_event_partitions_bounded(funnel_df, writes)
    assert collect_tuples(funnel_df, "file_path", "keyed_rows", "current_rows") == [
        ("a", 2, 1),
        ("b", 2, 1),
    ]


def test_watermark_lost_events_uses_bounded_tasks(spark, feed, writes):
    lost_events_df = watermark_lost_events(spark, feed)
    assert_event_partitions_bounded(lost_events_df, writes)
    assert collect_tuples(
        lost_events_df, "file_path", "skipped_rows", "lost_events"
    ) == [("a", 0, 0), ("b", 2, 0)]
